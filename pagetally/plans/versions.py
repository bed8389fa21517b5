"""Stored tables of which several change together, in one step.

Each table lies in parts, such as one for each day.  A change writes new folders beside the
old ones and then a version file, which names the folders of every part of every table.
That file appears in one piece, so readers see all of a change or nothing.  A change that
stopped before it leaves folders that nobody reads, and can simply be made again.

Nothing is deleted, so earlier versions stay readable.  One writer at a time may change a store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.dumpnames import utc_date
from pagetally.plans.files import FileOps

_VERSIONS = "_versions"

# The folders that hold each part of a table.
Parts = dict[str, list[str]]


@dataclass(frozen=True)
class Version:
    number: int = 0
    tables: dict[str, Parts] = field(default_factory=dict)

    def parts(self, table: str) -> Parts:
        return self.tables.get(table, {})


def day_of(hour: str | Column) -> Column:
    """The name of the part for an hour: its UTC date, or "none"."""
    hour = F.col(hour) if isinstance(hour, str) else hour
    return F.coalesce(utc_date(hour).cast("string"), F.lit("none"))


def current_version(spark: SparkSession, store: str) -> Version:
    """The last complete version; number 0 without tables for a new store."""
    ops = FileOps(spark, store)
    names = [x for x in ops.list_names(f"{store}/{_VERSIONS}") if x.endswith(".json")]
    if not names:
        return Version()
    return Version(**json.loads(ops.read_text(f"{store}/{_VERSIONS}/{max(names)}")))


def write_parts(rows: DataFrame, part: Column, store: str, table: str, gathered: bool = True) -> Parts:
    """Write rows into new folders of the store, one for each value of `part` (a plain word).

    They belong to the table once a version names them.  Rows of a part are gathered into few
    files first, which shuffles them all.  Rows that lie roughly in the order of their parts
    need no gathering.
    """
    name = f"{table}-{uuid.uuid4().hex[:12]}"
    keyed = rows.withColumn("part", part)
    if gathered:
        # Adaptive execution merges small parts and splits large ones over several files.
        keyed = keyed.hint("rebalance", "part")
    keyed.write.partitionBy("part").parquet(f"{store}/{name}")
    names = FileOps(rows.sparkSession, store).list_names(f"{store}/{name}")
    return {x.removeprefix("part="): [f"{name}/{x}"] for x in names if x.startswith("part=")}


def write_whole(rows: DataFrame, store: str, table: str) -> Parts:
    """Write rows as they lie in their tasks into one new folder, as the only part, "all"."""
    name = f"{table}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{store}/{name}")
    return {"all": [name]}


def commit(spark: SparkSession, store: str, before: Version, changes: dict[str, Parts]) -> Version:
    """Make `changes` current: of each table named, the parts given take the place of the old ones.

    A part without folders is dropped; parts and tables that aren't named stay.
    """
    tables = dict(before.tables)
    for table, parts in changes.items():
        tables[table] = {k: v for k, v in {**before.parts(table), **parts}.items() if v}
    after = Version(before.number + 1, tables)
    text = json.dumps({"number": after.number, "tables": after.tables})
    FileOps(spark, store).write_marker(f"{store}/{_VERSIONS}/{after.number:08d}.json", text)
    return after


def read_version(
    spark: SparkSession, store: str, version: Version, table: str, schema: str, parts: Iterable[str] | None = None
) -> DataFrame:
    """Rows of a table in this version, of all parts or the given ones."""
    held = version.parts(table)
    folders = [f"{store}/{x}" for part in (held if parts is None else parts) for x in held.get(part, [])]
    if folders:
        return spark.read.schema(schema).parquet(*folders)
    # With the limit, the optimizer knows that no row can come, and leaves out joins with this table.
    return spark.createDataFrame([], schema).limit(0)
