"""Near-duplicate vectors by cosine, found in sorted projection passes.

Each pass gives every vector a key, the signs of many random projections joined together,
and sorts the vectors by it.  Similar vectors mostly share a long beginning of the key and
so lie near each other; each is compared with its neighbours in a window of fixed size.
Pairs that reach the threshold are united across all passes.

Vectors of one topic share much of their keys too and crowd between similar ones.  So the
number of passes is measured: probes, made at the threshold's distance from vectors of the
table, must have met these in a window as often as the wanted recall says.  Where that takes
more comparisons than all pairs do, all pairs are compared.

Links are then counted within each group.  Vectors close enough to their group's mean are
all linked with each other (the angles to the mean add up), and need no comparison; so a
group may hold any share of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.llm.components import connected_components
from pagetally.llm.storage import stored

KEY_BITS = 62


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, unit): vectors scaled to length 1, in double precision.

    Leaves out rows without an id, and vectors that are null or zero or hold null or
    non-finite components.  Of several vectors under one id, the smallest counts.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    squares = lambda x: F.sqrt(F.aggregate(x, F.lit(0.0), lambda total, y: total + y * y))
    largest = F.array_max(F.transform("unit", F.abs))
    return (
        vectors.where("vec_id is not null and embedding is not null")
        .select("vec_id", F.col("embedding").cast("array<double>").alias("unit"))
        .where(F.forall("unit", number) & F.exists("unit", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min("unit").alias("unit"))
        .withColumn("largest", largest)
        .withColumn("unit", F.transform("unit", lambda x: x / F.col("largest")))
        .withColumn("length", squares("unit"))
        .select("vec_id", F.transform("unit", lambda x: x / F.col("length")).alias("unit"))
    )


def keys_of(rows: list[np.ndarray], passes: range) -> np.ndarray:
    """The key of each unit vector in each of the passes."""
    found = np.zeros((len(rows), len(passes)), np.int64)
    lengths = np.array([len(x) for x in rows])
    for length in np.unique(lengths):
        own = lengths == length
        matrix = np.stack([x for x, y in zip(rows, own, strict=True) if y])
        for at, k in enumerate(passes):
            planes = np.random.default_rng([k, length]).normal(size=(length, KEY_BITS))
            found[own, at] = (matrix @ planes > 0) @ (1 << np.arange(KEY_BITS)[::-1])
    return found


def projection_keys(passes: int):
    """A column function of a unit vector: its key in each pass."""

    def keys(units: pa.Array) -> pa.Array:
        rows = [np.asarray(x) for x in units.to_numpy(zero_copy_only=False)]
        return pa.array(list(keys_of(rows, range(passes))), pa.list_(pa.int64()))

    return F.arrow_udf(keys, "array<long>")


def probe_pairs(units: DataFrame, cosine: float, most: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Vectors of the table, drawn by a hash of their ids, and for each a made one at this cosine."""
    drawn = [np.array(x["unit"]) for x in units.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).collect()]
    random, made = np.random.default_rng(0), []
    for unit in drawn:
        aside = random.normal(size=len(unit))
        aside -= (aside @ unit) * unit
        made.append(cosine * unit + (1 - cosine**2) ** 0.5 * aside / max(np.linalg.norm(aside), 1e-300))
    return drawn, made


def rows_between(units: DataFrame, low: np.ndarray, high: np.ndarray, passes: range) -> np.ndarray:
    """How many rows of units have keys from low to high, for each probe (line) and pass (column)."""
    edges = np.sort(np.concatenate([low, high + 1]), axis=0)
    cells = len(edges) + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(passes), cells), np.int64)
        for batch in batches:
            keys = keys_of(batch["unit"].to_list(), passes)
            for k in range(len(passes)):
                counts[k] += np.bincount(np.searchsorted(edges[:, k], keys[:, k], "right"), minlength=cells)
        at = np.flatnonzero(counts)
        yield pd.DataFrame({"cell": at, "n": counts.ravel()[at]})

    counts = np.zeros(len(passes) * cells, np.int64)
    found = units.select("unit").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    for x in found.collect():
        counts[x["cell"]] = x["n"]
    before = np.cumsum(counts.reshape(len(passes), cells), axis=1)
    below = lambda keys, k: before[k, np.searchsorted(edges[:, k], keys[:, k])]
    return np.stack([below(high + 1, k) - below(low, k) for k in range(len(passes))], axis=1)


def passes_needed(
    units: DataFrame, rows: int, window: int, cosine: float, recall: float, probes: int = 2048, step: int = 16
) -> int | None:
    """Passes after which this share of pairs at the threshold has met in a window, `step` at least.

    None if vectors are so crowded that comparing all pairs takes less work.  Half a window must
    do for a probe, since windows end where the sorted rows are divided among tasks.
    """
    most = max(4 * step, rows // (4 * window))
    drawn, made = probe_pairs(units, cosine, probes)
    met = np.zeros(len(drawn), bool)
    for first in range(0, most, step):
        passes = range(first, min(first + step, most))
        a, b = keys_of(drawn, passes), keys_of(made, passes)
        near = rows_between(units, np.minimum(a, b), np.maximum(a, b), passes) <= window // 2
        for k, own in zip(passes, near.T, strict=True):
            met |= own
            if not len(met) or met.mean() >= recall:
                return max(step, k + 1)
    return None


def similar(left: pd.DataFrame, right: pd.DataFrame, cosine: float) -> np.ndarray:
    """Which rows of left reach the threshold with which of right; lengths must agree."""
    found = np.zeros((len(left), len(right)), bool)
    a_length, b_length = left["unit"].map(len).to_numpy(), right["unit"].map(len).to_numpy()
    for length in np.unique(a_length):
        a, b = np.flatnonzero(a_length == length), np.flatnonzero(b_length == length)
        if len(b):
            product = np.stack(left["unit"].iloc[a].to_list()) @ np.stack(right["unit"].iloc[b].to_list()).T
            found[np.ix_(a, b)] = product >= cosine
    return found


def ties(own: pd.DataFrame, near: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links (a, b) of own with near, which holds own too: as few as keep together what belongs together."""
    far = np.iinfo(np.int64).max
    close, ids = similar(own, near, cosine), near["vec_id"].to_numpy()
    label, old = ids.copy(), None
    if np.count_nonzero(close) == len(own):
        old = label  # each is only close to itself
    while old is None or (label != old).any():
        old = label
        own_label = np.where(close, label, far).min(axis=1)
        spread = np.where(close, own_label[:, None], far).min(axis=0)
        label = np.minimum(label, spread)
    tied = label != ids
    return pd.DataFrame({"a": ids[tied], "b": label[tied]})


def window_links(window: int, cosine: float):
    """Links among neighbours in sorted rows."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            for at in range(0, len(batch), window):
                own = batch.iloc[at : at + window]
                near = own if before is None else pd.concat([before, own], ignore_index=True)
                before = own
                yield ties(own, near, cosine)

    return links


def all_links(units: DataFrame, rows: int, cosine: float, block: int = 16_384, part: int = 1024) -> DataFrame:
    """Links (a, b) among all pairs of rows, compared block by block."""
    blocks = max(1, -(-rows // block))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = units.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("other", other)

    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        line, column = key
        left, right = rows[rows["block"] == line], rows[rows["block"] == column]
        found = [pd.DataFrame({"a": [], "b": []}, dtype=np.int64)]
        for at in range(0, len(left), part):
            own = left.iloc[at : at + part]
            start = at + part if line == column else 0
            for low in range(start, max(start + 1, len(right)), 3 * part):
                found.append(ties(own, pd.concat([right.iloc[low : low + 3 * part], own]), cosine))
        return pd.concat(found)

    return (
        dealt.withColumn("line", F.least("block", "other"))
        .withColumn("column", F.greatest("block", "other"))
        .groupBy("line", "column")
        .applyInPandas(links, "a long, b long")
    )


def linked_counts(members: DataFrame, cosine: float, block: int = 2048) -> DataFrame:
    """(vec_id, n_links) for members (vec_id, unit, component_id) of groups.

    Close members, those within half the threshold's angle of their group's mean, are linked
    with each other.  Only the others are compared, in blocks, with all of their group.
    """
    means = (
        members.select("component_id", F.size("unit").alias("length"), F.posexplode("unit"))
        .groupBy("component_id", "length", "pos")
        .agg(F.avg("col").alias("mean"))
        .groupBy("component_id")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "mean"))), lambda x: x["mean"]).alias("mean"))
    )
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda s, z: s + z)
    near = ((1 + cosine) / 2) ** 0.5 + 1e-9
    marked = stored(
        members.join(means, "component_id")
        .withColumn("close", dot("unit", "mean") >= near * F.sqrt(dot("mean", "mean")))
        .drop("mean"),
        "group-members",
    )
    sizes = marked.groupBy("component_id").agg(
        F.count("*").alias("n"), F.count_if("close").alias("n_close")
    )
    sized = marked.join(sizes, "component_id")
    lines = F.ceil((F.col("n") - F.col("n_close")) / block)
    columns = F.ceil(F.col("n") / block)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    open_groups = sized.where("n > n_close")
    rest = open_groups.where("not close").select(
        "component_id", "vec_id", "unit", "close", dealt(lines).alias("line"), every(columns).alias("column"), F.lit(True).alias("asks")
    )
    all_rows = open_groups.select(
        "component_id", "vec_id", "unit", "close", every(lines).alias("line"), dealt(columns).alias("column"), F.lit(False).alias("asks")
    )

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        asking, others = rows[rows["asks"]], rows[~rows["asks"]]
        found = similar(asking, others, cosine)
        found &= asking["vec_id"].to_numpy()[:, None] != others["vec_id"].to_numpy()[None, :]
        with_close = found[:, others["close"].to_numpy(dtype=bool)].sum(axis=1)
        return pd.DataFrame(
            {
                "vec_id": np.concatenate([asking["vec_id"], others["vec_id"]]),
                "links": np.concatenate([with_close, found.sum(axis=0)]),
            }
        )

    compared = rest.unionByName(all_rows).groupBy("component_id", "line", "column")
    among_close = sized.select(
        "vec_id", F.when(F.col("close"), F.col("n_close") - 1).otherwise(0).alias("links")
    )
    return (
        compared.applyInPandas(count, "vec_id long, links long")
        .unionByName(among_close)
        .groupBy("vec_id")
        .agg(F.sum("links").alias("n_links"))
    )


def similar_vectors(
    vectors: DataFrame, cosine: float = 0.9, window: int = 256, recall: float = 0.99
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of vectors.

    recall is the share of pairs exactly at the threshold that the passes compare; closer pairs
    are found nearly always, and groups hold together by any of their links.  Vectors that are
    null or zero, or hold null or non-finite components, link with nothing;
    they are groups of their own and kept.  A row without an id is kept, in no group.
    """
    units = stored(unit_vectors(vectors), "unit-vectors")
    rows = units.count()
    passes = passes_needed(units, rows, window, cosine, recall)
    if passes is None:
        links = all_links(units, rows, cosine)
    else:
        keyed = units.select("vec_id", "unit", F.posexplode(projection_keys(passes)("unit")).alias("pass", "key"))
        order = ("pass", "key", "vec_id")
        links = (
            keyed.repartitionByRange(max(1, rows * passes // (32 * window)), *order)
            .sortWithinPartitions(*order)
            .select("vec_id", "unit")
            .mapInPandas(window_links(window, cosine), "a long, b long")
        )
    groups = stored(connected_components(links).withColumnRenamed("id", "vec_id"), "groups")
    found = groups.join(linked_counts(units.join(groups, "vec_id"), cosine), "vec_id")
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
