"""Publishing a report folder while keeping every earlier run.

A run is published in three steps, so that a failed run never leaves the
current report missing or half written:

1. the new report is written to a hidden staging folder beside it;
2. the current report, if any, is renamed to ``<name><epoch millis>`` (no
   separator); an archive name is never reused;
3. the staged folder is renamed to ``<name>``.  If that fails, the archive is
   renamed back.

Nothing is deleted.  Renames are cheap on HDFS; on object stores each is a
copy, and two writers publishing the same report at once are not supported.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from pagetally.plans.files import FileOps

# Where reports are published by default.
DEFAULT_OUTPUT_BASE = "/wikidata/output/"


class PublishError(RuntimeError):
    pass


def staging_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/_staging-{name}-{uuid.uuid4().hex[:12]}"


def _renamed(ops: FileOps, source: str, target: str) -> tuple[bool, Exception | None]:
    """Whether the folder now lies at target, and what the file system threw if it did."""
    try:
        return ops.rename(source, target), None
    except Exception as error:
        return ops.exists(target) and not ops.exists(source), error


def promote(
    spark: SparkSession,
    staged: str,
    base: str,
    name: str,
    clock: Callable[[], float] = time.time,
) -> str | None:
    """Archive the current ``<base>/<name>`` and move ``staged`` into its place.

    Returns the archive path, or None when there was no current report.
    """
    ops = FileOps(spark, base)
    target = f"{base.rstrip('/')}/{name}"
    archive = None
    if ops.exists(target):
        millis = int(clock() * 1000)
        while ops.exists(f"{target}{millis}"):
            millis += 1
        archive = f"{target}{millis}"
        moved, cause = _renamed(ops, target, archive)
        if not moved:
            raise PublishError(f"could not archive {target} as {archive}") from cause
    moved, cause = _renamed(ops, staged, target)
    if not moved:
        message = f"could not promote {staged} to {target}"
        if archive is not None:
            restored, _ = _renamed(ops, archive, target)
            message += (
                "; previous report restored"
                if restored
                else f"; the previous report could not be restored and is kept as {archive}"
            )
        raise PublishError(message) from cause
    return archive


def publish(
    spark: SparkSession,
    base: str,
    name: str,
    write: Callable[[str], None],
    clock: Callable[[], float] = time.time,
) -> str | None:
    """Write a new run with ``write(staging_folder)`` and publish it as ``name``.

    If ``write`` raises, the current report is untouched and the error
    propagates.
    """
    staged = staging_path(base, name)
    write(staged)
    return promote(spark, staged, base, name, clock)
