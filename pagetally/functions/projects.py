"""The ten wiki projects a page-count site code can name.

A site code is ``<language>[.<extension>]``; the extension picks the project.
The declaration order below is the project's ordinal, which is also the sort
order of the language-and-project report (not the alphabetical order of the
names).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Project names and their site-code extensions, in ordinal order (0 to 9).
PROJECTS: tuple[tuple[str, str], ...] = (
    ("WIKIPEDIA", ""),
    ("WIKIBOOKS", "b"),
    ("WIKTIONARY", "d"),
    ("WIKIMEDIA", "m"),
    ("WIKIPEDIA_MOBILE", "mw"),
    ("WIKINEWS", "n"),
    ("WIKIQUOTE", "q"),
    ("WIKISOURCE", "s"),
    ("WIKIVERSITY", "v"),
    ("MEDIAWIKI", "w"),
)

PROJECT_NAMES: tuple[str, ...] = tuple(name for name, _ in PROJECTS)

PROJECTS_SCHEMA = T.StructType(
    [
        T.StructField("project_ordinal", T.IntegerType(), False),
        T.StructField("project", T.StringType(), False),
        T.StructField("extension", T.StringType(), False),
    ]
)


def _literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])


def project_of(extension: Column, projects: Sequence[tuple[str, str]] = PROJECTS) -> Column:
    """Project name for a lower-cased extension; NULL when the extension is unknown."""
    return F.try_element_at(_literal_map((ext, name) for name, ext in projects), extension)


def project_ordinal(project: Column) -> Column:
    """Ordinal (0-9) of a project name; NULL for anything else."""
    return F.try_element_at(
        _literal_map((name, i) for i, name in enumerate(PROJECT_NAMES)), project
    ).cast("int")


def extension_of(project: Column) -> Column:
    """Site-code extension of a project name; NULL for anything else."""
    return F.try_element_at(_literal_map(PROJECTS), project)


def projects_table(spark: SparkSession) -> DataFrame:
    """The ten projects as a small fixed table (project_ordinal, project, extension)."""
    rows = [(i, name, ext) for i, (name, ext) in enumerate(PROJECTS)]
    return spark.createDataFrame(rows, PROJECTS_SCHEMA)
