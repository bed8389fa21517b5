"""Reading raw page-count dump files.

``spark.read.text`` already does what the dump readers need: one row per line
with LF, CRLF or lone CR terminators removed, a file, folder or glob as input,
gzip and bzip2 chosen by the last file suffix (so ``.gz.raw`` is plain text),
and hidden entries (``_`` or ``.`` prefix) skipped.  Bytes that are not valid
UTF-8 are replaced with U+FFFD so equal-looking lines compare equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Where the dump files land by default.
DEFAULT_INPUT_GLOB = "/wikidata/pageviews/*"


def read_dump_lines(spark: SparkSession, path: str = DEFAULT_INPUT_GLOB) -> DataFrame:
    """Lines of every visible file under ``path``: (file_path, value).

    A path that matches nothing raises ``PATH_NOT_FOUND`` before any output is
    touched.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.make_valid_utf8(F.col("value")).alias("value"),
    )
