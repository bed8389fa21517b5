"""From raw documents to packed training sequences, in stages that can be run one by one.

Each stage takes (spark, docs, tables_dir), where docs is what the stage before it kept,
and returns a DataFrame; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetally.llm.language import documents_in_known_languages
from pagetally.llm.mixing import mixed_documents
from pagetally.llm.neardup import without_near_duplicates
from pagetally.llm.packing import pack_documents
from pagetally.llm.quality import good_documents
from pagetally.llm.storage import stored
from pagetally.llm.vocabulary import vocabulary_path
from pagetally.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from `labels`, does not reject."""
    return good_documents(docs, read_table(spark, tables_dir, "labels"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language the classifier tells with confidence."""
    return documents_in_known_languages(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often, or as far, as their sources' target weights ask for."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every piece of the mix lies in training sequences of 1,024 tokens."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    rows = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, tables_dir), name)
    return rows
