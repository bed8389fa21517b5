"""Each operator applied to its whole stored table, as functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.llm.clustering import clustered_vectors
from pagetally.llm.language import predicted_languages
from pagetally.llm.mixing import mix_plan, taken_words
from pagetally.llm.neardup import similar_documents
from pagetally.llm.packing import pack_documents
from pagetally.llm.quality import quality_scores
from pagetally.llm.scoring import text_scores
from pagetally.llm.tokens import token_counts
from pagetally.llm.topk import top_k
from pagetally.llm.vectordup import similar_vectors
from pagetally.llm.vocabulary import vocabulary_path
from pagetally.llm.warc import read_archives, write_archives
from pagetally.llm.whitening import whitened_vectors
from pagetally.plans.workspace import new_work_dir
from pagetally.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and which one to keep."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    found = predicted_languages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts(read_table(spark, tables_dir, "documents"), vocabulary_path(), limit=1024)


def document_text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document under a language model of six sevenths of them."""
    return text_scores(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    return quality_scores(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_path())


def mixed_document_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    return taken_words(mix_plan(read_table(spark, tables_dir, "documents")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors of highest inner product with every hundredth vector."""
    return top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each vector belongs to, and its number of links."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the eight main axes of all of them, scaled to variance 1."""
    return whitened_vectors(read_table(spark, tables_dir, "embeddings"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector after three rounds with 16 centroids."""
    return clustered_vectors(read_table(spark, tables_dir, "embeddings"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page written into WARC archives and read back: how it is recorded there."""
    folder = new_work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    page = lambda uri: F.regexp_extract(uri, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
