"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns one result.

They apply an operator of this package with its production settings to its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatefold.llm.best_fit import pack_best_fit
from estatefold.llm.centroid_clustering import cluster_vectors
from estatefold.llm.lexical_search import search_documents
from estatefold.llm.line_dedup import dedup_lines
from estatefold.llm.line_quality import score_quality
from estatefold.llm.mixing import mixed_sizes
from estatefold.llm.nearest_vectors import nearest_vectors
from estatefold.llm.ngram_jaccard import near_duplicate_documents
from estatefold.llm.packing import pack_documents
from estatefold.llm.quality_rules import judge_quality
from estatefold.llm.url_filter import judge_urls
from estatefold.llm.warc_archive import read_archive, write_archive
from estatefold.llm.workspace import read_table
from estatefold.session import fresh_dir


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: doc_id, n_shingles, component_id."""
    return near_duplicate_documents(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all ``documents`` takes of each: doc_id, size, source_size, target, taken."""
    return mixed_sizes(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest ``embeddings`` of every hundredth: query_id, rank, vec_id, score."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each of the ``documents`` and whether the quality rules keep it."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` in the shared folder and describe the records as read back."""
    folder = fresh_dir(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of each of the ``documents``, learned from ``labels``: doc_id, held_out, score, predicted."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Packed documents with a checksum in place of each piece's token ids."""
    return pack_documents(docs).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` cut and packed into training sequences, one row per piece."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` without lines that resemble earlier ones: doc_id, removed_lines, emptied, text."""
    docs = dedup_lines(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "deduplicated.*", "text")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block the url of each of the ``pages``."""
    return judge_urls(read_table(spark, data_dir, "pages"))


def searched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ``documents`` that rank highest for each ``benchmark`` text: item_id, rank, doc_id, score."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each of the ``embeddings``, with sums of squared distances."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))


def fitted_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in as few sequences as best fit finds: one row per piece, with a checksum of its ids."""
    return pack_best_fit(read_table(spark, data_dir, "documents")).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "sequence_id", "offset",
    )
