"""Queries that run the corpus operators with production settings on a data folder's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from caseload.llm import token_files, warc
from caseload.llm.decontamination import find_contamination
from caseload.llm.lines import remove_boilerplate
from caseload.llm.neighbours import PostingIndex
from caseload.llm.packing import pack_documents
from caseload.llm.quality import QualityModel, score_documents, train_quality_model
from caseload.llm.simhash import find_near_duplicate_groups
from caseload.llm.substrings import remove_repeated_passages
from caseload.llm.tables import read_corpus_table
from caseload.storage import generate_folder_path

__all__ = [
    "archive_pages",
    "cut_repeated_passages",
    "group_near_duplicates",
    "nearest_embeddings",
    "plan_packing",
    "report_contamination",
    "score_quality",
    "store_token_ids",
    "strip_site_boilerplate",
]

STORED_END_ID = 2
PACKED_END_ID = 1


def archive_pages(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and read the records back without payloads."""
    target = target or generate_folder_path(spark, "warc")
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), target)
    return warc.read_warc(spark, target, payloads=False)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, neighbours: int = 20
) -> DataFrame:
    """Find nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % 20 == 0)
    index = PostingIndex.build(vectors)
    return index.search(queries, neighbours, index.tune(queries, neighbours))


def is_held_out() -> Column:
    """Return a predicate for the third of doc_ids held out from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_on_labeled_split(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train a classifier on `documents` with the labels in `data_dir` that are not held out."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train_quality_model(documents, labels.where(~is_held_out()))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and flag those held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_documents(documents, train_on_labeled_split(documents, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest doc_id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def strip_site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines repeated in more than 10% of the documents from the same source."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return remove_boilerplate(documents.select("doc_id", "source", "text"), "source")


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near-duplicate in an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark word overlap, with a count and hash of the matched items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def store_token_ids(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write all token ids, then read them back and return each document's location and checksum."""
    target = target or generate_folder_path(spark, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    token_files.write_tokens(
        documents, target, end_id=STORED_END_ID, metadata=("lang", "source")
    )
    return token_files.with_checksums(token_files.read_tokens(spark, target))


def plan_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a 4096-token sequence and an offset within it."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(documents, end_id=PACKED_END_ID, keep_tokens=False)
