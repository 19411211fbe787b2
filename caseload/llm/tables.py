"""Schemas, readers and sampling helpers for the corpus tables, each one Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

SCHEMAS = {
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `data_dir/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id since results are keyed by it."""
    texts = documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return texts.where(col("doc_id").isNotNull())


def hash_sample_fraction(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Sample about `fraction` of the rows, taking the lowest key hashes, without a shuffle."""
    return df.where(xxhash64(key) / 2.0**64 + 0.5 < fraction)


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to `size` rows with the lowest key hashes, regardless of partitioning or row order.

    Rows are prefiltered so that each task does not send its own top `size` rows to a single task.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    return hash_sample_fraction(df, key, fraction).orderBy(xxhash64(key)).limit(size)
