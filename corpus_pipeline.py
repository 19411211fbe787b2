"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory containing the
labels and the benchmark. Every stage except the last returns documents. Null text is treated as
empty, extra columns are preserved until packing, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from caseload.llm.decontamination import drop_contaminated
from caseload.llm.lines import remove_boilerplate
from caseload.llm.packing import pack_documents
from caseload.llm.queries import PACKED_END_ID, train_on_labeled_split
from caseload.llm.simhash import drop_near_duplicates
from caseload.llm.tables import read_corpus_table
from caseload.storage import materialize, scratch_space, get_shared_root


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with a quality classifier score below 0.5. Keep all if there are no labels."""
    return docs.where(train_on_labeled_split(docs, data_dir).score_column(spark) >= 0.5)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines repeated within a source and recompute `n_chars`. No documents are dropped."""
    cleaned_docs = remove_boilerplate(docs, "source", with_counts=False)
    return cleaned_docs.withColumn("n_chars", length("text").cast("bigint"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate to the first document of each SimHash cluster. Drop rows with a null doc_id."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or have a null doc_id."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each chunk's token ids and position."""
    return pack_documents(docs, end_id=PACKED_END_ID)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, data_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with scratch_space(spark):
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, data_dir))
        return materialize(packing_stage(spark, docs, data_dir), get_shared_root(spark))
