"""Text quality classification with a support vector machine on naive Bayes features (NBSVM).

Binary n-gram features are scaled by their log-count ratios (Wang and Manning, 2012), and a linear
hinge-loss model is fitted to them by dual coordinate descent (Hsieh et al., 2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from caseload.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    split_by_bytes,
    concat_ranges,
    is_run_start,
)
from caseload.llm.tables import hash_sample, select_texts_with_id
from caseload.llm.words import (
    WHITE_SPACE,
    Words,
    make_translation_table,
    hash_ngrams,
    mix_bits,
)
from caseload.session import add_package_to_workers
from caseload.storage import WorkFolder, materialize

FEATURE_BITS = 21
NUM_FEATURES = 1 << FEATURE_BITS

_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2, 3)
_CASE_SENSITIVE_TABLE = make_translation_table(WHITE_SPACE, lower_case=False)


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte >= 128 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint64)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits and hyperparameters for training.

    Training uses at most `max_rows` labelled documents, sampled by id hash, with at most
    `max_indicators` n-gram features in total. Documents are never truncated. `cost` is the SVM
    penalty parameter C, and `min_documents` is the minimum document frequency of an n-gram.
    """

    max_rows: int = 20_000
    max_indicators: int = 12_000_000
    cost: float = 1.0
    smoothing: float = 1.0
    min_documents: int = 2
    max_epochs: int = 100
    tolerance: float = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size model with a log-count ratio and a weight for each hashed n-gram.

    Binary features ignore repetition, so a paragraph of prose would outweigh pages of one repeated
    phrase. Each text is therefore split into as many equal sections of at least `section_words`
    words as possible, and its margin is the mean of the section margins.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    section_words: int = 256

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder as one Parquet row, omitting zero-ratio features."""
        features = np.flatnonzero(self.ratios)
        sparse_params = {
            "ratios": self.ratios[features],
            "weights": self.weights[features],
        }
        row = vars(self) | sparse_params | {"features": features}
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        """Load a model written by `save`. Its scores are bit-identical to the original's."""
        (row,) = spark.read.parquet(folder).toArrow().to_struct_array()
        ratios, weights = np.zeros((2, NUM_FEATURES), np.float32)
        features = row["features"].values.to_numpy()
        ratios[features], weights[features] = (
            row["ratios"].values,
            row["weights"].values,
        )
        return cls(ratios, weights, row["bias"].as_py(), row["section_words"].as_py())

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text, where 0.5 is the decision boundary."""
        words = Words(texts, _CASE_SENSITIVE_TABLE)
        counts = np.maximum(words.counts // self.section_words, 1)
        offsets = sizes_to_offsets(counts)
        doc_idx = words.owners
        section_in_doc = (
            concat_ranges(0, words.counts) * counts[doc_idx] // words.counts[doc_idx]
        )
        sections, features = extract_ngram_features(
            words, offsets[doc_idx] + section_in_doc
        )
        values = self.ratios[features].astype(np.float64)
        norms = np.sqrt(np.bincount(sections, values * values, offsets[-1]))
        sums = np.bincount(sections, values * self.weights[features], offsets[-1])
        margins = (
            np.add.reduceat(sums / np.where(norms > 0, norms, 1), offsets[:-1]) / counts
        )
        return (1 + np.tanh(margins + self.bias)) / 2

    def score_column(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a column that scores each full text. Null or empty texts use the bias alone."""
        add_package_to_workers(spark)
        model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            chunks = split_by_bytes([pa.record_batch([texts], ["text"])])
            return pa.array(
                np.concatenate([model.value.scores(chunk["text"]) for chunk in chunks])
            )

        # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every
        # expression that uses its result.
        return quality_score.asNondeterministic()(text)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a classifier on `text` and the 0/1 `label_col` of `labels`, joined on `doc_id`.

    Other label values, null ids, ids with conflicting labels and all other columns are ignored.
    Duplicate documents count once. With labels of only one class the model always predicts that
    class, and with no labels it scores everything 0.5.
    """
    texts = select_texts_with_id(documents)
    valid_labels = (
        labels.select("doc_id", col(label_col).alias("label"))
        .where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where(col("label").isin(0, 1))
        .join(texts.select("doc_id"), "doc_id", "semi")
    )
    with WorkFolder(documents.sparkSession, "examples") as folder:
        sampled_labels = hash_sample(
            materialize(valid_labels, folder), "doc_id", training.max_rows
        )
        examples = map_batches(
            texts.join(broadcast(sampled_labels), "doc_id"),
            _featurize_batches,
            "doc_id bigint, label double, size int, features array<int>",
        )
        examples = materialize(examples.distinct(), folder)
        sample = _limit_to_feature_budget(examples, training.max_indicators).toArrow()
    order = np.argsort(sample["doc_id"].to_numpy(), kind="stable")
    features = [row.values.to_numpy() for row in sample["features"]]
    return fit(
        [features[i] for i in order], sample["label"].to_numpy()[order], training
    )


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `score` and `predicted` columns without a shuffle.

    `predicted` is 1 when the score is at least 0.5.
    """
    scored = documents.withColumn("score", model.score_column(documents.sparkSession))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def extract_ngram_features(
    words: Words, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (group id, n-gram hash) pairs, grouping by each n-gram's first word.

    Word-shape n-grams are included alongside word n-grams, so that patterns such as all caps,
    symbol runs, menus and repeated words generalize to out-of-vocabulary words.
    """
    keys = []
    for tokens, sizes in (
        (words.hashes, _WORD_NGRAM_SIZES),
        (_compute_word_shapes(words), _SHAPE_NGRAM_SIZES),
    ):
        for size in sizes:
            starts = words.gram_starts(size)
            feature_ids = hash_ngrams(tokens, size)[starts].view(np.int64) & (
                NUM_FEATURES - 1
            )
            keys.append(group_ids[starts] << FEATURE_BITS | feature_ids)
    keys = np.sort(np.concatenate(keys))
    keys = keys[is_run_start(keys)]
    return keys >> FEATURE_BITS, keys & (NUM_FEATURES - 1)


def _compute_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's first, middle and last byte classes and whether it repeats the last word."""
    data = np.frombuffer(words.buffer, np.uint8)
    first_pos = words.starts[:-1]
    last_pos = words.starts[1:] - 2
    shapes = (is_run_start(words.hashes) | is_run_start(words.owners)).astype(np.uint64)
    for positions in (first_pos, (first_pos + last_pos) // 2, last_pos):
        shapes = shapes << np.uint64(8) | _BYTE_CLASSES[data[positions]]
    return mix_bits(shapes)


def _featurize_batches(batches: Batches) -> Iterator:
    for batch in split_by_bytes(batches):
        words = Words(batch["text"], _CASE_SENSITIVE_TABLE)
        doc_idx, features = extract_ngram_features(words, words.owners)
        sizes = np.bincount(doc_idx, minlength=len(batch))
        feature_lists = to_list_array(
            sizes_to_offsets(sizes), features.astype(np.int32)
        )
        yield batch["doc_id"], batch["label"], sizes, feature_lists


def _limit_to_feature_budget(examples: DataFrame, max_indicators: int) -> DataFrame:
    # The global window and the broadcast hold only one narrow row per document of a bounded sample.
    cumulative_size = (
        F.sum("size").over(Window.orderBy(xxhash64("doc_id"))).alias("so_far")
    )
    in_budget = examples.select("doc_id", cumulative_size).where(
        col("so_far") <= max_indicators
    )
    return examples.join(broadcast(in_budget), "doc_id", "semi")


def fit(
    features: list[np.ndarray], labels: np.ndarray, training: TrainingConfig
) -> QualityModel:
    """Fit a model to each document's distinct feature indices and 0/1 label."""
    ratios = log_count_ratios(features, labels, training)
    values = [ratios[row] for row in features]
    for row in values:
        row /= np.linalg.norm(row) or 1
    weights, bias = dual_coordinate_descent(
        features, values, 2.0 * labels - 1, training
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def log_count_ratios(
    features: list[np.ndarray], labels: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Return each n-gram's log-count ratio of class 1 to class 0, or zero if it is too rare."""
    counts = np.zeros((2, NUM_FEATURES), np.int32)
    for row, label in zip(features, labels):
        counts[int(label), row] += 1
    frequent_features = np.flatnonzero(counts.sum(axis=0) >= training.min_documents)
    negative, positive = counts[:, frequent_features] + training.smoothing
    ratios = np.zeros(NUM_FEATURES, np.float32)
    ratios[frequent_features] = np.log(positive / positive.sum()) - np.log(
        negative / negative.sum()
    )
    return ratios


def dual_coordinate_descent(
    features: list[np.ndarray],
    values: list[np.ndarray],
    signs: np.ndarray,
    training: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimizing half their squared norm plus `cost` * hinge loss.

    Each step solves exactly for one document's dual variable. The bias is the weight of a constant
    feature with value 1.
    """
    weights = np.zeros(NUM_FEATURES)
    bias = 0.0
    duals = [0.0] * len(features)
    hessian_diag = [float(row @ row) + 1 for row in values]
    rng = np.random.default_rng(0)
    for _ in range(training.max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(features)).tolist():
            gradient = signs[i] * (weights[features[i]] @ values[i] + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), training.cost)
            if dual != duals[i]:
                step = (dual - duals[i]) * signs[i]
                weights[features[i]] += step * values[i]
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < training.tolerance:
            break
    return weights, float(bias)
