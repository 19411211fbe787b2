"""Tests for the quality classifier. Low-quality examples are corrupted synthetic text."""

import numpy as np
import pyarrow as pa
import pytest

from caseload.llm import quality
from caseload.llm.quality import (
    QualityModel,
    TrainingConfig,
    score_documents,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXT_CORRUPTIONS = (
    lambda tokens: " ".join(f"{word.upper()}!!" for word in tokens),
    lambda tokens: " | ".join(tokens),
    lambda tokens: " ".join(word for word in tokens[:8] for _ in range(10)),
)


def make_labelled_rows(doc_ids: range) -> list[tuple]:
    return [
        (
            (n, make_text(80, n), 1)
            if n % 4
            else (n, TEXT_CORRUPTIONS[n // 4 % 3](words(80, n)), 0)
        )
        for n in doc_ids
    ]


def train_model(spark, rows: list[tuple], labels: list[tuple], **options):
    docs_df = make_documents_df(spark, [row[:2] for row in rows])
    return train_quality_model(
        docs_df,
        make_df(spark, LABELS_SCHEMA, labels),
        training=TrainingConfig(**options),
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_rows(range(120))
    return train_model(spark, rows, [(n, label) for n, _, label in rows])


def test_classifies_unseen_documents(spark, model):
    rows = make_labelled_rows(range(1000, 1100))
    scored_df = score_documents(
        make_documents_df(spark, [row[:2] for row in rows]), model
    )
    assert dict(scored_df.select("doc_id", "predicted").collect()) == {
        n: y for n, _, y in rows
    }


def test_scores_all_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "One"),
        (None, "no id"),
        (99, make_text(300_000, 0)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "predicted", "label"
    )
    scored = score_documents(docs_df, model).collect()
    assert len(scored) == len(rows) and {row.label for row in scored} == {"extra"}
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert len({row.score for row in scored if row.doc_id in (0, 1, 2)}) == 1


def test_corrupted_suffix_lowers_long_text_score(model):
    text = make_text(100_000, 0, vocabulary=20)
    clean_score, corrupted_score = model.scores(
        pa.array([text, f"{text} {make_labelled_rows(range(1))[0][1]}"])
    )
    assert corrupted_score < clean_score


@pytest.mark.parametrize("spoil", TEXT_CORRUPTIONS)
def test_long_text_is_classified_by_majority_content(model, spoil):
    corrupted = spoil(words(20, 1)) + " "
    texts = [
        f"{make_text(400, 2)} {corrupted * 300}",
        f"{make_text(6000, 2)} {corrupted * 3}",
    ]
    mostly_corrupted_score, mostly_clean_score = model.scores(pa.array(texts))
    assert mostly_corrupted_score < 0.5 < mostly_clean_score


def test_model_save_load_round_trip(spark, model, tmp_path):
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS,
            make_text(2000, 0),
            *(text for _, text, _ in make_labelled_rows(range(8))),
        ]
    )
    for name, original in (("fitted", model), ("unfitted", train_model(spark, [], []))):
        original.save(spark, str(tmp_path / name))
        loaded = QualityModel.load(spark, str(tmp_path / name))
        assert np.array_equal(loaded.scores(texts), original.scores(texts))


def test_training_ignores_row_order_duplicates_and_invalid_labels(spark, model):
    rows = make_labelled_rows(range(123))
    labels = [(n, label) for n, _, label in rows[:120]] * 2
    labels += [(120, None), (121, 0), (121, 1), (122, 7), (None, 1), (999, 0)]
    assert np.array_equal(
        train_model(spark, rows[::-1] * 2, labels).weights, model.weights
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_insufficient_labels_give_constant_prediction(spark, labels, predicted):
    rows = make_labelled_rows(range(8))
    scores = train_model(spark, rows, labels).scores(
        pa.array([text for _, text, _ in rows])
    )
    assert ((scores >= 0.5) == predicted).all()


def test_empty_input_returns_no_rows(spark):
    assert (
        score_documents(
            make_documents_df(spark, []), train_model(spark, [], [(1, 1)])
        ).collect()
        == []
    )


@pytest.mark.parametrize("bound", [{"max_rows": 10}, {"max_indicators": 1500}])
def test_training_sample_size_is_bounded(spark, monkeypatch, bound):
    monkeypatch.setattr(quality, "fit", lambda features, *_: features)
    rows = make_labelled_rows(range(60))
    sampled_features = train_model(
        spark, rows, [(n, label) for n, _, label in rows], **bound
    )
    assert 5 < len(sampled_features) <= bound.get("max_rows", 20)
    assert sum(map(len, sampled_features)) <= bound.get("max_indicators", 2000)


def test_log_count_ratios_match_hand_computed_values():
    features = [np.array(row) for row in ([0, 1], [0, 2], [1], [1])]
    ratios = quality.log_count_ratios(
        features, np.array([1, 1, 0, 0]), TrainingConfig()
    )
    assert ratios[:3] == pytest.approx(
        [np.log((3 / 5) / (1 / 4)), np.log((2 / 5) / (3 / 4)), 0]
    )


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 3))
    signs = np.sign(points[:, 0] + rng.normal(size=60) + 0.5)

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + np.maximum(1 - signs * (points @ params[:3] + params[3]), 0).sum()
        )

    strict_config = TrainingConfig(tolerance=1e-7, max_epochs=20_000)
    weights, bias = quality.dual_coordinate_descent(
        [np.arange(3)] * 60, list(points), signs, strict_config
    )
    solution = np.append(weights[:3], bias)
    assert objective(solution) < min(
        map(objective, rng.normal(solution, 0.01, (200, 4)))
    )
