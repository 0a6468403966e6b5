import numpy as np

from tallyward.llm import quality_classifier
from tallyward.llm.additive_model import fit_additive_model
from tallyward.llm.quality_classifier import score_quality, text_features, train_model
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows, documents, generate_text


def labels(spark, rows):
    return spark.createDataFrame(
        [(*row, 0) for row in rows], "doc_id long, label int, n_words int"
    )


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    targets = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def accuracy(model):
        return np.mean((model.predict(features[3000:]) >= 0.5) == targets[3000:])

    interaction_model = fit_additive_model(features[:3000], targets[:3000], n_pairs=1)
    assert (1, 3) in interaction_model.tables and accuracy(interaction_model) > 0.93
    assert (
        accuracy(fit_additive_model(features[:3000], targets[:3000], n_pairs=0)) < 0.6
    )


def test_feature_values_for_short_text(spark):
    row = text_features(documents(spark, [(1, "Go Go now!\nGo Go now!")])).first()
    assert (row.n_words, row.new_words, row.new_trigrams, row.new_lines) == (
        6,
        2 / 6,
        3 / 4,
        1 / 2,
    )
    assert (row.word_length, row.stutters, row.capitals, row.exclamations) == (
        16 / 6,
        2 / 6,
        4 / 21,
        2 / 21,
    )


def test_scores_unlabelled_documents_and_edge_cases(spark):
    # The low-quality texts are synthetic prose, deliberately corrupted for this test.
    transforms = [str, str, str.upper, lambda text: text.replace(" ", "### ")]
    rows = [(n, transforms[n % 4](generate_text(40 + n % 50, n))) for n in range(300)]
    label_rows = [(n, int(n % 4 < 2)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (5000, 0),
    ]
    docs = documents(spark, rows + make_edge_case_rows())
    scored = score_quality(docs, labels(spark, label_rows))
    scores = dict(scored.collect())
    assert collect_sorted_rows(scored, "doc_id") == collect_sorted_rows(docs, "doc_id")
    assert all((scores[n] >= 0.5) == (n % 4 < 2) for n in range(200, 300))
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[9001] == scores[9002]
    )


def test_training_respects_max_training_rows(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_additive_model", lambda features, targets: len(targets)
    )
    features = text_features(documents(spark, [(n, "a") for n in range(2000)]))
    assert (
        train_model(
            features,
            labels(spark, [(n, 1) for n in range(2000)]),
            max_training_rows=300,
        )
        == 300
    )


def test_empty_labels_or_documents(spark):
    assert collect_sorted_rows(
        score_quality(documents(spark, [(1, "a")]), labels(spark, []))
    ) == [(1, 0.5)]
    assert score_quality(documents(spark, []), labels(spark, [(1, 1)])).isEmpty()
