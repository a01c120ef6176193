"""Test the language and toxicity classifiers on held-out data. The languages and insults are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from freightpaths.llm import language
from freightpaths.llm import toxicity as abuse
from freightpaths.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_predicted_language,
)
from freightpaths.llm.toxicity import calibrate, fit_toxicity_model, score_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support.sql import collect_sorted_rows
from tests.support.world import frame

# The first two languages share an alphabet, so only letter order distinguishes them.
SYLLABLES = {
    "ka": ["ka", "to", "mi", "ru", "ne"],
    "ok": ["ku", "te", "ma", "ri", "no"],
    "zh": ["жа", "ли", "до", "ны"],
}
INSULTS = {"ka": ["grobnak", "grobnik"], "ok": ["vexlum", "vexlor"], "zh": ["фырк"]}
LABELLED_SCHEMA = "doc_id long, text string, lang string, toxic int"


def generate_text(
    rng: random.Random, lang: str, n_words: int, n_insults: int = 0
) -> str:
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    ]
    for _ in range(n_insults):
        words.insert(rng.randrange(n_words), rng.choice(INSULTS[lang]))
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(10), []
    for doc_id in range(900):
        lang = rng.choice(list(SYLLABLES))
        toxic = int(rng.random() < 0.2)
        rows.append(
            (
                doc_id,
                generate_text(
                    rng, lang, rng.randint(8, 200), toxic * rng.randint(1, 3)
                ),
                lang,
                toxic,
            )
        )
    edge_rows = [
        (None, "kato", "ka", 0),
        (-1, None, "ka", 1),
        (-2, "kato", None, None),
        (-3, "", "zz", 0),
        rows[0],
    ]
    return frame(spark, LABELLED_SCHEMA, *rows, *edge_rows)


@pytest.fixture(scope="module")
def languages(labelled) -> LanguageModel:
    return fit_language_model(
        labelled.where("doc_id < 600 OR doc_id IS NULL"), steps=150
    )


@pytest.fixture(scope="module")
def toxicity(labelled, languages):
    return fit_toxicity_model(
        labelled, labelled.where("doc_id < 600 OR doc_id IS NULL"), languages, steps=150
    )


def test_identifies_language_of_held_out_texts(labelled, languages):
    predictions = (
        identify_languages(labelled.where("doc_id >= 600"), languages)
        .toArrow()
        .to_pandas()
    )
    assert (predictions.lang_pred == predictions.lang).mean() >= 0.99
    assert predictions.score.between(0.5, 1).all()


def test_prediction_uses_full_text_and_is_undetermined_without_letters(
    spark, languages
):
    rng = random.Random(11)
    texts = [
        None,
        "",
        "12 34 — 🙂 !",
        generate_text(rng, "ka", 2000) + " " + generate_text(rng, "ok", 90_000).upper(),
    ]
    docs_df = create_documents_df(spark, texts).selectExpr(
        "*", "'old' AS score", "0 AS row"
    )
    actual = collect_sorted_rows(
        identify_languages(docs_df, languages).selectExpr(
            "doc_id", "lang_pred", "round(score)"
        )
    )
    assert actual == [(0, "und", 0), (1, "und", 0), (2, "und", 0), (3, "ok", 1)]
    assert collect_sorted_rows(
        filter_by_predicted_language(docs_df, languages).drop("text")
    ) == [(3, "old", 0)]
    assert (
        filter_by_predicted_language(docs_df, languages, languages=["ka"]).count() == 0
    )


def test_training_windows_are_sampled_from_entire_text(spark, monkeypatch):
    monkeypatch.setattr(language, "_train", mock_train := Mock())
    text = "".join(letter * 20_000 for letter in "abcdefgh")
    fit_language_model(
        frame(spark, LABELLED_SCHEMA, (1, text, "ka", 0), (2, "z", "ok", 0)),
        windows_per_text=200,
    )
    assert set(b"".join(mock_train.call_args.args[1].to_pylist())) == set(b"abcdefghz")


def test_language_network_matches_reference_implementation(languages):
    text = (
        generate_text(random.Random(5), "ok", 12)
        + " KATO! "
        + generate_text(random.Random(5), "zh", 9)
    )
    data = bytes(
        byte if byte >= 0x80 or chr(byte).isalpha() else 32
        for byte in text.encode().lower()
    )
    logit_sum, n_letters = np.zeros(3), 0
    for start in range(0, len(data), 124):
        window = data[start : start + 128].ljust(128)
        pooled = [
            max(
                sum(
                    table[window[pos + offset], channel]
                    for offset, table in enumerate(bank)
                )
                for pos in positions
            )
            for bank in languages.filters
            for positions in [range(129 - len(bank))]
            for channel in range(bank.shape[2])
        ]
        logits = (
            np.maximum(pooled + languages.bias, 0) @ languages.weights
            + languages.intercept
        )
        logit_sum = logit_sum + logits * (128 - window.count(b" "))
        n_letters = n_letters + 128 - window.count(b" ")
    exp_logits = np.exp(logit_sum / n_letters)
    assert languages.probabilities(pa.array([text]))[0] == pytest.approx(
        exp_logits / exp_logits.sum(), rel=1e-4
    )


def test_ties_resolve_to_first_language_and_unknown_language_raises(spark, languages):
    uniform_model = replace(
        languages, weights=0 * languages.weights, intercept=0 * languages.intercept
    )
    docs_df = create_documents_df(spark, ["жали"] * 2)
    assert (
        collect_sorted_rows(
            identify_languages(docs_df, uniform_model).select("lang_pred")
        )
        == [("ka",)] * 2
    )
    with pytest.raises(ValueError, match="but not .'fr'"):
        filter_by_predicted_language(docs_df, languages, languages=["ka", "fr"])


def test_toxicity_network_matches_reference_implementation(toxicity):
    network = toxicity.network
    word_counts = np.array([5, 0, 1, 9])
    embeddings = (
        np.random.default_rng(1)
        .normal(size=(4, word_counts.sum(), 4))
        .astype(np.float32)
    )
    expected = []
    for text_embeddings in np.split(
        embeddings.transpose(1, 0, 2), np.cumsum(word_counts)[:-1]
    ):
        word_features = [
            [*word[:, 0], min(word[:2, 0]), *word[:, 1:].sum(axis=0)]
            for word in text_embeddings
        ]
        padded, logit = [[0] * 8] * 2 + word_features + [
            [0] * 8
        ] * 2, network.intercept[0]
        for channel, weights in enumerate(network.filters):
            responses = sorted(
                weights @ np.ravel(padded[pos : pos + 3])
                for pos in range(len(word_features) + 2)
            )
            for rank, response in zip((2, 1, 0), reversed(responses)):
                logit += network.weights[rank, channel] * max(
                    response + network.bias[channel], 0
                )
        expected.append(logit)
    assert network.logits(embeddings, word_counts) == pytest.approx(expected, rel=1e-4)


def test_toxicity_gradients_match_finite_differences(monkeypatch):
    rng = np.random.default_rng(4)
    labels = np.array([0, 1])
    network = abuse._init_network(rng)
    network.bias[:] = rng.normal(0, 0.3, network.bias.shape)
    network.table[:, 1:] = rng.normal(0, 0.3, (len(network.table), 3))
    corpus = abuse._TrainingTexts(
        [pa.array(["a b c d e f", "g h i j k"])], labels, network.table
    )
    monkeypatch.setattr(abuse, "Adam", mock_optimiser := Mock())
    abuse._train(network, corpus, labels, 1, rng)

    def compute_loss() -> float:
        logits = network.logits(*corpus.embed(labels)[1:])
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for parameter, gradient in zip(
        mock_optimiser.call_args.args[0],
        mock_optimiser().step.call_args.args[0],
        strict=True,
    ):
        loss_before = compute_loss()
        parameter += 1e-3 * gradient
        assert compute_loss() - loss_before == pytest.approx(
            1e-3 * (gradient**2).sum(), rel=0.02
        )


def test_toxicity_embedding_updates_match_finite_differences(monkeypatch):
    rng = np.random.default_rng(4)
    labels = np.array([0, 1])
    network = abuse._init_network(rng)
    network.bias[:] = rng.normal(0, 0.3, network.bias.shape)
    network.table[:, 1:] = rng.normal(0, 0.3, (len(network.table), 3))
    corpus = abuse._TrainingTexts(
        [pa.array(["a b c d e f", "g h i j k"])], labels, network.table
    )
    corpus.trainable[:], initial_table = True, network.table.copy()
    monkeypatch.setattr(abuse, "Adam", Mock())
    abuse._train(network, corpus, labels, 1, rng)
    gradient = (initial_table - network.table) / abuse._EMBEDDING_RATE

    def compute_loss(table: np.ndarray) -> float:
        network.table[:] = table
        logits = network.logits(*corpus.embed(labels)[1:])
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for delta in (1e-3 * np.sign(gradient), rng.normal(0, 3e-4, initial_table.shape)):
        assert (
            compute_loss(initial_table + delta) - compute_loss(initial_table - delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=0.05)
    assert gradient[:, 1:].any() and not gradient[:, 0].any()


def test_language_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    filters = tuple(rng.normal(size=(width, 256, 2)) for width in (1, 3))
    model = LanguageModel(
        ("a", "b", "c"),
        filters,
        rng.normal(size=4),
        rng.normal(size=(4, 3)),
        np.zeros(3),
    )
    windows = rng.integers(256, size=(20, 6))
    labels = np.arange(6) % 3

    def compute_loss() -> float:
        pooled = np.hstack(
            [response.max(axis=0) for response in model.responses(windows)]
        )
        return -model.classify(pooled)[1][np.arange(6), labels].mean()

    parameters = [*model.filters, model.bias, model.weights, model.intercept]
    for parameter, gradient in zip(
        parameters, language._compute_gradients(model, windows, labels), strict=True
    ):
        loss_before = compute_loss()
        delta = rng.normal(0, 1e-7, parameter.shape)
        parameter += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-2
        )


def test_toxicity_recall_and_false_positive_rate_on_held_out_texts(labelled, toxicity):
    predictions = (
        score_toxicity(labelled.where("doc_id >= 600"), toxicity).toArrow().to_pandas()
    )
    assert predictions.predicted[predictions.toxic == 1].mean() >= 0.95
    assert predictions.predicted[predictions.toxic == 0].mean() <= 0.01
    assert ((predictions.score >= 0.7) == predictions.predicted).all()


def test_sharded_training_uses_all_labelled_texts_and_stays_accurate(
    spark, labelled, languages, monkeypatch
):
    monkeypatch.setattr(abuse, "SHARD_BYTES", 1 << 20)
    rows = [(doc_id, f"kato only{doc_id}", "ka", 0) for doc_id in range(1000, 6000)]
    rows.append((6000, "kato" + " " * (1 << 20) + "only6000", "ka", 0))
    docs_df = labelled.where("doc_id < 600").union(frame(spark, LABELLED_SCHEMA, *rows))
    model = fit_toxicity_model(docs_df, docs_df, languages, steps=150)
    (unique_word_indices,) = abuse._embedding_indices_by_text(
        pa.array([" ".join(f"only{doc_id}" for doc_id, *_ in rows)])
    )
    assert (model.network.table[unique_word_indices[:2], 0].min(axis=0) < 0).all()
    predictions = (
        score_toxicity(labelled.where("doc_id >= 600"), model).toArrow().to_pandas()
    )
    assert predictions.predicted[predictions.toxic == 1].mean() >= 0.95
    assert predictions.predicted[predictions.toxic == 0].mean() <= 0.01


def test_training_covers_every_text_regardless_of_step_count():
    rng = np.random.default_rng(4)
    labels = np.array([0] * 97 + [1] * 3)
    network = abuse._init_network(rng)
    corpus = abuse._TrainingTexts(
        [pa.array([f"word{i}" for i in range(100)])], labels, network.table
    )
    corpus.embed = Mock(wraps=corpus.embed)
    abuse._train(network, corpus, np.arange(100), 1, rng)
    assert {
        text_index
        for call in corpus.embed.call_args_list
        for text_index in call.args[0]
    } == set(range(100))


def test_trailing_insult_is_detected_without_leaking_into_next_text(spark, toxicity):
    long_text = generate_text(random.Random(12), "ka", 150) * 600
    texts = [
        long_text,
        f"{long_text} GROBNAK! grobnik",
        "kato",
        "grobnak grobnik",
        "kato",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = (
        frame(spark, "doc_id long, text string", *enumerate(texts))
        .coalesce(1)
        .selectExpr("*", "'old' AS score")
    )
    predictions = (
        score_toxicity(docs_df, toxicity).drop("text").orderBy("doc_id").collect()
    )
    assert [row.predicted for row in predictions[:8]] == [0, 1, 0, 1, 0, 0, 0, 0]
    assert predictions[2].score == pytest.approx(predictions[4].score) and predictions[
        5
    ].score == pytest.approx(predictions[6].score)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_calibrates_threshold_per_language():
    rng = np.random.default_rng(3)
    labels, language_ids = rng.integers(2, size=(2, 4000))
    logits = rng.normal(4 * labels + 3 * language_ids)
    thresholds, slope = calibrate(logits, labels, language_ids, 3, np.ones(4000))
    assert thresholds[:2] == pytest.approx([2, 5], abs=0.2)
    assert slope > 0 and 2 <= thresholds[2] <= 5


def test_models_fitted_on_empty_input_return_default_predictions(labelled):
    empty_df = labelled.limit(0)
    sample_df = labelled.where("doc_id BETWEEN 1 AND 3")
    language_model = fit_language_model(empty_df)
    assert (
        collect_sorted_rows(
            identify_languages(sample_df, language_model).select("lang_pred", "score")
        )
        == [("und", 0.0)] * 3
    )
    toxicity_model = fit_toxicity_model(empty_df, empty_df, language_model)
    assert (
        collect_sorted_rows(
            score_toxicity(sample_df, toxicity_model).select("predicted")
        )
        == [(0,)] * 3
    )
    assert (
        collect_sorted_rows(score_toxicity(empty_df, toxicity_model))
        == collect_sorted_rows(filter_by_predicted_language(empty_df, language_model))
        == []
    )
