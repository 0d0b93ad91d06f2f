"""Tests for GRU gradients and for language identification on held-out and edge-case texts."""

from random import Random

import numpy as np
import pytest

from snapledger.llm.gru import PAD, Network
from snapledger.llm.language import (
    LanguageModel,
    filter_by_language,
    sample_training_windows,
)
from snapledger.session import create_small_df
from tests.compare import get_physical_plan, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    get_preserved_columns,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = Random(6)
    labelled_rows = [
        (generate_text(rng, 60, language), language)
        for language in SYLLABLES
        for _ in range(40)
    ]
    invalid_rows = [(None, "dd"), ("123", "dd"), ("unlabelled", None)]
    return LanguageModel.train(
        with_conflicting_columns(
            create_small_df(spark, labelled_rows + invalid_rows, LABELLED_SCHEMA)
        ),
        steps=80,
    )


def test_backpropagation_through_time_matches_numerical_gradients():
    rng = np.random.default_rng(1)
    network = Network.random(3, 4, rng, np.float64)
    windows = rng.integers(3, size=(6, 5))
    classes = rng.integers(4, size=5)
    windows[4:, 0] = PAD
    for weights, gradients in zip(
        network, network.gradient(windows, classes)[1], strict=True
    ):
        for index in np.ndindex(
            weights[:, :, :4].shape if weights is network.embedding else weights.shape
        ):
            weights[index] += 1e-6
            loss_plus = network.gradient(windows, classes)[0]
            weights[index] -= 2e-6
            loss_minus = network.gradient(windows, classes)[0]
            weights[index] += 1e-6
            assert gradients[index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-6, abs=1e-7
            )


def test_forward_pass_matches_bytewise_reference():
    network = Network.random(3, 4, np.random.default_rng(3), np.float64)
    text = b"one \xc3\xbc two"

    def softsign(values: np.ndarray) -> np.ndarray:
        return values / (1 + abs(values))

    def compute_logits(direction: int, symbols: bytes) -> list[np.ndarray]:
        state, logits = np.zeros(3), []
        for symbol in symbols:
            input_proj = network.embedding[:, direction, symbol]
            hidden_proj = state @ network.recurrent[:, direction]
            update, reset = (softsign(input_proj[:2] + hidden_proj[:2]) + 1) / 2
            state = (1 - update) * state + update * softsign(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits.append(network.output[direction] @ state)
        return logits

    exp_logits = np.exp(
        np.add(compute_logits(0, text), compute_logits(1, text[::-1])[::-1])
        + network.bias.T
    )
    assert network.probabilities(np.array([list(text)]).T)[:, :, 0] == pytest.approx(
        exp_logits / exp_logits.sum(axis=1)[:, None]
    )


def test_training_windows_are_sampled_across_entire_text(spark):
    text = "".join(letter * 20_000 for letter in "abcdefgh")
    windows = sample_training_windows(
        create_small_df(spark, [(text, "aa")], LABELLED_SCHEMA),
        per_language=5,
        most=5,
        per_text=8,
    )
    assert bytes(window[0] for _, window in windows) == b"abcdefgh"


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = Network.random(4, 2, np.random.default_rng(2), dtype=np.float64)
    windows = ([1, 2, 3], [9, 2, 3], [1, 2, 9], [1, 2, 3, PAD])
    middle_probs = [
        network.probabilities(np.array([window]).T)[1, 0, 0] for window in windows
    ]
    assert len(set(middle_probs[:3])) == 3 and middle_probs[3] == pytest.approx(
        middle_probs[0], abs=1e-15
    )


def test_identifies_held_out_texts_using_all_bytes(spark, model):
    rng = Random(7)
    expected = [*SYLLABLES] * 30
    texts = [generate_text(rng, rng.randint(5, 80), language) for language in expected]
    mixed_text = (
        f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 40_000, 'bb')}"
    )
    *short_rows, mixed_row = rows(
        model.identify(documents(spark, [*texts, mixed_text])),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert model.languages == tuple(SYLLABLES)
    assert [language for _, language, _ in short_rows] == expected
    assert mixed_row[1] == "bb" and 0.55 < mixed_row[2] < 0.8


def test_labels_every_byte(spark, model):
    first = generate_text(Random(8), 50, "aa")
    second = generate_text(Random(8), 50, "cc")
    labelled_df = model.label_bytes(documents(spark, [first + second, None]))
    (_, labels), (_, null_text_labels) = rows(labelled_df, "doc_id", "byte_languages")
    expected = [0] * len(first.encode()) + [2] * len(second.encode())
    assert (
        len(labels) == len(expected)
        and np.mean(np.equal(labels, expected)) > 0.95
        and null_text_labels == []
    )


def test_texts_without_letters_are_undetermined_and_no_rows_are_dropped(spark, model):
    identified_df = model.identify(
        with_conflicting_columns(documents(spark, [*EDGE_CASE_TEXTS, "12 + 3"]))
    )
    predictions = rows(identified_df, "doc_id", "lang_pred", "score")
    undetermined = {
        doc_id: score for doc_id, language, score in predictions if language == "und"
    }
    assert undetermined == dict.fromkeys([0, 1, 2, 3, len(EDGE_CASE_TEXTS)], 0)
    assert (
        all(0 <= score <= 1 for _, _, score in predictions)
        and len(predictions) == len(EDGE_CASE_TEXTS) + 1
    )
    assert get_preserved_columns(identified_df) == set(CONFLICTING_COLUMNS) - {
        "lang_pred",
        "score",
    }
    assert rows(model.identify(documents(spark, []))) == []


def test_ties_resolve_to_first_language_and_untrained_model_returns_undetermined(
    spark, model
):
    zero_weight_model = LanguageModel(
        model.languages, Network(*map(np.zeros_like, model.network))
    )
    assert rows(
        zero_weight_model.identify(documents(spark, ["word"])), "lang_pred"
    ) == [("aa",)]
    untrained_model = LanguageModel.train(create_small_df(spark, [], LABELLED_SCHEMA))
    assert rows(
        untrained_model.identify(documents(spark, ["word"])), "lang_pred", "score"
    ) == [("und", 0)]


def test_filter_preserves_columns_and_runs_inference_once(spark, model):
    texts = [generate_text(Random(9), 40, language) for language in SYLLABLES]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, " ".join(texts), None])
    )
    filtered_df = filter_by_language(docs_df, model, min_score=0.7)
    assert (rows(filtered_df, "doc_id"), filtered_df.columns) == (
        [(0,), (1,), (2,)],
        docs_df.columns,
    )
    assert rows(filter_by_language(docs_df, model, wanted=["bb"]), "doc_id") == [(1,)]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
