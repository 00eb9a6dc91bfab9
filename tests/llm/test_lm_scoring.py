"""Tests for language model scoring.

The GRU is checked against a step-by-step reference implementation and numerical gradients. Document scores are
checked against reference SQL and evaluated on held-out text.
"""

from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from routeshift.llm import gru, queries
from routeshift.llm.gru import Network, Trainer
from routeshift.llm.lm_scoring import ModelSettings, score_documents
from routeshift.llm.ragged import Ragged
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    run_reference_sql,
    with_extra_columns,
)
from tests.support import assert_same_rows, make_df

NETWORK = Network(hidden=5, class_bounds=(0, 1, 4, 9), end=2)
SMALL_MODEL_SETTINGS = ModelSettings(
    hidden=8, words=12, endings=16, classes=4, updates=32
)


def random_weights(rng: np.random.Generator) -> np.ndarray:
    return rng.normal(0, 0.6, len(NETWORK.initial_weights(np.ones(9), 0)))


def reference_log_likelihood(weights: np.ndarray, tokens: list[int]) -> float:
    w_input, w_recurrent, w_class, w_token = NETWORK.unpack(weights)
    state, log_likelihood = np.zeros(NETWORK.hidden), 0.0
    for prev_token, token in zip([NETWORK.end, *tokens], tokens):
        reset, update = (
            1
            / (1 + np.exp(-2 * (w_input[gate, prev_token] + state @ w_recurrent[gate])))
            for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            w_input[2, prev_token] + reset * (state @ w_recurrent[2])
        )
        class_id = np.searchsorted(NETWORK.class_bounds, token, side="right") - 1
        class_exp, token_exp = (
            np.exp(matrix @ np.append(state, 1)) for matrix in (w_class, w_token)
        )
        log_likelihood += np.log(
            class_exp[class_id]
            / class_exp.sum()
            * token_exp[token]
            / token_exp[slice(*NETWORK.class_bounds[class_id:][:2])].sum()
        )
    return log_likelihood


@pytest.mark.parametrize("states_per_window", [1, 7, 10_000])
def test_hidden_state_persists_across_windows_and_resets_between_documents(
    monkeypatch, states_per_window
):
    monkeypatch.setattr(gru, "_STATES_PER_WINDOW", states_per_window)
    rng = np.random.default_rng(1)
    weights = random_weights(rng)
    rows = [
        [*rng.choice([0, 1, 3, 4, 8], length), NETWORK.end]
        for length in (3, 0, 60, 3, 17, 0)
    ]
    actual = NETWORK.log_likelihoods(weights, Ragged.of_lists(rows, np.uint16))
    assert actual == pytest.approx(
        [reference_log_likelihood(weights, row) for row in rows]
    )


def test_scores_do_not_depend_on_batch_position():
    rng = np.random.default_rng(8)
    weights = random_weights(rng).astype(np.float32)
    order = rng.permutation(900)
    rows = np.column_stack([rng.integers(3, 9, (900, 40)), np.full(900, NETWORK.end)])
    original, shuffled = (
        NETWORK.log_likelihoods(weights, Ragged.of_lists(batch, np.uint16))
        for batch in (rows, rows[order])
    )
    assert shuffled == pytest.approx(original[order], rel=0, abs=1e-10)


def test_large_logits_do_not_overflow_float32():
    weights = random_weights(np.random.default_rng(7))
    row = [0, 8, 3, 4, 1, NETWORK.end]
    for matrix in NETWORK.unpack(weights)[2:]:
        matrix[:, -1] += 150
    (actual,) = NETWORK.log_likelihoods(
        weights.astype(np.float32), Ragged.of_lists([row], np.uint16)
    )
    assert actual == pytest.approx(reference_log_likelihood(weights, row), abs=1e-3)


@pytest.mark.parametrize("states_per_block", [5, 512])
def test_backpropagation_matches_numerical_gradient(monkeypatch, states_per_block):
    monkeypatch.setattr(gru, "_STATES_PER_BLOCK", states_per_block)
    rng = np.random.default_rng(2)
    weights = random_weights(rng)
    window = (*rng.integers(0, 9, (2, 6, 4)), rng.normal(0, 0.5, (4, NETWORK.hidden)))
    assert (window[0][1:] == NETWORK.end).any()
    numerical_grad = [
        (
            NETWORK.gradient(weights + delta, *window)[0]
            - NETWORK.gradient(weights - delta, *window)[0]
        )
        / 2e-6
        for delta in np.eye(len(weights)) * 1e-6
    ]
    sparse_grad = NETWORK.gradient(weights, *window)[1]
    dense_grad = np.zeros_like(weights)
    input_grad, recurrent_grad, class_grad, token_grad = NETWORK.unpack(dense_grad)
    (
        input_grad[:, sparse_grad.reads],
        recurrent_grad[:],
        class_grad[:],
        token_grad[sparse_grad.rivals],
    ) = sparse_grad[:4]
    assert dense_grad == pytest.approx(numerical_grad, abs=1e-6)


def test_sparse_update_leaves_weights_of_absent_tokens_unchanged():
    trainer = Trainer(
        NETWORK, random_weights(np.random.default_rng(5)), learning_rate=0.03, window=16
    )
    trainer.learn(np.arange(9, dtype=np.uint16), lanes=1)
    before = NETWORK.unpack(trainer.weights.copy())
    trainer.learn(np.array([1, 3, NETWORK.end] * 20, np.uint16), lanes=1)
    after = NETWORK.unpack(trainer.weights)
    assert np.flatnonzero(
        (before.inputs != after.inputs).any(axis=(0, 2))
    ).tolist() == [1, 2, 3]
    assert np.flatnonzero((before.units != after.units).any(axis=1)).tolist() == [
        1,
        2,
        3,
    ]


def test_scores_do_not_depend_on_partitioning(spark):
    rng = Random(6)
    docs = documents(spark, [prose(rng, 40) for _ in range(900)])
    settings = replace(SMALL_MODEL_SETTINGS, updates=1)
    assert_same_rows(
        *(
            score_documents(docs.repartition(n_partitions), settings=settings)
            for n_partitions in (1, 64)
        )
    )


def test_training_learns_multi_step_dependencies():
    keys = np.random.default_rng(3).choice([4, 5], 6000)
    trainer = Trainer(
        NETWORK, NETWORK.initial_weights(np.ones(9), 0), learning_rate=0.03, window=16
    )
    trainer.learn(
        np.array([[key, 0, 1, 3, key, NETWORK.end] for key in keys], np.uint16).ravel(),
        lanes=7,
    )
    rows = [[4, 0, 1, 3, last_token, NETWORK.end] for last_token in (4, 5)]
    match_prob, mismatch_prob = np.exp(
        NETWORK.log_likelihoods(trainer.weights, Ragged.of_lists(rows, np.uint16))
    )
    assert match_prob > 0.3 > 0.02 > mismatch_prob


def test_counts_are_exact_whether_broadcast_or_joined(spark):
    rng = Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(prose(rng, 50) for _ in range(40)),
        prose(rng, 30_000, "fr"),
    ]
    docs = documents(spark, texts).withColumn("held_out", expr("doc_id % 3 = 0"))
    input_df = with_extra_columns(docs.coalesce(1), "score", "training", "lot", "units")
    broadcast_rows, joined_rows = (
        collect_sorted_by_id(
            score_documents(
                input_df,
                ~col("held_out"),
                settings,
                keep=["doc_id", "held_out", "score"],
            )
        )
        for settings in (
            SMALL_MODEL_SETTINGS,
            replace(SMALL_MODEL_SETTINGS, common_words=60),
        )
    )
    assert_same_rows(
        [row[:-1] for row in broadcast_rows], run_reference_sql("unigram_scores", docs)
    )
    assert_same_rows(joined_rows, broadcast_rows)
    assert all(-np.inf < row.score < 0 for row in joined_rows)


def test_untrained_network_probabilities_sum_to_one(spark):
    """With a zero learning rate, tokens are independent, so a one-word text's score gives that word's probability."""
    words = ["a", "b", "c", "d", "unseen"]
    docs = documents(spark, ["", *words, "a a a b b c d"])
    settings = ModelSettings(words=2, endings=1, classes=2, learning_rate=0)
    eos_prob, *one_word_probs = (
        10**row.score
        for row in collect_sorted_by_id(
            score_documents(docs, expr("doc_id = 6"), settings)
        )[:-1]
    )
    assert eos_prob + sum(one_word_probs) / eos_prob == pytest.approx(1, abs=1e-5)


def test_handles_duplicate_rows_empty_training_set_and_empty_input(spark):
    duplicate_docs = make_df(spark, DOCUMENTS_SCHEMA, [(None, "a b")] * 2)
    rows = score_documents(
        duplicate_docs, lit(None).cast("boolean"), SMALL_MODEL_SETTINGS
    ).collect()
    assert [row[:-1] for row in rows] == [(None, 3, 0, 0, 0.0)] * 2
    assert [row.score for row in rows] == pytest.approx(
        [-3 * np.log10(SMALL_MODEL_SETTINGS.endings + 1)] * 2
    )
    assert (
        score_documents(documents(spark, []), settings=SMALL_MODEL_SETTINGS).collect()
        == []
    )


def test_network_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    rows = queries.recurrent_scores(spark, data_dir).filter("held_out").collect()
    assert sum(row.score - row.base_score for row in rows) > 0.25 * sum(
        row.n_tokens for row in rows
    )
