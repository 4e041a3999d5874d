import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from groundtime.llm import class_model, exchange
from groundtime.llm.class_model import ClassModel, ClassModelConfig
from tests.llm.corpus import make_documents_df, lowercase_words, edge_case_rows
from tests.support import make_df, sort_rows, values

SMALL_SETTINGS = ClassModelConfig(classes=4, ending_pools=4, exchange_steps=8)
ONE_STEP_SETTINGS = ClassModelConfig(classes=4, ending_pools=4, exchange_steps=1)


def class_counts(bigrams, class_ids, num_classes):
    membership = np.eye(num_classes)[class_ids]
    return membership.T @ bigrams @ membership


def test_token_counts_and_base_score_match_reference(spark):
    rows = [
        *edge_case_rows(0),
        (10, "One TWO\x0bthree\xa0four É"),
        (11, "one é unseen"),
        (12, "two two"),
    ]
    held_out = {1, 6, 11}
    train_counts = Counter(
        token
        for doc_id, text in rows
        if doc_id not in held_out
        for token in [*lowercase_words(text), None]
    )
    expected = []
    for doc_id, text in rows:
        counts = [train_counts[token] for token in [*lowercase_words(text), None]]
        base_score = sum(
            math.log10((count + 1) / (train_counts.total() + len(train_counts) + 1))
            for count in counts
        )
        expected.append(
            (
                doc_id,
                doc_id in held_out,
                len(counts),
                sum(map(bool, counts)),
                train_counts.total(),
                base_score,
            )
        )

    actual = values(
        class_model.score(
            make_documents_df(spark, rows),
            F.col("doc_id").isin(held_out),
            ONE_STEP_SETTINGS,
            150_000,
        )
    )
    assert [row[:5] for row in actual] == [row[:5] for row in sort_rows(expected)]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in sort_rows(expected)], rel=1e-12
    )
    assert all(
        -math.inf < score < 0 and perplexity > 1 for *_, score, perplexity in actual
    )


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    # Synthetic data: sentences with three word categories in a fixed order.
    rng = random.Random(0)
    texts = [
        [f"{category}{rng.randrange(8)}" for category in ["who", "does", "what"] * 10]
        for _ in range(120)
    ]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)] + [
        (120, " ".join(reversed(texts[119])))
    ]
    scored_df = class_model.score(
        make_documents_df(spark, rows), F.col("doc_id") >= 100, SMALL_SETTINGS
    ).filter("held_out")
    *forward_rows, reversed_row = values(
        scored_df, "doc_id", "base_score", "score", "perplexity"
    )
    assert all(
        score > base_score and perplexity < 12
        for _, base_score, score, perplexity in forward_rows
    )
    assert reversed_row[1] == pytest.approx(forward_rows[-1][1])
    assert reversed_row[3] > 100


def test_clusters_words_regardless_of_frequency_rank_or_suffix(spark):
    # Synthetic data: 9,000 words with the same suffix in two alternating categories, each seen six times in training.
    rng, texts = random.Random(0), []
    for _ in range(7):
        pairs = [
            f"{a}aing {b}bing"
            for a, b in zip(
                rng.sample(range(4500), 4500), rng.sample(range(4500), 4500)
            )
        ]
        texts += [
            " ".join(f"the {pair}" for pair in pairs[start : start + 10])
            for start in range(0, 4500, 10)
        ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    config = ClassModelConfig(classes=4, ending_pools=4)
    scored_df = class_model.score(docs_df, F.col("doc_id") >= 6 * 450, config).filter(
        "held_out"
    )
    # With every word clustered correctly, the only uncertainty is a 1-in-4,500 choice for two of every three tokens.
    assert np.median(values(scored_df, "perplexity")) < 1.25 * 4500 ** (2 / 3)


def test_exchange_counts_all_bigrams_regardless_of_sharding(spark):
    rng = np.random.default_rng(2)
    first, second, counts = *rng.zipf(1.2, (2, 20_000)) % 9000, rng.integers(
        1, 4, 20_000
    )
    rows = np.column_stack([first, second, counts]).tolist()
    bigrams_df = make_df(
        spark, list(map(tuple, rows)), "first int, second int, count bigint"
    )
    initial_classes = np.array([0, *rng.integers(1, 4, 8999)])
    (class_ids, transitions), (sharded_class_ids, _) = (
        exchange.cluster_items(bigrams_df, initial_classes, 3, 1, shards=n)
        for n in (1, 7)
    )
    expected = np.zeros((4, 4))
    np.add.at(expected, (class_ids[first], class_ids[second]), counts)
    assert (transitions == expected).all()
    assert (class_ids == sharded_class_ids).all() and (
        class_ids != initial_classes
    ).any()


def test_exchange_recovers_true_classes(spark):
    true_classes = np.array([0, *[1, 2, 3] * 6])
    pairs = [
        (a, b, 5)
        for a in range(1, 19)
        for b in range(1, 19)
        if true_classes[b] == true_classes[a] % 3 + 1
    ]
    initial_classes = np.array([0, *np.random.default_rng(0).integers(1, 4, 18)])
    class_ids, transitions = exchange.cluster_items(
        make_df(spark, pairs, "first int, second int, count bigint"),
        initial_classes,
        3,
        12,
    )
    assert len(set(zip(true_classes, class_ids))) == len(set(class_ids)) == 4
    assert transitions.sum() == 5 * len(pairs)


def test_move_gain_equals_log_likelihood_delta():
    rng = np.random.default_rng(1)
    stream = rng.integers(0, 12, 500)
    class_ids = rng.integers(0, 4, 12)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(stream, 1), stream), 1)
    transitions = class_counts(bigrams, class_ids, 4)
    membership = np.eye(4)[class_ids]
    for item, current_class in enumerate(class_ids):
        outgoing = bigrams[item] @ membership
        incoming = bigrams.T[item] @ membership
        gains = exchange.insertion_gains(
            transitions, current_class, outgoing, incoming, bigrams[item, item]
        )
        counts_after_move = [
            class_counts(bigrams, np.where(np.arange(12) == item, target, class_ids), 4)
            for target in range(4)
        ]
        deltas = [
            exchange.log_likelihood(counts) - exchange.log_likelihood(transitions)
            for counts in counts_after_move
        ]
        assert gains - gains[current_class] == pytest.approx(deltas, abs=1e-8)


def test_next_token_probabilities_sum_to_one():
    # The end token, two seen words and one unseen in the first pool, one unseen in the second, and two frequent words.
    items = np.array([0, 1, 1, 1, 2, 3, 4])
    counts = np.array([2, 1, 3, 0, 0, 5, 6])
    transitions = np.array(
        [[0, 1, 1, 0], [1, 4, 4, 0], [1, 4, 1, 0], [0, 0, 0, 0]], float
    )
    model = ClassModel(
        ClassModelConfig(3, 2, 2),
        np.array([0, 1, 2, 1, 2]),
        transitions,
        np.array([0, 3, 1, 0]),
    )
    for previous in range(5):
        assert (
            10 ** model.log_probabilities(np.full(7, previous), items, counts)
        ).sum() == pytest.approx(1)


def test_handles_empty_input_and_empty_training_set(spark):
    assert (
        values(
            class_model.score(
                make_documents_df(spark, []), F.lit(False), ONE_STEP_SETTINGS
            )
        )
        == []
    )
    (row,) = values(
        class_model.score(
            make_documents_df(spark, [(1, "a b")]), F.lit(True), ONE_STEP_SETTINGS
        )
    )
    assert row[:6] == (1, True, 3, 0, 0, 0.0)
    assert -math.inf < row[6] < 0
