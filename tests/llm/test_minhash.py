import random
from itertools import combinations

import pytest

from groundtime.llm import linking, minhash
from groundtime.llm.components import connected_components
from groundtime.llm.linking import find_spanning_edges
from groundtime.llm.minhash import MinHash
from groundtime.llm.words import build_shingle_sets
from tests.llm.corpus import (
    components,
    make_documents_df,
    lowercase_words,
    edge_case_rows,
    make_text,
    text_array,
    words,
)
from tests.support import make_df, sort_rows, limits, values


def shingles(text, width):
    tokens = lowercase_words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force(rows, width):
    doc_shingles = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 100 * len(x & y) >= 80 * len(x | y)
    ]
    component_ids = components([doc_id for doc_id, _ in rows], edges)
    return sort_rows(
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, shingle_set in doc_shingles
    )


def make_near_duplicates():
    """Build synthetic exact duplicates, variants above and below the threshold, and a chain of transitive matches."""
    rng = random.Random(0)
    texts = [make_text(seed, 40) for seed in range(20)] + [make_text("copied", 30)] * 40
    base_words = words(rng, 100)
    for num_edits in [1, 2, 3, 4, 5, 6, 7, 9] * 5:
        edit_positions = rng.sample(range(100), num_edits)
        texts.append(
            " ".join(
                f"x{rng.random()}" if i in edit_positions else word
                for i, word in enumerate(base_words)
            )
        )
    stream = [f"w{i}" for i in range(400)]
    texts += [" ".join(stream[start : start + 100]) for start in range(0, 300, 10)]
    # The first pair shares 8 of 10 bigrams, exactly the threshold. The second shares 7 of 9.
    texts += [
        "a b c d e f g h i j",
        "A B\tc d\ne f g h i z",
        "k l m n o p q r s",
        "k l m n o p q r z",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("settings", "sizes"),
    [
        (MinHash(2), {}),
        (MinHash(2, tile_documents=8), {"broadcast_bytes": 0, "crowded_rows": 20}),
    ],
    ids=["in one piece", "in tiles and salted"],
)
def test_duplicate_groups_match_brute_force(spark, settings, sizes):
    rows = make_near_duplicates() + edge_case_rows(1000)
    with limits(spark, **sizes):
        assert values(
            minhash.find_duplicate_groups(make_documents_df(spark, rows), settings)
        ) == brute_force(rows, 2)


def test_skips_cross_tile_comparison_for_documents_sharing_only_a_passage(
    spark, monkeypatch
):
    def make_unique_text(prefix, count):
        return " ".join(f"{prefix}-{i}" for i in range(count))

    # Synthetic data: a shared passage makes up 74% or 83% of most texts, too little to make any two near-duplicates.
    passage = make_unique_text("passage", 100)
    rows = [
        (doc_id, f"{passage} {make_unique_text(doc_id, 35 if doc_id < 100 else 20)}")
        for doc_id in range(160)
    ]
    rows += [(200 + doc_id, f"{text} changed") for doc_id, text in rows[::20]]
    compared_nodes = set()
    leader_nodes = set()
    original_remaining_cells = linking._remaining_cells

    def spy_remaining_cells(members, tile_weight):
        compared_nodes.update(values(members, "node"))
        leader_nodes.update(values(members.filter("leads"), "node"))
        return original_remaining_cells(members, tile_weight)

    monkeypatch.setattr(linking, "_remaining_cells", spy_remaining_cells)
    settings = MinHash(tile_documents=4)
    assert values(
        minhash.find_duplicate_groups(make_documents_df(spark, rows), settings)
    ) == brute_force(rows, 5)
    near_duplicate_nodes = {(doc_id,) for doc_id, _ in rows if doc_id % 20 == 0}
    # The longer texts are pruned. The shorter ones could still contain a leader, so are compared only with leaders.
    assert compared_nodes <= near_duplicate_nodes | {
        (doc_id,) for doc_id in range(100, 160)
    }
    assert leader_nodes <= near_duplicate_nodes

    # The passage alone is a near-duplicate of each shorter text, so it merges them into one component.
    rows.append((999, passage))
    assert values(
        minhash.find_duplicate_groups(make_documents_df(spark, rows), settings)
    ) == brute_force(rows, 5)


def test_overlap_filter_keeps_pairs_exactly_at_threshold(spark):
    texts = ["a b c d e f g h i", "a b c d e f g h z", "k l m n", "k l m n o"]
    rows = [
        *enumerate(texts),
        (4, "k l m x"),
        (5, "p q r s"),
        (6, "p q r s"),
        (6, None),
    ]
    roots_df = make_df(
        spark, [(node, min(node, 5)) for node in range(7)], "node bigint, root bigint"
    )
    filtered_df = minhash._filter_by_shingle_overlap(
        roots_df,
        make_df(spark, rows, "node bigint, text string"),
        MinHash(shingle_words=1),
    )
    assert values(filtered_df) == [(0, True), (1, True), (2, True), (3, False)]


def test_deduplication_keeps_one_document_per_group_and_preserves_schema(spark):
    rows = make_near_duplicates() + edge_case_rows(1000)
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = minhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id") == sort_rows(
        {(doc_id,) for doc_id, *_, is_kept in brute_force(rows, 5) if is_kept}
    )


def test_removes_duplicate_rows_but_keeps_distinct_texts_with_same_id(spark):
    expected = [
        (1, "first text", "a"),
        (1, "second text", "b"),
        (None, "no id", "a"),
        (2, None, "a"),
        (3, "alone", "a"),
    ]
    rows = [*expected, (1, "first text", "b"), *expected[:4] * 3]
    deduplicated_df = minhash.drop_near_duplicates(
        make_documents_df(spark, rows, "doc_id bigint, text string, source string")
    )
    assert values(deduplicated_df, "doc_id", "text", "source") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    groups_df = minhash.find_duplicate_groups(make_documents_df(spark, []))
    assert (
        groups_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert values(groups_df) == []


def test_signatures_estimate_jaccard_and_lsh_bands_find_pairs_at_threshold():
    texts = [
        " ".join(f"{pair}-{n}" for n in range(shift, shift + 90))
        for pair in range(500)
        for shift in (0, 10)
    ]
    settings = MinHash(shingle_words=1)
    signatures = settings.signatures(build_shingle_sets(text_array(texts), 1))
    hash_matches = signatures[::2] == signatures[1::2]
    assert hash_matches.mean() == pytest.approx(0.8, abs=0.01)
    assert hash_matches.reshape(500, settings.bands, -1).all(axis=2).any(axis=1).all()
    assert settings.may_link(signatures[::2], signatures[1::2]).all()


@pytest.mark.parametrize(
    ("alike", "leads"),
    [(900, "true"), (0, "node % 2 = 1")],
    ids=["mostly one colour", "pairs with one leader"],
)
def test_skewed_group_is_linked_in_tiles_without_enumerating_all_pairs(
    spark, alike, leads
):
    def flag_leaders(nodes_df):
        return nodes_df.selectExpr("node", f"{leads} as leads")

    def make_colour_matcher(table):
        cell_counts = table.group_by(["tile", "other_tile"]).aggregate(
            [([], "count_all")]
        )
        assert max(cell_counts["count_all"].to_pylist()) < 200
        colours = table["colour"].to_numpy()
        return lambda left, right: colours[left] == colours[right]

    members_df = spark.range(1000).selectExpr("0 as group", "id as node", "1 as weight")
    colours_df = spark.range(1000).selectExpr(
        "id as node", f"if(id < {alike}, 0, id div 2 * 2) as colour"
    )
    edges = values(
        find_spanning_edges(
            members_df, colours_df, make_colour_matcher, flag_leaders, tile_weight=50
        )
    )
    assert components(range(1000), edges) == dict(values(colours_df))
    assert len(edges) < 25_000


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (999, 500),
        (1000, 1000),
        (None, 3),
    ]
    components_df = connected_components(
        make_df(spark, edges, "node bigint, other bigint")
    )
    assert values(components_df) == [(node, 0) for node in range(200)] + [
        (node, 500) for node in [*range(500, 900), 999]
    ]
