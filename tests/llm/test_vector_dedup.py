import numpy as np
import pyarrow as pa
import pytest

from groundtime.llm import vector_dedup
from groundtime.llm.cap_filters import CapFilters, normalize_rows
from groundtime.llm.vector_dedup import find_duplicate_vectors
from tests.llm.corpus import components, with_clashing_columns
from tests.support import sort_rows, values


def make_embeddings_df(spark, rows):
    ids, vectors = zip(*rows) if rows else ([], [])
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    return with_clashing_columns(spark.createDataFrame(table).coalesce(3))


def vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(vectors):
    normalized = normalize_rows(vectors)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    component_ids = components(range(len(normalized)), np.argwhere(adjacency).tolist())
    return [
        (row, int(degree), component_ids[row], component_ids[row] == row)
        for row, degree in enumerate(adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize("tile_vectors", [1024, 16], ids=["in one piece", "in tiles"])
def test_counts_each_link_once_and_excludes_pairs_below_threshold(spark, tile_vectors):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.standard_normal((200, 64)))
    cluster = vectors_at_cosine(rng, np.repeat(base[:1], 80, axis=0), 0.975)
    chain = [base[1:2]]
    for _ in range(15):
        chain.append(vectors_at_cosine(rng, chain[-1], 0.96))
    above_threshold = vectors_at_cosine(rng, base[10:60], 0.951)
    below_threshold = vectors_at_cosine(rng, base[60:110], 0.949)
    vectors = np.concatenate(
        [
            base,
            cluster,
            cluster[:5],
            7 * base[2:5],
            *chain,
            above_threshold,
            below_threshold,
        ]
    ).astype(np.float32)
    vectors = rng.permutation(vectors)
    result_df = find_duplicate_vectors(
        make_embeddings_df(spark, list(enumerate(vectors))),
        recall=1 - 1e-6,
        tile_vectors=tile_vectors,
    )
    assert values(result_df) == brute_force(vectors)


def test_links_large_cluster_core_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    core = vectors_at_cosine(
        rng, np.repeat(normalize_rows(rng.standard_normal((1, 64))), 300, axis=0), 0.995
    )
    vectors = np.concatenate([core, core[:7], 1e30 * core[:3]]).astype(np.float32)
    compared_nodes = []
    original_verified = vector_dedup._verified

    def spy_verified(cells, threshold):
        compared_nodes.extend(values(cells, "node"))
        return original_verified(cells, threshold)

    monkeypatch.setattr(vector_dedup, "_verified", spy_verified)
    result_df = find_duplicate_vectors(
        make_embeddings_df(spark, list(enumerate(vectors))), tile_vectors=16
    )
    assert values(result_df) == brute_force(vectors)
    assert compared_nodes == []


def test_counts_each_core_to_periphery_link_once(spark):
    rng = np.random.default_rng(4)
    centre = np.repeat(normalize_rows(rng.standard_normal((1, 64))), 40, axis=0)
    rings = [
        vectors_at_cosine(rng, centre, cosine)
        for cosine in (0.999, 0.99, 0.987, 0.975, 0.955)
    ]
    # A vector just outside the core and its reflection about the centre fall just below the similarity threshold.
    reflected = 2 * 0.987 * centre - rings[2]
    vectors = rng.permutation(np.concatenate([*rings, reflected, rings[0][:5]])).astype(
        np.float32
    )
    result_df = find_duplicate_vectors(
        make_embeddings_df(spark, list(enumerate(vectors))),
        recall=1 - 1e-6,
        tile_vectors=32,
    )
    assert values(result_df) == brute_force(vectors)


@pytest.mark.parametrize(
    ("dimensions", "indexed"), [(3, 100), (64, 50_000), (384, 10**9)]
)
def test_filters_have_high_recall_at_threshold_and_few_random_collisions(
    dimensions, indexed
):
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.standard_normal((1000, dimensions)))
    neighbours = vectors_at_cosine(rng, vectors, 0.95)
    filters = CapFilters.tuned(dimensions, indexed, 0.95, recall=0.999)
    matched_rows, random_collisions = set(), 0
    for codebook in filters.codebooks():
        rows, directions = filters.list_decode(vectors, codebook)
        matched_rows |= {
            row
            for row, _ in set(zip(rows, directions))
            & set(zip(*filters.list_decode(neighbours, codebook)))
        }
        random_collisions += len(directions) - len(set(directions))
    assert len(matched_rows) >= 990
    assert dimensions == 3 or random_collisions < 50


def test_list_decode_returns_exactly_the_directions_meeting_cap_threshold():
    filters = CapFilters(dimensions=12, blocks=3, words=9, cap=0.5)
    vectors = normalize_rows(np.random.default_rng(2).standard_normal((50, 12)))
    (codebook,) = filters.codebooks()
    block_1, block_2, block_3 = codebook
    directions = (
        block_1[:, :, None, None]
        + block_2[:, None, :, None]
        + block_3[:, None, None, :]
    ).reshape(12, -1)
    assert np.linalg.norm(directions, axis=0) == pytest.approx(1, abs=1e-6)
    assert np.array_equal(
        filters.list_decode(vectors, codebook), np.nonzero(vectors @ directions >= 0.5)
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e38, 1e-40]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), None, 22, 23]]
    expected += [(20, 2, 20, True), (20, 2, 20, True), (21, 2, 20, False)]
    assert values(find_duplicate_vectors(make_embeddings_df(spark, rows))) == sort_rows(
        expected
    )


def test_empty_input_returns_empty_result(spark):
    result_df = find_duplicate_vectors(make_embeddings_df(spark, []))
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert values(result_df) == []
