"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

1. Compute a MinHash signature of each document's shingle set using universal hash functions.
2. Collapse documents with identical sets into one node, so exact duplicates add no comparison cost.
3. Bucket the nodes by LSH band and compare signatures within each bucket to find candidate edges.
4. Fetch the texts of each candidate cluster once and verify its edges on the full shingle sets.
5. Compute connected components of the verified edges with the large-star/small-star algorithm.

Boilerplate shared by many documents creates large buckets of dissimilar documents. Counting each
document's shingles that also occur elsewhere prunes those comparisons without losing any match.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.llm.batches import limit_arrow_batch_size, iter_bounded_slices
from groundtime.llm.components import connected_components
from groundtime.llm.linking import CandidateFilter, find_spanning_edges
from groundtime.llm.rows import deduplicate_documents, exclude_doc_ids
from groundtime.llm.words import build_shingle_sets
from groundtime.operators.skew import Lookup
from groundtime.sources.scratch import stage

_SHINGLE_BATCH_SIZE = 256
_SHINGLES_PER_WEIGHT = 2048
# Pairs are still verified if their estimated similarity is up to this many standard deviations below the threshold.
_MAX_STD_DEVIATIONS = 4.5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s^band_rows)^bands. With the
    defaults that is 5 in a million at the threshold; a lower threshold needs fewer rows per band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    seed: int = 0
    # Target number of documents per comparison tile of a bucket or cluster. Does not affect recall.
    tile_documents: int = 1024

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set, keeping one byte of the minimum of each multiply-add-shift hash function."""
        num_hashes = self.bands * self.band_rows
        multipliers, addends = np.random.PCG64(self.seed).random_raw((2, num_hashes))
        min_hashes = np.full(
            (len(shingle_sets), num_hashes), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            keys = shingles & np.uint64(0xFFFFFFFF)
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                hashes = keys[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                hashes += addends
                np.minimum(row, hashes.min(axis=0), out=row)
        return (min_hashes >> np.uint64(32)).astype(np.uint8)

    def may_link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the signature pairs that agree in enough positions to need exact verification."""
        num_hashes = left.shape[1]
        std_dev = math.sqrt(num_hashes * self.threshold * (1 - self.threshold))
        return (left == right).sum(
            axis=1
        ) >= num_hashes * self.threshold - _MAX_STD_DEVIATIONS * std_dev

    def signature_matcher(self, table: pa.Table) -> Callable:
        """Return a predicate that applies `may_link` to the `signature` values of row pairs."""
        signatures = np.frombuffer(
            b"".join(table["signature"].to_numpy()), np.uint8
        ).reshape(table.num_rows, -1)
        return lambda left, right: self.may_link(signatures[left], signatures[right])

    def exact_matcher(self, table: pa.Table) -> Callable:
        """Return a predicate for row pairs whose exact Jaccard similarity on `text` meets the threshold."""
        shingle_sets = [
            shingles
            for texts in table["text"].chunks
            for shingles in build_shingle_sets(texts, self.shingle_words)
        ]
        signatures = self.signatures(shingle_sets)
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()

        def meets_threshold(left_set: np.ndarray, right_set: np.ndarray) -> bool:
            intersection_size = np.count_nonzero(
                right_set.take(right_set.searchsorted(left_set), mode="clip")
                == left_set
            )
            return intersection_size * denominator >= numerator * (
                len(left_set) + len(right_set) - intersection_size
            )

        def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = self.may_link(signatures[left], signatures[right])
            for i in np.flatnonzero(is_match):
                is_match[i] = meets_threshold(
                    shingle_sets[left[i]], shingle_sets[right[i]]
                )
            return is_match

        return match_pairs


def find_duplicate_groups(
    docs_df: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Two documents share an edge if the Jaccard similarity of their shingle sets meets the threshold.
    `component_id` is the smallest id in the connected component, and the document with that id is `kept`.

    Null texts and texts without words have no shingles and no edges. Rows with a null id also have no
    edges and are kept. Rows that share an id count as one document with multiple texts. Texts are
    never truncated, other columns are ignored, and empty input gives empty output.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    texts = docs_df.select(F.col("doc_id").cast("bigint"), "text")
    sketches_df = stage(_compute_sketches(texts, minhash))
    nodes_df = stage(
        sketches_df.filter("set_digest is not null")
        .groupBy("set_digest")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("signature").alias("signature"),
            (1 + F.first("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight"),
        )
    )
    node_texts_df = texts.withColumnRenamed("doc_id", "node")
    candidate_filter = partial(
        _filter_by_shingle_overlap, texts=node_texts_df, minhash=minhash
    )
    clusters_df = connected_components(
        _find_candidate_edges(nodes_df, candidate_filter, minhash)
    )
    components_df = connected_components(
        _find_verified_edges(
            clusters_df, nodes_df, node_texts_df, candidate_filter, minhash
        )
    )

    component_lookup = Lookup(
        nodes_df.join(components_df, "node", "left")
        .filter("copies > 1 or component < node")
        .selectExpr("set_digest", "coalesce(component, node) as component")
    )
    return (
        component_lookup.join(sketches_df.drop("signature"), ["set_digest"], "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) as component_id"
        )
        .withColumn("kept", F.expr("component_id <=> doc_id"))
    )


def drop_near_duplicates(docs_df: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows whose id `find_duplicate_groups` marks as `kept`, preserving all columns.

    Rows with the same id and text are also deduplicated.
    """
    return exclude_doc_ids(
        deduplicate_documents(docs_df),
        find_duplicate_groups(docs_df, minhash).filter("not kept"),
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_bounded_slices(batch["text"]):
                shingle_sets = build_shingle_sets(
                    batch["text"][batch_slice], minhash.shingle_words
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][batch_slice],
                        "n_shingles": [len(shingles) for shingles in shingle_sets],
                        "set_digest": [
                            xxhash.xxh3_128_digest(shingles)
                            for shingles in shingle_sets
                        ],
                        "signature": [
                            signature.tobytes()
                            for signature in minhash.signatures(shingle_sets)
                        ],
                    }
                )

    sketches_df = texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, set_digest binary, signature binary",
    )
    return sketches_df.withColumn(
        "set_digest",
        F.expr("if(n_shingles > 0 and doc_id is not null, set_digest, null)"),
    )


def _find_candidate_edges(
    nodes_df: DataFrame, candidate_filter: CandidateFilter, minhash: MinHash
) -> DataFrame:
    band_rows = minhash.band_rows
    bucket_exprs = [
        f"xxhash64({band}, substring(signature, {band * band_rows + 1}, {band_rows}))"
        for band in range(minhash.bands)
    ]
    members = nodes_df.selectExpr(
        f"explode(array({', '.join(bucket_exprs)})) as group", "node", "1 as weight"
    )
    signatures_df = nodes_df.select("node", "signature")
    return find_spanning_edges(
        members,
        signatures_df,
        minhash.signature_matcher,
        candidate_filter,
        minhash.tile_documents,
    )


def _find_verified_edges(
    clusters_df: DataFrame,
    nodes_df: DataFrame,
    texts: DataFrame,
    candidate_filter: CandidateFilter,
    minhash: MinHash,
) -> DataFrame:
    members = clusters_df.join(nodes_df, "node").selectExpr(
        "component as group", "node", "weight"
    )
    candidate_texts_df = Lookup(clusters_df.select("node")).join(
        texts, ["node"], "left_semi"
    )
    return find_spanning_edges(
        members,
        candidate_texts_df,
        minhash.exact_matcher,
        candidate_filter,
        minhash.tile_documents,
    )


def _filter_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each `node` of `members` that shares enough shingles with other components to possibly match one.

    At similarity s, at least a fraction s of each set's shingles occur in the other set. For the smaller
    set the bound is 2s / (1 + s), and `leads` is true for nodes that meet this stricter bound.
    """

    @F.arrow_udf("array<bigint>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, minhash.shingle_words)
        return pa.array(
            [shingles.view(np.int64) for shingles in shingle_sets], pa.list_(pa.int64())
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it again to check for empty arrays.
    sets_df = (
        Lookup(members)
        .join(texts, ["node"])
        .withColumn("shingles", extract_shingles.asNondeterministic()("text"))
    )
    shingles_df = sets_df.selectExpr(
        "node",
        "root",
        "bigint(array_size(shingles)) as size",
        "explode(shingles) as shingle",
    )
    shingle_flags_df = shingles_df.groupBy("shingle").agg(
        F.expr("min(root) < max(root) as several")
    )
    shared_shingle_lookup = Lookup(shingle_flags_df.filter("several").select("shingle"))
    numerator, denominator = Fraction(str(minhash.threshold)).as_integer_ratio()
    return (
        shared_shingle_lookup.join(shingles_df, ["shingle"], "left_semi")
        .groupBy("node", "size")
        .count()
        .filter(f"count * {denominator} >= size * {numerator}")
        .groupBy("node")
        .agg(
            F.expr(
                f"bool_or(count * {denominator + numerator} >= size * {2 * numerator}) as leads"
            )
        )
    )
