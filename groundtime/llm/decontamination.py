"""Find benchmark items in documents by MinHash containment search, using only DataFrame functions.

A short item and a long document that quotes it have near-zero Jaccard similarity, so fixed-length
signatures would rarely match. Instead, sketch length scales with set size. Items are partitioned by
size, and each keeps its k smallest shingle hashes, where k is the number of shingles the partition's
largest item could miss and still be contained, plus a small margin. A document's sketch holds all its
hashes up to the largest of those minima, so it grows with the document. A contained item must then
share a known number of minima with the document: there are no false negatives, and the few candidates
are verified against their full shingle sets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundtime.llm.rows import DOCUMENT_KEY, document_key, exclude_doc_ids
from groundtime.operators.skew import Lookup
from groundtime.sources.scratch import stage


@dataclass(frozen=True)
class ContainmentConfig:
    """Containment criteria and candidate search parameters."""

    shingle_words: int = 5
    # Minimum fraction of an item's distinct shingles that must appear in the document.
    threshold: float = 0.8
    # Maximum size ratio between items in the same size partition.
    partition_ratio: float = 1.5
    # Number of an item's minima that a candidate must match. Higher values mean a larger index and fewer candidates.
    matching_minima: int = 2

    def needed(self, n_shingles: Column) -> Column:
        """Return the minimum number of shared shingles required for an item with `n_shingles` shingles."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return F.greatest(
            F.ceil(n_shingles.cast("bigint") * numerator / denominator), F.lit(1)
        )


def find_contained_items(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return each document-item match as `doc_id`, `item_id`, `item_shingles`, `shared_shingles` and `containment`.

    The full text is tokenized into lowercase runs of letters and digits, so punctuation changes do not hide
    a match. An item shorter than a shingle is contained if all its words appear consecutively.
    Null texts, texts without words and empty inputs produce no matches. Rows with the same id and text
    count once, null ids are reported like any other id, and other columns are ignored.
    """
    item_sketches = stage(_sketch_items(items, config))
    widths, max_hash = item_sketches.agg(
        F.collect_set("width"), F.max(F.array_max("minima"))
    ).first()
    texts = docs.select(*document_key(), "text")
    candidate_pairs = stage(
        _find_candidate_pairs(texts, item_sketches, widths, max_hash)
    )

    candidate_docs = Lookup(candidate_pairs.select(*DOCUMENT_KEY).distinct()).join(
        texts, DOCUMENT_KEY, "left_semi"
    )
    # One item may be quoted by a large fraction of all documents, so joins on items must handle skew.
    candidate_items = Lookup(
        item_sketches.join(
            candidate_pairs.select("item").distinct(), "item", "semi"
        ).drop("minima")
    )
    shingle_lookup = Lookup(
        candidate_items.table.select(F.explode("shingles").alias("shingle")).distinct()
    )
    doc_shingles = candidate_docs.select(
        *DOCUMENT_KEY,
        F.explode(_extract_shingles(widths, _shingle_text)).alias("shingle")
    )
    matched_shingles = shingle_lookup.join(doc_shingles, ["shingle"], "left_semi").toDF(
        "in_doc", "in_text", "found"
    )
    return (
        candidate_items.join(candidate_pairs, ["item"])
        .withColumn("shingle", F.explode("shingles"))
        .join(
            matched_shingles,
            F.expr("doc_id <=> in_doc and text_hash = in_text and shingle = found"),
            "semi",
        )
        .groupBy(*DOCUMENT_KEY, "item", "item_id", "item_shingles")
        .agg(F.count("*").alias("shared_shingles"))
        .filter(F.col("shared_shingles") >= config.needed(F.col("item_shingles")))
        .selectExpr(
            "doc_id",
            "item_id",
            "item_shingles",
            "shared_shingles",
            "shared_shingles / item_shingles as containment",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Drop every row of `docs` whose `doc_id` has a benchmark match, preserving all columns."""
    return exclude_doc_ids(
        docs, find_contained_items(docs, items, config).select("doc_id").distinct()
    )


def _sketch_items(items: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Compute each distinct item's `shingles`, `minima` and `hits` (the number of minima a document must match)."""
    n_shingles = F.col("item_shingles")
    width = F.col("width")
    words = F.col("words")
    starts = F.sequence(F.lit(0), F.array_size(words) - width)
    size_partition = F.ceil(F.log(config.partition_ratio, n_shingles))
    max_shingles = F.greatest(
        F.floor(F.pow(F.lit(config.partition_ratio), size_partition)), n_shingles
    )
    sketch_length = (
        max_shingles - config.needed(max_shingles) + config.matching_minima
    ).cast("int")
    hashes = F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(F.slice(words, start + 1, width)))
    )
    return (
        items.select("item_id", _split_words("text").alias("words"))
        .filter(F.array_size(words) > 0)
        .distinct()
        .withColumn("item", F.xxhash64("item_id", words))
        .withColumn("width", F.least(F.array_size(words), F.lit(config.shingle_words)))
        .withColumn(
            "shingles",
            F.array_distinct(
                F.transform(starts, lambda start: _shingle_text(words, start, width))
            ),
        )
        .withColumn("item_shingles", F.array_size("shingles").cast("bigint"))
        .withColumn("minima", F.slice(F.sort_array(hashes), 1, sketch_length))
        .withColumn(
            "hits", F.array_size("minima") - (n_shingles - config.needed(n_shingles))
        )
        .drop("words")
    )


def _find_candidate_pairs(
    texts: DataFrame, item_sketches: DataFrame, widths: list[int], max_hash: int | None
) -> DataFrame:
    inverted_index = Lookup(
        item_sketches.select(F.explode("minima").alias("hash"), "item", "hits")
    )
    doc_hashes = texts.select(
        *DOCUMENT_KEY, F.explode(_extract_shingles(widths, _shingle_hash)).alias("hash")
    )
    return (
        inverted_index.join(doc_hashes.filter(F.col("hash") <= max_hash), ["hash"])
        .groupBy(*DOCUMENT_KEY, "item", "hits")
        .count()
        .filter("count >= hits")
        .select(*DOCUMENT_KEY, "item")
    )


def _split_words(text_col: str) -> Column:
    return F.array_remove(F.split(F.lower(text_col), r"[^\p{L}\p{M}\p{N}]+"), "")


def _extract_shingles(
    widths: list[int], shingle_fn: Callable[[Column, Column, int], Column]
) -> Column:
    """Apply `shingle_fn` to every word n-gram of `text`, for each n in `widths`, and return the distinct values."""

    def build_shingles(words: Column, width: int) -> Column:
        last_start = F.array_size(words) - width
        starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
            F.array()
        )
        return F.transform(starts, lambda start: shingle_fn(words, start, width))

    # Bind the words to a lambda variable so they are evaluated once, rather than inlined at each use by the optimizer.
    wrapped_words = F.array(_split_words("text"))
    return F.array_distinct(
        F.transform(
            wrapped_words,
            lambda words: F.concat(*[build_shingles(words, n) for n in widths or [1]]),
        )[0]
    )


def _shingle_hash(words: Column, start: Column, width: int) -> Column:
    """Return the hash of a slice of `words` without materializing the slice."""
    return F.xxhash64(*[words[start + offset] for offset in range(width)])


def _shingle_text(words: Column, start: Column, width: Column | int) -> Column:
    return F.array_join(F.slice(words, start + 1, width), " ")
