"""Score texts with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) x P(word | its class)

Classes are learned by exchange clustering. Every word seen at least `min_count` times is clustered
individually, with no cap on vocabulary size. Rarer words are hashed into pools by suffix, which also
assigns a class to unseen words. The clustered units are numbered as items: the text boundary first,
then the pools, then the words by descending count. Words, counts and neighbours stay distributed;
only each item's class is collected to the driver, as one byte by default.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundtime.llm import exchange
from groundtime.llm.batches import lengths_to_offsets
from groundtime.llm.blocks import BLOCK_BYTES, WordBlocks
from groundtime.llm.exchange import BOUNDARY
from groundtime.llm.words import lower_words, hash_words
from groundtime.operators.skew import with_row_number
from groundtime.session import unless_configured
from groundtime.sources.scratch import scratch_folder, stage

_SUFFIX_BYTES = 3
_TOKENS_PER_SHARD = 1 << 21
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COUNTS_SCHEMA = "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double"


@dataclass(frozen=True)
class ClassModelConfig:
    """Model hyperparameters."""

    classes: int = 64
    # Words with a lower training count use the class of their suffix pool.
    min_count: int = 5
    ending_pools: int = 512
    exchange_steps: int = 10
    # Pseudocount added to every word and to one unseen word per pool.
    word_smoothing: float = 0.5
    # Total pseudocount added to each class's outgoing transitions, distributed in proportion to class size.
    class_smoothing: float = 64.0


@dataclass(frozen=True)
class _CorpusStats:
    """Size statistics for the training corpus."""

    texts: int
    tokens: int
    # Distinct word counts: individually clustered words, and words in each pool.
    single_words: int
    pooled_words: np.ndarray


@dataclass(frozen=True)
class ClassModel:
    """In-memory parameters of a fitted model. Each word's `item` and `count` stay in a large, separate table."""

    settings: ClassModelConfig
    class_of: np.ndarray
    # Class bigram counts, and the number of distinct training words per class.
    follows: np.ndarray
    class_words: np.ndarray

    def log_probabilities(
        self, previous_item_ids: np.ndarray, item_ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each token's log10 probability, given the previous item id, its own item id and its training count."""
        word_smoothing = self.settings.word_smoothing
        class_smoothing = self.settings.class_smoothing
        pools_per_class = np.bincount(
            self.class_of[1 : 1 + self.settings.ending_pools],
            minlength=len(self.follows),
        )
        tokens_per_class = self.follows.sum(axis=1)
        class_mass = tokens_per_class + word_smoothing * (
            self.class_words + pools_per_class
        )
        class_mass[BOUNDARY] = tokens_per_class[BOUNDARY] + word_smoothing
        transition_probs = (
            self.follows + class_smoothing * class_mass / class_mass.sum()
        ) / (tokens_per_class + class_smoothing)[:, None]
        class_ids = self.class_of[item_ids]
        return np.log10(
            transition_probs[self.class_of[previous_item_ids], class_ids]
            * (counts + word_smoothing)
            / class_mass[class_ids]
        )

    def score_texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the output of `score` for encoded texts: score their `items` as unseen words, then add `familiarity`."""
        for batch in batches:
            item_ids = _decode_item_ids(batch["items"])
            n_tokens = batch["n_tokens"].to_numpy()
            row_indices = np.repeat(np.arange(len(batch)), n_tokens)
            unseen_scores = np.bincount(
                row_indices,
                self.log_probabilities(
                    np.roll(item_ids, 1), item_ids, np.zeros(len(item_ids))
                ),
            )
            scores = unseen_scores + batch["familiarity"].to_numpy()
            scored_batch = batch.drop_columns(["items", "familiarity"]).append_column(
                "score", pa.array(scores)
            )
            yield scored_batch.append_column(
                "perplexity", pa.array(10 ** (-scores / n_tokens))
            )


def score(
    docs: DataFrame,
    held_out: Column,
    config: ClassModelConfig = ClassModelConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Fit the model on all rows of `docs` where `held_out` is not true, then score the full `text` of every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended.
    Each output row has `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    the log10 probability `score` with its `perplexity`, and a baseline `base_score` from a unigram model
    with add-one smoothing.

    A null text is treated as empty and has only the end-of-text token. Duplicate rows are counted and scored
    separately, and null ids pass through. Frequency ties are broken lexicographically. Other columns are
    ignored. With no training rows, every word is unseen. Empty input returns no rows.
    """
    rows = docs.select("doc_id", "text", (~held_out.eqNullSafe(True)).alias("trains"))
    blocks = WordBlocks(rows, lower_words, block_bytes)
    word_window = Window.partitionBy("word")
    requests = blocks.requests(counted="trains").select(
        "word",
        "blocks",
        F.sum("count").over(word_window).alias("count"),
        (F.row_number().over(word_window.orderBy(F.array_min("blocks"))) == 1).alias(
            "first_request"
        ),
    )

    def build_schema(extra_columns: str) -> StructType:
        return StructType(
            [
                rows.schema["doc_id"],
                *StructType.fromDDL(f"{_COUNTS_SCHEMA}, {extra_columns}"),
            ]
        ).toNullable()

    # Each step is staged, so its shuffle files can be cleaned up as soon as it finishes.
    with unless_configured(docs.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        with scratch_folder(docs.sparkSession, "words") as folder:
            requests = stage(requests, folder)
            totals = _compute_corpus_stats(
                requests.filter("first_request and count > 0"),
                rows.filter("trains").count(),
                config,
            )
            encode = partial(_encode, totals, config.word_smoothing)
            word_lookup = _with_item_ids(requests, config).select(
                "word", "blocks", "count", "item"
            )
            encoded_texts = stage(
                blocks.resolve(
                    word_lookup,
                    encode,
                    build_schema("items binary, familiarity double"),
                )
            )
        model = _fit_model(
            encoded_texts.filter("not held_out").select("items"), totals, config
        )
    return encoded_texts.mapInArrow(
        model.score_texts, build_schema("score double, perplexity double")
    )


def _compute_corpus_stats(
    vocabulary: DataFrame, texts: int, config: ClassModelConfig
) -> _CorpusStats:
    pool = F.when(F.col("count") < config.min_count, _pool_item_id(config)).otherwise(0)
    word_counts, token_counts = np.zeros((2, 1 + config.ending_pools), np.int64)
    pool_groups = vocabulary.withColumn("pool", pool).groupBy("pool")
    for pool_id, *counts in pool_groups.agg(F.count("*"), F.sum("count")).collect():
        word_counts[pool_id], token_counts[pool_id] = counts
    return _CorpusStats(
        texts, texts + int(token_counts.sum()), int(word_counts[0]), word_counts[1:]
    )


def _pool_item_id(config: ClassModelConfig) -> Column:
    """Return the item id of the suffix pool for each `word`."""

    def hash_suffixes(words: pa.Array) -> pa.Array:
        suffixes = pc.binary_slice(words.cast(pa.binary()), -_SUFFIX_BYTES)
        return pa.array(1 + hash_words(suffixes) % config.ending_pools, pa.int32())

    return F.arrow_udf(hash_suffixes, "int")("word")


def _with_item_ids(requests: DataFrame, config: ClassModelConfig) -> DataFrame:
    """Add an `item` column with each word's item id."""
    is_frequent = F.col("count") >= max(config.min_count, 1)
    frequent_requests = requests.filter(is_frequent)
    # Treat the words as one skewed group so that sorting and ranking are distributed across tasks.
    frequent_words = frequent_requests.filter("first_request").select(
        "word", "count", F.lit(0).alias("group")
    )
    ranked_words = with_row_number(
        frequent_words,
        ["group"],
        [F.desc("count"), "word"],
        "rank",
        crowded=F.lit(True),
    )
    item_ids = ranked_words.select(
        "word", (F.col("rank") + config.ending_pools).cast("int").alias("item")
    )
    return frequent_requests.join(item_ids, "word").unionByName(
        requests.filter(~is_frequent).withColumn("item", _pool_item_id(config))
    )


def _encode(
    totals: _CorpusStats,
    smoothing: float,
    rows: pa.Table,
    words: pa.ListArray,
    entries: pa.Table,
) -> dict:
    """Encode each text as `items` and compute its class-independent statistics.

    `familiarity` is the contribution of the words' training counts to the score.
    """
    vocab_size = totals.single_words + totals.pooled_words.sum() + (totals.texts > 0)
    item_ids = _insert_end_markers(entries["item"].to_numpy(), words, BOUNDARY).astype(
        np.int32
    )
    counts = _insert_end_markers(entries["count"].to_numpy(), words, totals.texts)
    n_tokens = np.diff(words.offsets) + 1
    row_indices = np.repeat(np.arange(len(words)), n_tokens)
    return {
        "doc_id": rows["doc_id"],
        "held_out": pc.invert(rows["trains"]),
        "n_tokens": n_tokens,
        "n_known": np.bincount(row_indices, counts > 0),
        "train_tokens": np.full(len(words), totals.tokens),
        "base_score": np.bincount(
            row_indices, np.log10((counts + 1) / (totals.tokens + vocab_size + 1))
        ),
        "items": [
            item_ids[start:stop].tobytes()
            for start, stop in pairwise(lengths_to_offsets(n_tokens))
        ],
        "familiarity": np.bincount(row_indices, np.log10(1 + counts / smoothing)),
    }


def _fit_model(
    train_df: DataFrame, totals: _CorpusStats, config: ClassModelConfig
) -> ClassModel:
    # Assign classes round-robin in frequency order so that the most frequent words start in different classes.
    class_ids = np.arange(
        1, 1 + config.classes, dtype=np.min_scalar_type(config.classes)
    )
    initial_assignments = np.insert(
        np.resize(class_ids, config.ending_pools + totals.single_words), 0, BOUNDARY
    )
    shards = max(
        math.ceil(totals.tokens / _TOKENS_PER_SHARD),
        train_df.sparkSession.sparkContext.defaultParallelism,
    )
    assignments, class_bigrams = exchange.cluster_items(
        train_df,
        initial_assignments,
        config.classes,
        config.exchange_steps,
        _extract_bigrams,
        shards,
    )
    pool_classes, word_classes = np.split(assignments[1:], [config.ending_pools])
    words_per_class = np.bincount(
        pool_classes, totals.pooled_words, len(class_bigrams)
    ) + np.bincount(word_classes, minlength=len(class_bigrams))
    return ClassModel(config, assignments, class_bigrams, words_per_class)


def _extract_bigrams(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    item_ids = _decode_item_ids(texts["items"])
    return np.roll(item_ids, 1), item_ids, np.ones(len(item_ids), np.int8)


def _decode_item_ids(encoded: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(encoded.to_pylist()), np.int32)


def _insert_end_markers(
    values: np.ndarray, words: pa.ListArray, end_marker: int
) -> np.ndarray:
    """Insert `end_marker` after each text's per-word values. Each marker also serves as the start of the next text."""
    return np.insert(values, words.offsets.to_numpy()[1:], end_marker)
