"""Queries that run each corpus operator on a full table, stored as `NAME.parquet` in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.llm import (
    chat,
    class_model,
    decontamination,
    language_id,
    minhash,
    personal_data,
    piece_lattice,
    token_shards,
    vector_dedup,
    warc,
)
from groundtime.llm.byte_pairs import BytePairs
from groundtime.llm.piece_model import PieceModel, get_tokenizer_path
from groundtime.sources.scratch import scratch_folder

# Vocabulary file names, relative to TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIRS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out(num_buckets: int) -> Column:
    """Return whether a document is in the deterministic holdout set, one hash bucket reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_buckets).eqNullSafe(2)


def with_languages(docs: DataFrame) -> DataFrame:
    """Add `lang_pred` and `score`, using a model trained on the labels of three quarters of `docs`."""
    return language_id.identify_languages(
        docs, language_id.fit(docs.filter(~held_out(4)))
    )


def encode_and_verify(docs: DataFrame) -> DataFrame:
    """Return each document's `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the original text)."""
    encoded_df = piece_lattice.encode(
        docs, PieceModel.load(get_tokenizer_path(PIECE_MODEL))
    )
    return encoded_df.withColumn(
        "n_tokens", F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("bigint")
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, with a round-trip check."""
    return encode_and_verify(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII seed counts by kind, a digest of the seed offsets, and all detected `spans`."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans_df = personal_data.spans_per_document(docs, personal_data.find_spans(docs))

    def format_spans(kind: str) -> Column:
        return F.expr(
            f"transform(filter(spans, s -> s.kind = '{kind}'), s -> concat_ws(':', s.kind, s.start, s.end))"
        )

    seed_spans = [format_spans(kind) for kind in personal_data.SEED_KINDS]
    discovered_spans = format_spans(personal_data.DISCOVERED_KIND)
    return spans_df.select(
        "row.doc_id",
        *[
            F.array_size(format_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in personal_data.SEED_KINDS
        ],
        F.sha2(F.concat_ws(",", *seed_spans), 256).alias("base_sha256"),
        F.concat_ws(",", *seed_spans, discovered_spans).alias("spans"),
        F.array_size(discovered_spans).cast("bigint").alias("n_discovered"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    predictions_df = with_languages(read_table(spark, data_dir, "documents"))
    return predictions_df.select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score"
    )


def training_order_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards, then read back one row per slot with its SHA-256 digest."""
    output_dir = scratch_folder(spark, "shards").path
    tokenizer = BytePairs.load(get_tokenizer_path(BYTE_PAIRS))
    token_shards.write_shards(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer
    )
    return (
        token_shards.read_sequences(spark, output_dir)
        .withColumn("sha256", F.sha2("data", 256))
        .drop("data")
    )


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that is a prefix of a longer one."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on word bigrams."""
    return minhash.find_duplicate_groups(
        read_table(spark, data_dir, "documents"), minhash.MinHash(shingle_words=2)
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate group, using a cosine similarity threshold of 0.95."""
    return vector_dedup.find_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a class-based bigram model trained on six sevenths of the corpus."""
    return class_model.score(read_table(spark, data_dir, "documents"), held_out(7))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contained_items(docs, items)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, with duplicate payloads as revisits, then read back an index of the records."""
    output_dir = scratch_folder(spark, "archives").path
    warc.write_archives(
        warc.chunk_pages(read_table(spark, data_dir, "pages")),
        output_dir,
        datetime.now(UTC),
    )
    return warc.build_record_index(warc.read_chunks(spark, output_dir))
