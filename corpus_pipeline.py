"""Filter raw documents into a training corpus and tokenize it.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full
output of the previous stage. All stages but the last preserve their input columns, including extra ones.
Every stage reads untruncated texts and returns empty output for empty input. The near-duplicate stage
deduplicates repeated rows; the other stages treat each copy identically.

Run it as `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.llm import decontamination, minhash, personal_data, queries
from groundtime.session import start_session
from groundtime.sources.scratch import rolling_folders, stage

# The predicted language must be more likely than not. Text that matches no known language scores 0.25 to 0.4.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set `lang` to the predicted language, and drop the documents whose language is not recognised.

    Null texts and texts without letters are always dropped. Without training labels, all documents are dropped.
    """
    # Wrap the input columns in a struct so their names cannot collide with the prediction columns.
    predictions_df = queries.with_languages(
        docs.select("doc_id", "text", "lang", F.struct("*").alias("row"))
    )
    confident_df = predictions_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return confident_df.select(
        F.col("row").withField("lang", F.col("lang_pred")).alias("row")
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id in each group.

    Texts without words never match another document and are kept. Rows with the same id and text are kept once.
    """
    return minhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute `n_chars` for the redacted texts. Rows without PII are unchanged."""
    return personal_data.redact(
        docs, personal_data.find_spans(docs), length_column="n_chars"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, SentencePiece `token_ids` (null for null text), `n_tokens` and `round_trip` for each row."""
    return queries.encode_and_verify(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    staging_dirs = rolling_folders(spark)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), next(staging_dirs))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir).write.parquet(arguments.output)
