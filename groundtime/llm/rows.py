"""Filter and deduplicate document rows while preserving all of their columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundtime.operators.skew import Lookup, first_per_key

# Identifies a document even when its id is null or not unique. Rows with the same key are duplicates.
DOCUMENT_KEY = ("doc_id", "text_hash")


def document_key() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns, computed from `doc_id` and `text`."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def exclude_doc_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` is in `excluded_ids`. Text is shuffled only if there are too many ids to broadcast."""
    keyed_df = docs.select("doc_id", F.struct("*").alias("row"))
    return (
        Lookup(excluded_ids.select("doc_id"))
        .join(keyed_df, ["doc_id"], "left_anti")
        .select("row.*")
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep the first row per id and text, ordered by the row cast to string. Only duplicate ids are shuffled."""
    duplicate_ids = Lookup(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.is_empty():
        return docs
    keyed_df = docs.select(*document_key(), F.struct("*").alias("row"))
    deduplicated_df = first_per_key(
        duplicate_ids.join(keyed_df, ["doc_id"], "left_semi"),
        DOCUMENT_KEY,
        [F.col("row").cast("string")],
    )
    return (
        duplicate_ids.join(keyed_df, ["doc_id"], "left_anti")
        .unionByName(deduplicated_df)
        .select("row.*")
    )
