from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

from groundtime.llm import batches, blocks
from groundtime.llm.blocks import WordBlocks
from groundtime.llm.words import lower_words
from tests.llm.corpus import DOCS_SCHEMA, make_text
from tests.support import make_df, sort_rows, limits, values


def uppercase_texts(word_blocks):
    """Convert each text to uppercase using a per-word lookup."""

    def join_words(rows, words, entries):
        uppercase_words = pa.ListArray.from_arrays(
            words.offsets, entries["loud"].combine_chunks()
        )
        return {"doc_id": rows["doc_id"], "text": pc.binary_join(uppercase_words, " ")}

    lookup_df = word_blocks.requests().selectExpr(
        "word", "blocks", "upper(word) as loud"
    )
    return word_blocks.resolve(lookup_df, join_words, StructType.fromDDL(DOCS_SCHEMA))


def test_heavily_duplicated_row_is_distributed_across_blocks(spark):
    rows = [(doc_id, make_text(doc_id, 20)) for doc_id in range(200)] + [
        (None, make_text("repeated", 20))
    ] * 1001
    rows += [(None, "another text without an id")]
    with limits(spark, crowded_rows=50):
        word_blocks = WordBlocks(
            make_df(spark, rows, DOCS_SCHEMA), lower_words, block_bytes=30_000
        )
    actual = values(
        uppercase_texts(word_blocks).selectExpr("*", "spark_partition_id()")
    )
    assert [row[:2] for row in actual] == sort_rows(
        (doc_id, text.upper()) for doc_id, text in rows
    )
    assert max(Counter(row[2] for row in actual).values()) < len(rows) / 5


def test_partition_count_and_blocks_per_bucket_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(batches, "_OWN_PARTITIONS", 2)
    monkeypatch.setattr(blocks, "_BLOCKS_PER_REQUEST", 8)
    rows = [(doc_id, make_text(doc_id, 20)) for doc_id in range(300)]
    word_blocks = WordBlocks(
        make_df(spark, rows, DOCS_SCHEMA), lower_words, block_bytes=2000
    )

    bucket_block_pairs = set(
        values(word_blocks.requests().selectExpr("bucket", "explode(blocks)"))
    )
    assert len({block for _, block in bucket_block_pairs}) > 20
    assert max(Counter(bucket for bucket, _ in bucket_block_pairs).values()) == 8
    actual = values(
        uppercase_texts(word_blocks).selectExpr("*", "spark_partition_id()")
    )
    assert [row[:2] for row in actual] == [
        (doc_id, text.upper()) for doc_id, text in rows
    ]
    assert len({row[2] for row in actual}) == 8
