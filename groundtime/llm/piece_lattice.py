"""SentencePiece encoding and decoding, with the segmentation lattice built from DataFrame joins.

Every substring of each distinct word, up to the maximum piece length, is joined to the vocabulary.
The matches are the edges of the word's lattice, and a higher-order `aggregate` reduces them to a
path: with Viterbi for a unigram model, or in merge rank order for a BPE model, whose scores are not
probabilities. In both cases the token ids match those of the native SentencePiece encoder.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundtime.llm.blocks import BLOCK_BYTES, WordBlocks
from groundtime.llm.piece_model import PieceModel

# Words are chunked before taking substrings, because character access is linear in the offset.
_CHUNK_LENGTH = 256
# A path stores one byte per character: the length of the piece that starts there, or 0 inside a piece.
_MAX_PIECE_LENGTH = 127


def encode(
    docs: DataFrame,
    model: PieceModel,
    keep_cols: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize the full `text` of each row, returning `keep_cols`, `token_ids` and `round_trip`.

    `round_trip` is true if the ids decode to the original text, which normalization can prevent. Null
    text yields null ids and empty text an empty array. Duplicate rows and null `doc_id`s are preserved,
    and empty input yields empty output. Ties prefer the leftmost merge (BPE) or longer last piece (unigram).
    """
    input_df = docs.select(
        F.struct(*keep_cols).alias("kept"), F.make_valid_utf8("text").alias("text")
    )
    decode_ids = model.speller()

    def concat_token_ids(
        rows: pa.Table, words: pa.ListArray, encoded_words: pa.Table
    ) -> dict:
        ids = encoded_words["ids"].combine_chunks()
        texts = rows["text"].combine_chunks()
        token_ids = pa.ListArray.from_arrays(
            ids.offsets.take(words.offsets), ids.values, mask=texts.is_null()
        )
        round_trip = pc.equal(decode_ids(token_ids), texts.cast(pa.binary())).fill_null(
            True
        )
        return {"kept": rows["kept"], "token_ids": token_ids, "round_trip": round_trip}

    blocks = WordBlocks(input_df, model.splitter(), block_bytes)
    result_fields = StructType.fromDDL("token_ids array<int>, round_trip boolean")
    schema = StructType([input_df.schema["kept"], *result_fields]).toNullable()
    encoded_df = blocks.resolve(
        segment_words(blocks.requests(), model), concat_token_ids, schema
    )
    passthrough_cols = [
        F.col("kept")[name].alias(name)
        for name in keep_cols
        if name not in result_fields.names
    ]
    return encoded_df.select(*passthrough_cols, *result_fields.names)


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array decodes to null.

    Control ids are dropped, null and out-of-range ids decode to the model's unknown marker, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return F.make_valid_utf8(
        F.arrow_udf(model.speller(), "binary")(token_ids).cast("string")
    )


def segment_words(requests: DataFrame, model: PieceModel) -> DataFrame:
    """Segment each word in `WordBlocks.requests`, returning its `word`, `blocks` and piece `ids`."""
    max_piece_len = max(map(len, model.pieces))
    if max_piece_len > _MAX_PIECE_LENGTH:
        raise ValueError(
            f"Pieces may have {_MAX_PIECE_LENGTH} characters, but the model has one of {max_piece_len}"
        )

    path_sql = (
        _bpe_path_sql() if model.ranks_merges else _viterbi_path_sql(max_piece_len)
    )
    path_edges_sql = f"transform(array({path_sql}), path -> filter(edges, e -> {_get_byte_sql('path', 'e.end - e.size')} = e.size))[0]"
    known_ids = F.expr(
        f"sort_array(transform({path_edges_sql}, e -> struct(e.end, e.id))).id"
    )
    ids = F.when(
        F.expr("edges[0].id is null"), _unknown_ids(F.col("word"), model)
    ).otherwise(known_ids)
    return _build_lattices(requests, model, max_piece_len).select(
        "word", "blocks", ids.alias("ids")
    )


def _build_lattices(
    requests: DataFrame, model: PieceModel, max_piece_len: int
) -> DataFrame:
    """Collect the lattice `edges` of each word. A word of unknown characters has one edge with a null id."""
    ids, scores = zip(*model.pieces.values())
    vocab = {
        "piece": list(model.pieces),
        "id": np.array(ids, np.int32),
        "cost": -np.array(scores, np.float32),
    }
    # Safe to broadcast: the vocabulary size depends on the model file, not on the corpus.
    vocab_df = F.broadcast(requests.sparkSession.createDataFrame(pa.table(vocab)))

    # Words can be long, so only the first edge carries the word. Other edges reference it by `number`.
    substrings_df = (
        requests.selectExpr(
            "bucket", "monotonically_increasing_id() as number", "word", "blocks"
        )
        .selectExpr(
            "*", f"explode(sequence(0, length(word) - 1, {_CHUNK_LENGTH})) as base"
        )
        .selectExpr(
            "bucket",
            "number",
            "base",
            "if(base = 0, struct(word, blocks), null) as request",
            f"substring(word, base + 1, {_CHUNK_LENGTH + max_piece_len}) as stretch",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(length(stretch), {_CHUNK_LENGTH}) - 1)) as start",
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, least(length(stretch) - start, {max_piece_len}))) as size",
        )
        .selectExpr(
            "*",
            "substring(stretch, start + 1, size) as piece",
            "base + start + size as end",
        )
    )
    return (
        substrings_df.join(vocab_df, "piece", "left")
        .filter("id is not null or end = 1")
        .selectExpr(
            "number",
            "bucket",
            "cost",
            "end",
            "size",
            "id",
            "if(end = 1, request, null) as first",
        )
        .groupBy("number", "bucket")
        .agg(
            F.first("first", ignorenulls=True).alias("request"),
            F.collect_list(F.struct("cost", "end", "size", "id")).alias("edges"),
        )
        .select("request.*", "edges")
    )


def _bpe_path_sql() -> str:
    """Build SQL for the BPE path: start from single characters and apply each edge that spans exactly two pieces.

    A piece never ranks before its component pieces, so one pass over the sorted edges applies every merge.
    """
    start_sql = "e.end - e.size"
    left_size_sql = _get_byte_sql("path", start_sql)
    return f"""aggregate(
        sort_array(filter(edges, e -> e.size > 1)),
        binary(repeat(char(1), length(word))),
        (path, e) -> if({left_size_sql} + {_get_byte_sql("path", f"{start_sql} + {left_size_sql}")} = e.size, {_set_piece_sql("path", start_sql, "e.size")}, path)
    )"""


def _viterbi_path_sql(max_piece_len: int) -> str:
    """Build SQL for the minimum-cost path: a forward pass over the edges by end position, then backtracking.

    `costs` holds the minimum cost of reaching each of the last few positions, most recent first.
    `sizes` holds the backpointers: the length of the last piece on the best path to each position.
    """
    forward_sql = f"""aggregate(
        sort_array(transform(edges, e -> struct(e.end, -e.size, e.size, e.cost))),
        struct(array(double(0)) as costs, binary('') as sizes),
        (best, e) -> case
            when e.end > length(best.sizes) then struct(
                array(best.costs[e.size - 1] + e.cost) || slice(best.costs, 1, {max_piece_len}) as costs,
                best.sizes || binary(char(e.size)) as sizes)
            when best.costs[e.size] + e.cost < best.costs[0] then struct(
                array(best.costs[e.size] + e.cost) || slice(best.costs, 2, {max_piece_len}) as costs,
                overlay(best.sizes, binary(char(e.size)), e.end) as sizes)
            else best end
    ).sizes"""
    size_sql = _get_byte_sql("sizes", "position - 1")
    return f"""transform(array({forward_sql}), sizes -> aggregate(
        sequence(length(sizes), 1, -1),
        struct(length(sizes) as reached, sizes as path),
        (back, position) -> if(
            position = back.reached,
            struct(position - {size_sql} as reached, {_set_piece_sql("back.path", f"position - {size_sql}", size_sql)} as path),
            back)
    ).path)[0]"""


def _get_byte_sql(path: str, position: str) -> str:
    return f"ascii(string(substring({path}, {position} + 1, 1)))"


def _set_piece_sql(path: str, start: str, size: str) -> str:
    return f"overlay({path}, rpad(binary(char({size})), {size}, x'00'), {start} + 1)"


def _unknown_ids(word: Column, model: PieceModel) -> Column:
    if not model.byte_ids:
        return F.array(F.lit(model.unknown_id))
    hex_bytes = F.regexp_extract_all(F.hex(word), F.lit(".."), 0)
    byte_ids = F.expr(f"array({', '.join(map(str, model.byte_ids))})")
    return F.transform(
        hex_bytes, lambda byte: byte_ids[F.conv(byte, 16, 10).cast("int")]
    )
