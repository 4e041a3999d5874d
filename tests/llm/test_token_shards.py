import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from groundtime.llm import queries, token_shards
from groundtime.llm.byte_pairs import SPLIT_PATTERN, BytePairs
from groundtime.llm.feistel import FeistelPermutation
from groundtime.llm.piece_model import get_tokenizer_path
from tests.llm.corpus import make_documents_df, edge_case_rows, make_text, text_array
from tests.support import sort_rows, limits, values


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairs.load(get_tokenizer_path(queries.BYTE_PAIRS))


@pytest.fixture(scope="module")
def library(tokenizer):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


def encode_texts(tokenizer, texts):
    buffers = tokenizer.encode(pa.chunked_array([text_array(texts)])).to_pylist()
    return [np.frombuffer(buffer, tokenizer.dtype).tolist() for buffer in buffers]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(permutation.backward(slots)) == list(range(size))
    with pytest.raises(ValueError, match="Only the numbers"):
        permutation.forward([size])


def test_permutation_decorrelates_adjacent_indices_and_varies_by_key():
    slots, other_slots = (
        FeistelPermutation(50_000, key).forward(np.arange(50_000))
        for key in ("one", "other")
    )
    for baseline in (np.arange(50_000), np.roll(slots, 1), other_slots):
        assert abs(np.corrcoef(slots, baseline)[0, 1]) < 0.02
    large_permutation = FeistelPermutation(10**13, "key")
    assert list(
        large_permutation.backward(large_permutation.forward([0, 10**13 - 1]))
    ) == [0, 10**13 - 1]


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.text(st.sampled_from("  \n\t\xa0 'sa1é点!\x01\x02"), max_size=30),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_tiktoken(tokenizer, library, texts):
    assert encode_texts(tokenizer, texts) == [
        [*library.encode_ordinary(text), tokenizer.end_id] for text in texts
    ]


def test_very_long_whitespace_run_round_trips(tokenizer, library):
    text = " " * 1_100_000 + "é"
    assert library.decode(encode_texts(tokenizer, [text])[0][:-1]) == text


def test_shards_contain_full_token_stream_in_permuted_order(
    spark, tmp_path, tokenizer, library
):
    rows = sort_rows(
        [(doc_id, make_text(doc_id, 7 * doc_id, "fr")) for doc_id in range(60)]
        + edge_case_rows(100)
    )
    layout = {"key": "test", "sequence_tokens": 256, "shard_sequences": 100}
    output_dir = tmp_path / "first run"
    manifest = token_shards.write_shards(
        make_documents_df(spark, rows), str(output_dir), tokenizer, **layout
    )

    encoded_docs = [
        [*library.encode_ordinary(text or ""), tokenizer.end_id] for _, text in rows
    ]
    stream = [token for tokens in encoded_docs for token in tokens]
    stream += [tokenizer.end_id] * (-len(stream) % 256)
    shard_contents = [path.read_bytes() for path in sorted(output_dir.glob("*.bin"))]
    sequences = np.frombuffer(b"".join(shard_contents), "<u2").reshape(-1, 256)
    assert {len(content) for content in shard_contents[:-1]} == {100 * 256 * 2}
    assert (
        sequences[
            FeistelPermutation(len(sequences), "test").forward(
                np.arange(len(sequences))
            )
        ]
        .ravel()
        .tolist()
        == stream
    )

    doc_index = (
        pq.read_table(output_dir / "documents.parquet").sort_by("start").to_pylist()
    )
    assert [entry["doc_id"] for entry in doc_index] == [doc_id for doc_id, _ in rows]
    assert [
        stream[entry["start"] :][: entry["n_tokens"]] for entry in doc_index
    ] == encoded_docs

    resumed_rows = values(
        token_shards.read_sequences(spark, str(output_dir), first_slot=250)
    )
    assert [(row[0], row[-1]) for row in resumed_rows] == [
        (slot, ids.tobytes()) for slot, ids in enumerate(sequences)
    ][250:]
    assert all(
        shard_contents[shard][offset : offset + 512] == data
        for _, shard, offset, _, _, data in resumed_rows
    )

    with limits(spark, broadcast_bytes=0):
        reordered_df = make_documents_df(spark, rows[::-1]).repartition(5)
        assert (
            token_shards.write_shards(
                reordered_df, str(tmp_path / "again"), tokenizer, **layout
            )
            == manifest
        )
    assert [
        path.read_bytes() for path in sorted((tmp_path / "again").glob("*.bin"))
    ] == shard_contents


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(
    spark, tmp_path, tokenizer
):
    assert (
        token_shards.write_shards(
            make_documents_df(spark, []), str(tmp_path), tokenizer
        ).shards
        == 0
    )
    assert values(token_shards.read_sequences(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        token_shards.write_shards(
            make_documents_df(spark, []), str(tmp_path), tokenizer
        )
