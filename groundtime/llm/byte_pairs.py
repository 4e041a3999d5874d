"""Byte-level BPE tokenization with tiktoken, encoding each distinct word only once per batch."""

import base64
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from groundtime.llm.batches import lengths_to_offsets, iter_bounded_slices

# The GPT-2 pre-tokenization pattern. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Delimits words encoded in a single call. It cannot occur within a word, because its space would start a new one.
_WORD_SEPARATOR = "\x01! \x02"
# The regex engine fails on runs of about a million spaces, so words over this limit are encoded in chunks.
_MAX_WORD_BYTES = 1 << 19


@dataclass
class BytePairs:
    """A BPE tokenizer defined by token ranks. The first id after the vocabulary is the end-of-text token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "BytePairs":
        """Load a `.tiktoken` file. The file only needs to exist on the driver."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    @cached_property
    def dtype(self) -> np.dtype:
        """The smallest little-endian integer type that fits every token id."""
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    def encode(self, texts: pa.ChunkedArray) -> pa.ChunkedArray:
        """Encode each text as the bytes of a `dtype` array of token ids ending in `end_id`. Treat nulls as empty."""
        batches = [
            _split_words(chunk[batch_slice])
            for chunk in texts.chunks
            for batch_slice in iter_bounded_slices(chunk)
        ]
        dict_encoded = (
            pa.chunked_array([words.values for words in batches])
            .dictionary_encode()
            .combine_chunks()
        )
        batches = [words.offsets.to_numpy().copy() for words in batches]
        token_chunks = [
            self._encode_words(dict_encoded.dictionary[batch_slice])
            for batch_slice in iter_bounded_slices(dict_encoded.dictionary)
        ]
        word_tokens = pa.chunked_array(token_chunks, pa.binary()).combine_chunks()

        encoded = []
        word_indices = dict_encoded.indices
        end_token = np.array(self.end_id, self.dtype).tobytes()
        for offsets in batches:
            batch_indices = word_indices[: offsets[-1]]
            word_indices = word_indices[offsets[-1] :]
            text_tokens = pc.binary_join(
                pa.ListArray.from_arrays(offsets, word_tokens.take(batch_indices)), b""
            )
            encoded.append(pc.binary_join_element_wise(text_tokens, end_token, b""))
        return pa.chunked_array(encoded)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = self._encoding.encode_to_numpy(
            _WORD_SEPARATOR.join(["", *words.to_pylist(), ""]), allowed_special="all"
        )
        separator_indices = np.flatnonzero(ids == self.end_id)
        offsets = (
            separator_indices - np.arange(len(separator_indices))
        ) * self.dtype.itemsize
        data = pa.py_buffer(np.delete(ids, separator_indices).astype(self.dtype))
        return pa.Array.from_buffers(
            pa.binary(),
            len(words),
            [None, pa.py_buffer(offsets.astype(np.int32)), data],
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        special_tokens = {_WORD_SEPARATOR: self.end_id}
        return tiktoken.Encoding(
            "words",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split before each space that follows a visible one- or two-byte character, as `SPLIT_PATTERN` always does."""
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    text_offsets = lengths_to_offsets([len(text) for text in encoded])
    data = np.frombuffer(b"".join(encoded), np.uint8)

    follows_ascii = np.roll((data > 0x20) & (data < 0x7F), 1)
    follows_two_byte_char = np.roll((data >= 0xC3) & (data < 0xE0), 2)
    is_boundary = np.append(
        (data == ord(" ")) & (follows_ascii | follows_two_byte_char), True
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    for word_idx in np.flatnonzero(np.diff(offsets) > _MAX_WORD_BYTES):
        char_offsets = offsets[word_idx] + np.flatnonzero(
            data[offsets[word_idx] : offsets[word_idx + 1]] & 0xC0 != 0x80
        )
        is_boundary[char_offsets[::_MAX_WORD_BYTES]] = True

    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(offsets, text_offsets), words)
