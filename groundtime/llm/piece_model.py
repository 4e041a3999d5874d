"""SentencePiece vocabulary loading, and pre-tokenization of text into independently encodable words."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from groundtime.llm.batches import lengths_to_offsets

# SentencePiece's whitespace marker. It is converted back to a space, which takes one byte instead of three.
_SPACE_MARKER = "▁"
_UNKNOWN, _LONE = 0, 1
# Words longer than _LONG_WORD characters are split into parts of _PIECES_PER_PART pieces.
_LONG_WORD, _PIECES_PER_PART = 1024, 64


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece model data for encoding and decoding. User-defined symbols are treated as ordinary pieces."""

    # Maps each piece that can match text to its (id, score).
    pieces: dict[str, tuple[int, float]]
    # Decoded bytes, indexed by token id.
    surfaces: list[bytes]
    unknown_id: int
    # The 256 byte-fallback ids; empty if unknown characters map to `unknown_id` instead.
    byte_ids: list[int]
    # True if the scores are BPE merge ranks, false if they are unigram log probabilities.
    ranks_merges: bool
    normalize: Callable[[str], str]
    # Returns the length of each piece of a text in normalized characters. Only used to split very long words.
    piece_sizes: Callable[[str], list[int]]

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a `.model` file. The file only needs to exist on the submitting machine."""
        processor = SentencePieceProcessor(model_file=path)
        pieces, surfaces, byte_to_id = {}, [], {}
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_to_id[surfaces[-1]] = piece_id
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                pieces[piece] = piece_id, processor.get_score(piece_id)
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        # UTF-8 continuation bytes have size 0, so each character is counted once.
        byte_piece_sizes = {
            processor.id_to_piece(piece_id): int(byte[0] & 0xC0 != 0x80)
            for byte, piece_id in byte_to_id.items()
        }

        def get_piece_sizes(text: str) -> list[int]:
            return [
                byte_piece_sizes.get(piece, len(piece))
                for piece in processor.encode(text, out_type=str)
            ]

        byte_ids = [byte_to_id[byte] for byte in sorted(byte_to_id)]
        return cls(
            pieces,
            surfaces,
            processor.unk_id(),
            byte_ids,
            is_bpe,
            processor.Normalize,
            get_piece_sizes,
        )

    def speller(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that decodes lists of token ids to bytes."""
        surfaces = pa.array(self.surfaces, pa.binary())
        unknown_id = self.unknown_id
        # Most models prepend a space (the dummy prefix) to every text, which decoding must strip.
        adds_dummy_prefix = self.normalize("a") != "a"

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
            token_bytes = surfaces.take(
                np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown_id)
            )
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()),
                b"",
            )
            return (
                pc.replace_substring_regex(texts, "^ ", "", max_replacements=1)
                if adds_dummy_prefix
                else texts
            )

        return decode_ids

    def splitter(self) -> "WordSplitter":
        char_bigrams = sorted(
            {pair for piece in self.pieces for pair in pairwise(piece)}
        )
        alphabet = [piece for piece in self.pieces if len(piece) == 1]
        return WordSplitter(
            self.normalize,
            self.piece_sizes,
            alphabet,
            char_bigrams,
            joins_unknown=not self.byte_ids,
        )


@dataclass
class WordSplitter:
    """Normalizes texts and splits them between any two characters that are never adjacent in a piece.

    No piece can span such a boundary, so encoding the words independently gives the same result.
    Unlike whitespace splitting, this also keeps words short in scripts written without spaces.

    A long run with no boundary, such as a repeated letter or a gene sequence, would produce a lattice
    too large for one row. It is split at the model's own piece boundaries, which also preserves the ids.
    """

    normalize: Callable[[str], str]
    piece_sizes: Callable[[str], list[int]]
    letters: list[str]
    neighbours: list[tuple[str, str]]
    # Whether a run of unknown characters stays one word, so that it encodes to a single unknown token.
    joins_unknown: bool

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self.normalize(text).replace(_SPACE_MARKER, " ") if text else ""
            for text in texts.to_pylist()
        ]
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        concatenated = "".join(normalized)

        class_by_codepoint, can_merge = self._tables
        char_classes = class_by_codepoint.take(
            np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
        )
        is_boundary = np.ones(len(char_classes) + 1, bool)
        is_boundary[1:-1] = ~can_merge.take(
            char_classes[:-1] * len(can_merge) + char_classes[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        if (is_long := np.diff(word_offsets) > _LONG_WORD).any():
            for row in np.unique(
                np.searchsorted(text_offsets, word_offsets[:-1][is_long], side="right")
                - 1
            ):
                split_offsets = (
                    text_offsets[row]
                    + lengths_to_offsets(self.piece_sizes(texts[row].as_py()))[
                        :-1:_PIECES_PER_PART
                    ]
                )
                is_boundary[
                    split_offsets[
                        is_long[
                            np.searchsorted(
                                word_offsets[:-1], split_offsets, side="right"
                            )
                            - 1
                        ]
                    ]
                ] = True
            word_offsets = np.flatnonzero(is_boundary)

        data = concatenated.encode()
        char_byte_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        word_byte_offsets = pa.py_buffer(
            char_byte_offsets[word_offsets].astype(np.int32)
        )
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, word_byte_offsets, pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, text_offsets), words
        )

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        bigram_codepoints = sorted(
            {ord(char) for pair in self.neighbours for char in pair}
        )
        class_by_codepoint = np.full(0x110000, _UNKNOWN, np.int32)
        class_by_codepoint[[ord(char) for char in self.letters]] = _LONE
        class_by_codepoint[bigram_codepoints] = 2 + np.arange(len(bigram_codepoints))
        can_merge = np.zeros((len(bigram_codepoints) + 2,) * 2, bool)
        can_merge[_UNKNOWN, _UNKNOWN] = self.joins_unknown
        for left, right in self.neighbours:
            can_merge[class_by_codepoint[ord(left)], class_by_codepoint[ord(right)]] = (
                True
            )
        return class_by_codepoint, can_merge
