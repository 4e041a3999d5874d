"""Word tokenization and shingling for Arrow string arrays."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from groundtime.llm.batches import lengths_to_offsets, iter_bounded_slices

# 2^64 divided by the golden ratio, an odd multiplier that mixes bits well.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lower_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase A-Z and split each text on ASCII whitespace. A null text yields an empty list."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    return pa.ListArray.from_arrays(
        lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
        tokens.values.filter(non_empty),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `shingle_size` words.

    A shorter text yields a single shingle of all its words. A text without words yields none.
    """
    shingle_sets = []
    for batch_slice in iter_bounded_slices(texts):
        words = lower_words(texts[batch_slice])
        offsets = words.offsets.to_numpy()
        hashes = hash_words(words.values)
        words_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(hashes)
        )
        shingles = hashes
        for step in range(1, shingle_size):
            extended = (
                shingles ^ (shingles >> np.uint64(29))
            ) * _GOLDEN_RATIO_64 + np.roll(hashes, -step)
            shingles = np.where(words_remaining > step, extended, shingles)
        for start, end in pairwise(offsets.tolist()):
            sorted_hashes = np.sort(
                shingles[start : min(end, max(end - shingle_size, start) + 1)]
            )
            shingle_sets.append(
                np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )
            )
    return shingle_sets
