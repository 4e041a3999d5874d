"""A keyed permutation of 0..size-1 that any task can evaluate or invert at any index without a lookup table."""

import hashlib
from collections.abc import Callable

import numpy as np

_ROUNDS = 8
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class FeistelPermutation:
    """A Feistel network over integers of even bit width, restricted to [0, `size`) by cycle-walking.

    Out-of-range results are permuted again until they are in range, which takes fewer than four passes on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = np.uint64(max(((size - 1).bit_length() + 1) // 2, 1))
        self._mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        self._round_keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._encrypt)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, self._decrypt)

    def _walk(self, values: np.ndarray, permute_fn: Callable) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        values = permute_fn(values)
        while (out_of_range := values >= self.size).any():
            values[out_of_range] = permute_fn(values[out_of_range])
        return values.astype(np.int64)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._round_keys:
            left, right = right, left ^ self._scramble(right, key)
        return left << self._half_bits | right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._round_keys[::-1]:
            left, right = right ^ self._scramble(left, key), left
        return left << self._half_bits | right

    def _scramble(self, half_block: np.ndarray, key: np.uint64) -> np.ndarray:
        mixed = half_block + key
        mixed = (mixed ^ mixed >> 30) * _MIX_MULTIPLIERS[0]
        mixed = (mixed ^ mixed >> 27) * _MIX_MULTIPLIERS[1]
        return (mixed ^ mixed >> 31) & self._mask
