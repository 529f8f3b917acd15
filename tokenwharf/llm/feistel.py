"""A keyed permutation of 0 to size - 1 that needs no lookup table (Black and Rogaway 2002)."""

import hashlib
from collections.abc import Callable

import numpy as np

_ROUNDS = 8


class FeistelPermutation:
    """A balanced Feistel network over the smallest even bit width that can represent `size` values.

    Out-of-range results are re-encrypted until they are in range (cycle walking). Each cycle starts in range, so the
    walk terminates, on average in fewer than four iterations, and distinct inputs map to distinct outputs.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._step_keys = np.frombuffer(
            hashlib.shake_256(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def apply(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(
            indices, lambda values: self._encipher(values, self._step_keys)
        )

    def invert(self, permuted_indices: np.ndarray) -> np.ndarray:
        return self._walk(
            permuted_indices,
            lambda values: self._encipher(values, self._step_keys[::-1]),
        )

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while pending.size:
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Run the Feistel rounds. The output halves are swapped, so reversing the round keys gives the inverse."""
        mask = 2**self._half_bits - 1
        left = values >> self._half_bits
        right = values & mask
        for key in round_keys:
            left, right = right, left ^ (_mix64(right + key) & mask)
        return right << self._half_bits | left


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
