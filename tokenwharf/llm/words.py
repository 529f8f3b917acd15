"""Vectorized word hashing over batches of texts, used as input to the learned models."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_BLANK, _MARK, _LETTER = range(3)
_KIND_OF_BYTE = bytes(
    (
        _BLANK
        if byte <= ord(" ")
        else _MARK if chr(byte) in string.punctuation else _LETTER
    )
    for byte in range(256)
)
# The bases are odd so that their powers are invertible modulo 2^32 and 2^64.
_BASES = {np.uint32: 0x9E3779B1, np.uint64: 0x9E3779B97F4A7C15}


class Words(NamedTuple):
    """Parallel arrays of each word's hash, first byte, last byte and source text index, in input order."""

    hashes: np.ndarray
    first_bytes: np.ndarray
    last_bytes: np.ndarray
    texts: np.ndarray


def split_words(texts: Sequence[bytes], hash_type: type = np.uint32) -> Words:
    """Split texts into case-sensitive hashed words: runs of ASCII punctuation or of other visible characters."""
    joined = b" ".join([b"", *texts, b""])
    data = np.frombuffer(joined, np.uint8)
    byte_classes = np.frombuffer(joined.translate(_KIND_OF_BYTE), np.uint8)
    run_ends = np.flatnonzero(byte_classes[1:] != byte_classes[:-1])
    word_runs = np.flatnonzero(byte_classes[run_ends[1:]] != _BLANK)
    prev_ends = run_ends[word_runs]
    word_ends = run_ends[word_runs + 1]

    # A word's polynomial hash is the difference of two prefix sums, rescaled to be position-independent.
    base = _BASES[hash_type]
    modulus = np.iinfo(hash_type).max + 1
    powers = np.cumprod(np.full(len(data), base, hash_type), dtype=hash_type)
    sums = np.cumsum(data * powers, dtype=hash_type)
    hashes = (
        (sums[word_ends] - sums[prev_ends])
        * powers[::-1][prev_ends]
        * hash_type(pow(base, -len(data), modulus))
    )

    text_ends = np.searchsorted(word_ends, np.cumsum([len(text) + 1 for text in texts]))
    text_indices = np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=0))
    return Words(hashes, data[prev_ends + 1], data[word_ends], text_indices)


def mix32(hashes: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 32-bit finalizer so that every output bit depends on all input bits."""
    hashes = (hashes ^ hashes >> 16) * np.uint32(0x85EBCA6B)
    hashes = (hashes ^ hashes >> 13) * np.uint32(0xC2B2AE35)
    return hashes ^ hashes >> 16
