"""Encode text to token IDs using a pretrained `tokenizers` JSON file."""

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Safe chunk boundary: no pre-token spans a non-whitespace character and a following space or line break.
_CHUNK_BOUNDARY = re.compile(r"(?<=\S)[ \r\n]")
_CHUNK_CHARS = 2**14
# A space before non-whitespace always starts a pre-token, so these words can be encoded independently in any order.
_WORD_START = re.compile(r" (?=\S)")
# Mask of UTF-8 leading bytes that cannot start a whitespace character. U+3000 is the highest whitespace code point.
_STARTS_NON_WHITESPACE = ~np.isin(
    range(256), [char.encode()[0] for char in map(chr, range(0x3001)) if char.isspace()]
)

_FULL_STOP = re.compile(r"""[.!?…]["'”’)\]]*\Z""")
_HARD_STOP = re.compile(r"[\n。！？]\Z")


class Tokenizer:
    """Tokenizer loaded from a JSON file, defaulting to the byte-level BPE in `$TOKENIZER_DIR`.

    The definition is serialized with the object, so executors do not need access to the file. Plain byte-level
    BPE uses tiktoken, which produces the same IDs three times as fast. If `special_as_text` is set, special
    token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str | None = None, special_as_text: bool = False):
        self.definition = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text("utf-8")
        self.special_as_text = special_as_text
        config = json.loads(self.definition)
        hf_tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        self.size = hf_tokenizer.get_vocab_size()
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranks = _byte_ranks(config)
        tokens = [hf_tokenizer.decode([token_id]) for token_id in range(self.size)]
        self._is_full_stop = np.array(
            [bool(_FULL_STOP.search(token)) for token in tokens]
        )
        self._is_hard_stop = np.array(
            [bool(_HARD_STOP.search(token)) for token in tokens]
        )
        self._opens_word = np.array(
            [self._ranks is None or token[:1].isspace() for token in tokens]
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_general", "_fast", "_lengths")
        }

    def encode(self, text: str | None) -> np.ndarray:
        """Encode the full text as uint32 token IDs without adding special tokens. Null gives an empty array."""
        if self._ranks is None:
            return self._encode_generally(text or "")
        return np.concatenate(
            [self._encode_chunk(chunk) for chunk in _split_chunks(text or "")]
        )

    def encode_all(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Batch version of `encode` that tokenizes each distinct word once. Works best on a few megabytes of text."""
        if self._ranks is None or not texts:
            return [self.encode(text) for text in texts]
        heads, tails = zip(*(self._split_off_words(text or "") for text in texts))
        ids = self._encode_words(b"".join(tails))
        offsets = self._bounds(ids, tails)
        return [
            np.concatenate([self.encode(head), tail_ids])
            for head, tail_ids in zip(heads, np.split(ids, offsets[1:-1]))
        ]

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return token offsets after a line break, or after sentence-ending punctuation followed by whitespace."""
        prev_ids, next_ids = ids[:-1], ids[1:]
        is_boundary = self._is_full_stop.take(
            prev_ids, mode="clip"
        ) & self._opens_word.take(next_ids, mode="clip")
        return (
            np.flatnonzero(is_boundary | self._is_hard_stop.take(prev_ids, mode="clip"))
            + 1
        )

    def _split_off_words(self, text: str) -> tuple[str, bytes]:
        """Split at the first independently encodable word, unless added tokens in the text make that unsafe."""
        match = (
            None
            if any(token in text for token in self._added)
            else _WORD_START.search(text)
        )
        return (
            (text[: match.start()], text[match.start() :].encode())
            if match
            else (text, b"")
        )

    def _encode_words(self, text_bytes: bytes) -> np.ndarray:
        data = np.frombuffer(text_bytes, np.uint8)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        offsets = np.r_[0, spaces[_STARTS_NON_WHITESPACE[data[spaces + 1]]], len(data)]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text_bytes)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        ids = self.encode(b"".join(unique_words).decode())
        return (
            pa.LargeListArray.from_arrays(self._bounds(ids, unique_words), ids)
            .take(words.indices)
            .flatten()
            .to_numpy()
        )

    def _bounds(self, ids: np.ndarray, parts: Sequence[bytes]) -> np.ndarray:
        """Return each part's start offset and the final end offset in `ids`, which encodes the joined `parts`."""
        return np.searchsorted(
            np.cumsum(self._lengths[ids]), np.cumsum([0, *map(len, parts)]), "right"
        )

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        # tiktoken does not handle added tokens, and its runtime and stack usage scale poorly on long unsplit runs.
        if len(chunk) > 2 * _CHUNK_CHARS or any(
            token in chunk for token in self._added
        ):
            return self._encode_generally(chunk)
        return self._fast.encode_to_numpy(chunk, disallowed_special=())

    def _encode_generally(self, text: str) -> np.ndarray:
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _general(self) -> tokenizers.Tokenizer:
        hf_tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        hf_tokenizer.encode_special_tokens = self.special_as_text
        return hf_tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "file",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        """Byte length of each token, indexed by token ID."""
        lengths = np.zeros(max(self._ranks.values()) + 1, np.int32)
        lengths[list(self._ranks.values())] = list(map(len, self._ranks))
        return lengths


def _split_chunks(text: str) -> Iterator[str]:
    start = 0
    while boundary := _CHUNK_BOUNDARY.search(text, start + _CHUNK_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs for plain byte-level BPE with IDs in merge order. Return None for other tokenizers."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        == ("BPE", "ByteLevel", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    # Printable Latin-1 characters except space map to their own byte; other bytes get code points from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(code): byte
        for code, byte in enumerate(sorted(set(range(256)) - set(printable)), 256)
    }
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if not char_to_byte.keys() <= vocab.keys() or merged_tokens != sorted(
        set(merged_tokens), key=vocab.get
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
