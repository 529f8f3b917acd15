"""Detect and redact credentials in text.

An Aho-Corasick automaton finds the keywords of all rules at once. A rule's regex runs only at those hits, anchored
at the keyword, and a match is reported only if it passes the minimum length and checksum checks. The cost of
scanning clean text therefore does not grow with the number of rules.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenwharf.llm.checksums import (
    BASE58,
    BECH32,
    has_crc32_suffix,
    is_base58check,
    is_bech32,
    passes_luhn,
)
from tokenwharf.llm.tasks import use_small_batches

REDACTED = "[REDACTED]"

# `bytes.translate` tables that normalize text for keyword search. The second maps bytes to character classes, so a
# secret without a fixed prefix can use its character-class sequence as a keyword.
LOWER_CASE = bytes(range(256)).lower()
HEX_SHAPE = bytes(
    ord("h" if chr(byte) in "0123456789abcdef" else " ") for byte in range(256)
)

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, secret_start: bigint>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"kind": "string", "start": "int64", "end": "int64", "secret_start": "int64"}
    )
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    Every match of `pattern` must begin with one of the `keywords` once translated by `view`. Leading spaces in a
    keyword act as a lookbehind and are not part of the match. The secret is the named group `secret`, which must
    end the match, or the whole match if there is no such group.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None
    view: bytes = LOWER_CASE


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    Rule("access", ("akia",), r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", (" " + "h" * 24,), r"[0-9a-f]+", min_length=24, view=HEX_SHAPE),
)
# Published formats with an embedded checksum.
CHECKED_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[0-9A-Za-z]{36}\b",
        checksum=has_crc32_suffix,
    ),
    Rule("npm", ("npm_",), r"npm_[0-9A-Za-z]{36}\b", checksum=has_crc32_suffix),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv", "tprv"),
        rf"[xyzt]prv[{BASE58}]{{107}}\b",
        checksum=is_base58check,
    ),
    Rule(
        "age",
        ("age-secret-key-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        checksum=is_bech32,
    ),
    Rule(
        "card",
        ("card",),
        r"""(?i)card(?:[ _]?(?:number|no\.?))?["' :=#]{1,8}(?P<secret>\d{13,19}|\d{4}(?:[ -]\d{4}){3})\b""",
        checksum=passes_luhn,
    ),
)
RULES = GENERIC_RULES + CHECKED_RULES


class Span(NamedTuple):
    """A match as zero-based code point offsets, end exclusive. The secret itself runs from `secret_start` to `end`."""

    kind: str
    start: int
    end: int
    secret_start: int


class Scanner:
    """Scans text with compiled rules. Built once per task."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        self._automata = defaultdict(ahocorasick.Automaton)
        for rule_index, rule in enumerate(rules):
            automaton = self._automata[rule.view]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword,
                    [*automaton.get(keyword, []), (len(keyword.lstrip()), rule_index)],
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def scan(self, text: str | None) -> list[Span]:
        """Return the secret spans, sorted by start offset and then by rule order.

        Each rule's matches are leftmost and non-overlapping; a match that fails validation still consumes its text.
        """
        spans, resume_at = [], [0] * len(self._rules)
        for start, rule_index in sorted(self._keyword_hits(text or "")):
            rule, pattern = self._rules[rule_index]
            if start >= resume_at[rule_index] and (match := pattern.match(text, start)):
                resume_at[rule_index] = match.end()
                group = pattern.groupindex.get("secret", 0)
                if len(match[group]) >= rule.min_length and (
                    rule.checksum is None or rule.checksum(match[group])
                ):
                    spans.append(
                        Span(rule.kind, start, match.end(), match.start(group))
                    )
        return spans

    def redact(self, text: str | None, replacement: str = REDACTED) -> str | None:
        """Replace each secret, or each run of overlapping secrets, with a single `replacement`."""
        parts, cursor = [], 0
        for start, end in sorted(
            (span.secret_start, span.end) for span in self.scan(text)
        ):
            if start >= cursor:
                parts += [text[cursor:start], replacement]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:] if parts else text

    def _keyword_hits(self, text: str) -> Iterator[tuple[int, int]]:
        # Encode one byte per code point so that offsets stay correct for non-ASCII text.
        ascii_bytes = text.encode("ascii", "replace")
        for view, automaton in self._automata.items():
            for end, rule_hits in automaton.iter(
                " " + ascii_bytes.translate(view).decode("ascii")
            ):
                yield from (
                    (end - length, rule_index) for length, rule_index in rule_hits
                )


def secret_spans(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Return all secrets in `text` as an array of `Span`-like structs. The array is empty for null or empty text."""

    @F.arrow_udf(_SPANS_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.scan(scalar.as_py()) for scalar in texts], _SPANS_ARROW_TYPE
            )

    use_small_batches()
    return scan(text)


def scan_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's `doc_id` and `spans` without a shuffle. Null ids and duplicate rows are scanned as usual."""
    return documents.select("doc_id", secret_spans("text", rules).alias("spans"))


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, replacement: str = REDACTED
) -> DataFrame:
    """Replace every secret in `text` with `replacement`, keeping all rows and columns.

    Null and clean texts are unchanged.
    """

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for texts in batches:
            pairs = (
                (text, scanner.redact(text, replacement))
                for text in (scalar.as_py() for scalar in texts)
            )
            yield pa.array(
                [
                    None if redacted == original else redacted
                    for original, redacted in pairs
                ],
                pa.string(),
            )

    use_small_batches()
    # The UDF returns null for unchanged texts, so only redacted ones are serialized back to the JVM.
    return documents.withColumn("text", F.coalesce(redact("text"), "text"))
