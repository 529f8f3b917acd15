"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Covers null, empty and blank text, ties, duplicate rows, and null and duplicate IDs.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, "Twice the same row."),
    (904, "Twice the same row."),
    (905, "One id,"),
    (905, "but two texts."),
    (None, "No id at all. 🪙 ÉÄ\r\n\0"),
    (None, None),
    (-(2**63), "The least id."),
    (2**63 - 1, "The greatest id."),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """score spans fingerprint component_id part hash words start length position size range run number
    draw good share count key document items n_words tie mask visits quality""".split()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_clashing_columns(table: DataFrame) -> DataFrame:
    return table.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in CONFLICTING_COLUMNS
            if name not in table.columns
        }
    )


def random_word(rng: random.Random) -> str:
    return "".join(
        rng.choices(
            ["ka", "lo", "mi", "ren", "tu", "sa", "ö", "th", "er", "on"],
            k=rng.randint(1, 4),
        )
    )


def random_prose(rng: random.Random, n_words: int) -> str:
    """Generate text from random synthetic words, with punctuation and line breaks."""
    return "".join(
        random_word(rng) + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0]
        for _ in range(n_words)
    ).strip()
