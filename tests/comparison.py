"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tokenwharf.sources.tables import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual = row_multiset(actual)
    expected = row_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    assert not extra and not missing, (
        f"{extra.total()} surplus rows, such as {list(extra)[:2]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:2]}"
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block.

    A result read back from storage no longer exposes the plan that produced it.
    """
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def record_write(df: DataFrame) -> DataFrameWriter:
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(record_write))
        yield plans


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        # A small relative epsilon moves exact fractions such as 1/2048 off the rounding boundary.
        return f"{value * (1 + 1e-12):.9e}"
    return bytes(value) if isinstance(value, bytearray) else value
