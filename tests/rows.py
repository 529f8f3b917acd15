"""Builders for small test rows and tables. All data is synthetic."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tokenwharf.schemas import METADATA_COLUMNS, STAGING_SCHEMA, TARGET_SCHEMA
from tokenwharf.sources.tables import TABLE_SCHEMAS

ZERO_ADDRESS = "0x" + "0" * 40
NOON = datetime(2023, 5, 5, 12)


def noon_plus(**offset: float) -> datetime:
    """Return the timestamp at the given offset from noon on 2023-05-05."""
    return NOON + timedelta(**offset)


def transfer(**changes) -> dict:
    return {
        "token_address": "0xaa",
        "from_address": "0x01",
        "to_address": "0x02",
        "value": "100",
        "transaction_hash": "0xt1",
        "log_index": 1,
        "block_timestamp": NOON,
        "block_number": 10,
        "block_hash": "0xb1",
    } | changes


def token(**changes) -> dict:
    return {
        "address": "0xaa",
        "symbol": "AA",
        "name": "Token A",
        "decimals": "18",
        "total_supply": "1000",
        "block_timestamp": datetime(2020, 1, 1),
        "block_number": 1,
        "block_hash": "0xlisting",
    } | changes


def staged(**changes) -> dict:
    """Build the staging-schema row produced by joining `transfer()` and `token()`."""
    row = (
        transfer()
        | {name: token()[name] for name in METADATA_COLUMNS}
        | {"eth_value": "100"}
        | changes
    )
    return {name: row[name] for name in STAGING_SCHEMA.names}


def stored(**changes) -> dict:
    """Build the `staged()` row in the target schema. A string transaction hash is encoded to bytes."""
    row = staged() | {"value": changes.get("eth_value", "100")} | changes
    if isinstance(row["transaction_hash"], str):
        row["transaction_hash"] = row["transaction_hash"].encode()
    return {name: row[name] for name in TARGET_SCHEMA.names}


def csv_record(row: dict) -> str:
    """Serialize a staged row as a data lake CSV record."""

    def format_field(value: object) -> str:
        if isinstance(value, datetime):
            return f"{value} UTC"
        if isinstance(value, str) and (not value or set(value) & set(',"\r\n')):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(map(format_field, row.values()))


def values(rows: Iterable[dict]) -> list[tuple]:
    return [tuple(row.values()) for row in rows]


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_input_tables(base_dir: Path | str, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each given input table, and create any other missing tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = Path(base_dir, f"{name}.parquet")
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_number = len(list(table_dir.iterdir()))
            # Write to a hidden file and rename atomically so a running stream never reads a partial file.
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])), table_dir / ".draft"
            )
            (table_dir / ".draft").rename(table_dir / f"part-{part_number:03d}.parquet")
    return str(base_dir)
