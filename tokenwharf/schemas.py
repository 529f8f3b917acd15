"""Schemas of the tables that the library reads and writes.

Timestamps are timezone-naive and represent UTC, so results do not depend on the session time zone.
Amounts and supplies are stored as strings: they have up to 78 digits, about twice Spark's maximum decimal precision.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BYTES = BinaryType()
INT32 = IntegerType()
INT64 = LongType()
TIMESTAMP = TimestampNTZType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


TRANSFERS_SCHEMA = build_schema(
    token_address=TEXT,
    from_address=TEXT,
    to_address=TEXT,
    value=TEXT,
    transaction_hash=TEXT,
    log_index=INT64,
    block_timestamp=TIMESTAMP,
    block_number=INT64,
    block_hash=TEXT,
)

TOKENS_SCHEMA = build_schema(
    address=TEXT,
    symbol=TEXT,
    name=TEXT,
    decimals=TEXT,
    total_supply=TEXT,
    block_timestamp=TIMESTAMP,
    block_number=INT64,
    block_hash=TEXT,
)

STAGING_SCHEMA = build_schema(
    token_address=TEXT,
    symbol=TEXT,
    name=TEXT,
    decimals=TEXT,
    total_supply=TEXT,
    from_address=TEXT,
    to_address=TEXT,
    eth_value=TEXT,
    transaction_hash=TEXT,
    log_index=INT64,
    block_timestamp=TIMESTAMP,
    block_number=INT64,
    block_hash=TEXT,
)

TARGET_SCHEMA = build_schema(
    token_address=TEXT,
    symbol=TEXT,
    name=TEXT,
    decimals=TEXT,
    total_supply=TEXT,
    from_address=TEXT,
    to_address=TEXT,
    value=TEXT,
    transaction_hash=BYTES,
    log_index=INT32,
    block_timestamp=TIMESTAMP,
    block_number=INT32,
    block_hash=TEXT,
)

LAKE_FILES_SCHEMA = build_schema(file_name=TEXT, written_at=TIMESTAMP)
LAKE_RECORDS_SCHEMA = build_schema(record_id=INT64, file_name=TEXT, csv_text=TEXT)
TOKEN_LABELS_SCHEMA = build_schema(address=TEXT, is_spam=BooleanType())

# Token metadata columns added to a transfer during enrichment.
METADATA_COLUMNS = ["symbol", "name", "decimals", "total_supply"]

# Composite key of an entry in the chain's transfer log.
LOG_KEY = ["transaction_hash", "log_index"]

# Composite key of a log entry on a specific branch of a fork.
CHAIN_ENTRY_KEY = [*LOG_KEY, "block_hash"]
