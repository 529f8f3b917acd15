"""Pack addresses and hashes into binary to halve their shuffle size, as the shuffle codec cannot compress hex digits.

A `0x`-prefixed, even-length lowercase hex string is stored as a tag byte followed by the decoded bytes. Any other
value keeps its raw bytes after a different tag. The encoding is lossless, and packed values are equal if and only
if the originals are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

HEX_COLUMNS = (
    "token_address",
    "from_address",
    "to_address",
    "transaction_hash",
    "block_hash",
)

# An enumerated character class is matched with a single table lookup, which is faster than ranges.
_HEX = r"\A0x[0123456789abcdef]*\z"


def pack_hex_columns(df: DataFrame, columns: Sequence[str] = HEX_COLUMNS) -> DataFrame:
    """Pack the given columns into binary, skipping any that are not in `df`."""
    return df.withColumns(
        {name: _pack_hex(name) for name in df.columns if name in columns}
    )


def unpack_hex_columns(
    df: DataFrame, schema: StructType, columns: Sequence[str] = HEX_COLUMNS
) -> DataFrame:
    """Reverse `pack_hex_columns`, restoring the original column types from `schema`."""
    return df.withColumns(
        {
            field.name: _unpack_hex(field.name, field.dataType)
            for field in schema
            if field.name in columns
        }
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows, comparing them in packed form."""
    return unpack_hex_columns(pack_hex_columns(df).distinct(), df.schema)


def _pack_hex(name: str) -> Column:
    is_hex = f"string({name}) RLIKE r'{_HEX}' AND octet_length({name}) % 2 = 0"
    decoded = f"unhex(string(substring(binary({name}), 3)))"
    return F.expr(
        f"if({is_hex}, concat(X'01', {decoded}), concat(X'00', binary({name})))"
    )


def _unpack_hex(name: str, data_type: DataType) -> Column:
    payload = f"substring({name}, 2)"
    text = f"if(substring({name}, 1, 1) = X'01', concat('0x', lower(hex({payload}))), string({payload}))"
    return F.expr(f"CAST({text} AS {data_type.simpleString()})")
