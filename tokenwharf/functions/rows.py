"""Null-safe row hashes: nulls match other nulls and are distinct from empty strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tokenwharf.schemas import BYTES


def digest(schema: StructType) -> Column:
    """Return the row's SHA-256 hex digest. Values are length-prefixed so that distinct rows serialize differently."""
    values = [
        (
            F.hex(field.name)
            if field.dataType == BYTES
            else F.col(field.name).cast("string")
        )
        for field in schema
    ]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*[F.coalesce(value, F.lit("-")) for value in length_prefixed]), 256
    )


def seeded_hash(schema: StructType, seed: int) -> Column:
    """Return a deterministic, pseudo-random 64-bit hash of the row and the seed."""
    # xxhash64 skips nulls, so null flags are needed to distinguish a null sender from a null receiver.
    return F.xxhash64(F.lit(seed), *schema.names, *map(F.isnull, schema.names))
