"""Recover transfers that regular loads exclude, as batches in the staging schema.

A transfer is recovered only if the source data resolves it unambiguously.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.addresses import normalize_address
from tokenwharf.functions.rules import has_hex_prefix
from tokenwharf.operators.admission import parsed_fields, with_fields
from tokenwharf.operators.extract import extract, listed_addresses
from tokenwharf.operators.merge import (
    distinct_keys,
    filter_by_keys,
    unambiguous_values,
    unmatched_rows,
)
from tokenwharf.operators.sizing import materialize_for_stats
from tokenwharf.operators.skew import lookup
from tokenwharf.schemas import CHAIN_ENTRY_KEY, TRANSFERS_SCHEMA

# The legacy lake schema has the transfer columns, but no token address or token metadata.
LEGACY_COLUMNS = [name for name in TRANSFERS_SCHEMA.names if name != "token_address"]


def recover_misspelt_transfers(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Correct and extract transfers whose token address differs from a listed one only in case, padding or prefix."""
    listed_df = listed_addresses(tokens).filter(has_hex_prefix())
    normalized_address = normalize_address("token_address")
    address_lookup_df = unambiguous_values(
        listed_df.withColumn("spelling", normalized_address),
        ["spelling"],
        "token_address",
    )
    unmatched_df = unmatched_rows(transfers.dropna(subset=["token_address"]), listed_df)
    normalized_df = materialize_for_stats(
        unmatched_df.withColumn("spelling", normalized_address).drop("token_address")
    )
    return extract(
        lookup(normalized_df, address_lookup_df, "spelling").select(
            TRANSFERS_SCHEMA.names
        ),
        tokens,
    )


def recover_legacy_transfers(
    records_df: DataFrame, transfers: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Extract lake records in the legacy schema, looking up their token addresses in the source transfers."""
    legacy_df = materialize_for_stats(
        with_fields(records_df)
        .filter(F.size("fields") == len(LEGACY_COLUMNS))
        .select(
            [
                F.get("fields", index).alias(name)
                for index, name in enumerate(LEGACY_COLUMNS)
            ]
        )
        .withColumns(
            {
                name: value.cast(TRANSFERS_SCHEMA[name].dataType)
                for name, value in parsed_fields().items()
            }
        )
    )
    source_matches_df = filter_by_keys(
        transfers.select(*CHAIN_ENTRY_KEY, "token_address"),
        distinct_keys(legacy_df, CHAIN_ENTRY_KEY),
    )
    recovered_df = lookup(
        legacy_df,
        unambiguous_values(source_matches_df, CHAIN_ENTRY_KEY, "token_address"),
        CHAIN_ENTRY_KEY,
    )
    return extract(materialize_for_stats(recovered_df), tokens)
