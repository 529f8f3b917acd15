"""DuckDB SQL queries over full tables that compute the expected final streaming outputs for tests."""

from tokenwharf.analytics.sql import POSTINGS, as_text
from tokenwharf.audits.sql import TRANSFERS_WITH_OUTCOME
from tokenwharf.plans.sql import (
    CONFORMING_EXTRACT,
    LATEST_LISTINGS,
    TARGET_AFTER_ALL_LAKE_FILES,
    VALID_TRANSFERS,
)

INGESTED_TARGET = CONFORMING_EXTRACT
TARGET_AFTER_ARRIVALS = TARGET_AFTER_ALL_LAKE_FILES
CURRENT_TOKENS = LATEST_LISTINGS

LATE_MATCH_STATUS = f"""
    SELECT *, transfers * versions AS released_rows, if(versions = 0, transfers, 0) AS pending_transfers FROM (
        SELECT token_address, count(*) AS transfers,
            (SELECT count(DISTINCT [symbol, name, decimals, total_supply]) FROM tokens WHERE address = token_address)
                AS versions
        FROM (SELECT DISTINCT * FROM ({VALID_TRANSFERS})) GROUP BY token_address)"""

QUALITY_COUNTS = f"""
    SELECT date_trunc('hour', block_timestamp) AS hour_start, outcome, count(*) AS row_count
    FROM ({TRANSFERS_WITH_OUTCOME}) GROUP BY ALL"""

TOKEN_WINDOWS = """
    SELECT token_address, time_bucket(INTERVAL 15 MINUTE, block_timestamp) - to_minutes(back) AS window_start,
        count(*) AS transfers, max(block_number) AS last_block
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM (SELECT DISTINCT * FROM token_transfers))
    WHERE token_address IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY ALL"""

BALANCES = f"""
    SELECT token_address, address, {as_text("sum(amount)")} AS balance
    FROM {POSTINGS} GROUP BY ALL HAVING balance <> '0'"""

FORKED_HEIGHTS = """
    SELECT block_number, min(block_hash) AS least_hash, max(block_hash) AS greatest_hash
    FROM token_transfers WHERE block_number > 0 GROUP BY block_number HAVING count(DISTINCT block_hash) > 1"""
