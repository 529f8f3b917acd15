"""DuckDB reference queries that give the expected results of the exact reports in tests."""

from tokenwharf.plans.sql import TRANSFER_COLUMNS

ZERO_ADDRESS_SQL = "('0x' || repeat('0', 40))"

_TRANSFERS = """(
    SELECT *, block_timestamp::DATE AS block_date,
        if(regexp_full_match(value, '[0-9]{1,78}'), value, NULL)::BIGNUM AS amount
    FROM (SELECT DISTINCT * FROM token_transfers))"""

POSTINGS = f"""(
    SELECT * FROM (
        SELECT token_address, to_address AS address, block_date, amount FROM {_TRANSFERS}
        UNION ALL SELECT token_address, from_address, block_date, 0::BIGNUM - amount FROM {_TRANSFERS}
    ) WHERE token_address IS NOT NULL AND amount IS NOT NULL AND address <> {ZERO_ADDRESS_SQL})"""


def as_text(expr: str) -> str:
    """Build SQL that casts an integer to text, normalizing the negative zero DuckDB arithmetic can produce."""
    return f"coalesce(nullif(({expr})::VARCHAR, '-0'), '0')"


SCALED_AMOUNTS = r"""
    SELECT token_address, transaction_hash, log_index, value, decimals,
        regexp_replace(regexp_replace(
            left(digits, 400 - places) || '.' || right(digits, places), '\.?0*$', ''), '^0*([0-9])', '\1') AS amount
    FROM (
        SELECT *, if(regexp_full_match(value, '[0-9]{1,78}'), lpad(value, 400, '0'), NULL) AS digits,
            if(regexp_full_match(decimals, '[0-9]{1,3}'), TRY_CAST(decimals AS UTINYINT), NULL)::INT AS places
        FROM loaded_transfers)"""

TOKEN_DAYS = f"""
    SELECT token_address, block_date, count(*) AS transfers, count(DISTINCT transaction_hash) AS transactions,
        count(DISTINCT from_address) AS senders, count(DISTINCT to_address) AS receivers,
        {as_text("sum(amount)")} AS volume, count(*) - count(amount) AS unreadable_values
    FROM {_TRANSFERS} WHERE token_address IS NOT NULL AND block_date IS NOT NULL GROUP BY token_address, block_date"""

TOP_TOKENS = """
    SELECT block_date,
        (row_number() OVER (PARTITION BY block_date ORDER BY transfers DESC, token_address))::INT AS place,
        token_address, symbol, transfers, transfers / sum(transfers) OVER (PARTITION BY block_date) AS day_share
    FROM (
        SELECT block_timestamp::DATE AS block_date, token_address, min(symbol) AS symbol,
            count(DISTINCT (transaction_hash, log_index)) AS transfers
        FROM loaded_transfers
        WHERE token_address IS NOT NULL AND transaction_hash IS NOT NULL AND log_index IS NOT NULL
            AND block_timestamp IS NOT NULL
        GROUP BY ALL)
    QUALIFY place <= 10"""

ADDRESS_PROFILES = f"""
    SELECT address, count(*) FILTER (from_address = address) AS sent,
        count(*) FILTER (to_address = address) AS received,
        count(DISTINCT token_address) AS token_count,
        count(DISTINCT nullif(if(from_address = address, to_address, from_address), address)) AS counterparties,
        count(DISTINCT block_date) AS active_days, min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen
    FROM (SELECT *, unnest(list_distinct([from_address, to_address])) AS address FROM {_TRANSFERS}) GROUP BY address"""

BALANCE_HISTORY = f"""
    WITH days AS (SELECT DISTINCT token_address, address, block_date FROM {POSTINGS})
    SELECT d.*, {as_text("sum(amount) FILTER (p.block_date = d.block_date)")} AS net_change,
        {as_text("sum(amount)")} AS balance
    FROM days d JOIN {POSTINGS} p
        ON p.token_address = d.token_address AND p.address = d.address AND p.block_date <= d.block_date
    GROUP BY ALL"""

TOP_HOLDERS = f"""
    SELECT token_address,
        (row_number() OVER (PARTITION BY token_address ORDER BY lpad(balance, 100, '0') DESC, address))::INT AS place,
        address, balance, count(*) OVER (PARTITION BY token_address) AS holders,
        balance::DOUBLE / sum(balance::DOUBLE) OVER (PARTITION BY token_address) AS held_share
    FROM (SELECT token_address, address, {as_text("sum(amount)")} AS balance FROM {POSTINGS} GROUP BY ALL)
    WHERE balance::DOUBLE > 0 QUALIFY place <= 10"""

SUPPLY_HISTORY = f"""
    WITH events AS (
        SELECT token_address, block_date, if(from_address = {ZERO_ADDRESS_SQL}, amount, 0::BIGNUM) AS mint,
            if(to_address = {ZERO_ADDRESS_SQL}, amount, 0::BIGNUM) AS burn
        FROM {_TRANSFERS} WHERE amount IS NOT NULL AND {ZERO_ADDRESS_SQL} IN (from_address, to_address))
    SELECT d.*, {as_text("sum(mint) FILTER (e.block_date = d.block_date)")} AS minted,
        {as_text("sum(burn) FILTER (e.block_date = d.block_date)")} AS burned,
        {as_text("sum(mint) - sum(burn)")} AS supply_change
    FROM (SELECT DISTINCT token_address, block_date FROM events) d
    JOIN events e ON e.token_address = d.token_address AND e.block_date <= d.block_date
    GROUP BY ALL"""

SWAPS = """
    WITH legs AS (
        SELECT *, count(*) OVER (PARTITION BY block_hash, transaction_hash) AS leg_count,
            row_number() OVER (PARTITION BY block_hash, transaction_hash
                ORDER BY log_index, token_address, from_address, to_address, value NULLS FIRST) AS leg
        FROM (SELECT DISTINCT * FROM token_transfers)
        WHERE log_index IS NOT NULL AND token_address IS NOT NULL
            AND from_address IS NOT NULL AND to_address IS NOT NULL)
    SELECT block_hash, transaction_hash, a.from_address AS trader, a.token_address AS sold_token, a.value AS sold_value,
        z.token_address AS bought_token, z.value AS bought_value
    FROM legs a JOIN legs z USING (block_hash, transaction_hash)
    WHERE a.leg = 1 AND z.leg = z.leg_count AND a.from_address = z.to_address AND a.token_address <> z.token_address"""

ROUND_TRIPS = f"""
    SELECT {TRANSFER_COLUMNS}, min(back_at) AS returned_at FROM (
        SELECT a.*, b.block_timestamp AS back_at FROM token_transfers a JOIN token_transfers b
            ON b.token_address = a.token_address AND b.value = a.value
            AND b.from_address = a.to_address AND b.to_address = a.from_address AND a.from_address <> a.to_address
            AND b.block_timestamp > a.block_timestamp AND b.block_timestamp <= a.block_timestamp + INTERVAL 24 HOUR
    ) GROUP BY ALL"""

SIMILAR_TOKENS = f"""
    WITH audiences AS (
        SELECT *, count(*) OVER (PARTITION BY token_address) AS size
        FROM (SELECT DISTINCT token_address, to_address FROM token_transfers WHERE to_address <> {ZERO_ADDRESS_SQL})
        QUALIFY size >= 5)
    SELECT a.token_address AS token_a, b.token_address AS token_b, count(*) AS shared_receivers,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.to_address = b.to_address AND a.token_address < b.token_address
    GROUP BY token_a, token_b, a.size, b.size HAVING similarity >= 0.5"""

HEAVY_ADDRESSES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS address, count(*) AS estimated_rows
        FROM token_transfers WHERE {column} IS NOT NULL GROUP BY {column}
        HAVING 500 * count(*) >= (SELECT count({column}) FROM token_transfers)"""
    for column in ("token_address", "from_address", "to_address")
)

HOLDER_COUNTS = f"""
    WITH history AS (
        SELECT *, balance::BIGNUM > 0::BIGNUM AS holds, balance::BIGNUM > net_change::BIGNUM AS held
        FROM ({BALANCE_HISTORY}))
    SELECT *, (sum(gained - lost) OVER (PARTITION BY token_address ORDER BY block_date))::BIGINT AS holders FROM (
        SELECT token_address, block_date,
            count(*) FILTER (holds AND NOT held) AS gained, count(*) FILTER (held AND NOT holds) AS lost
        FROM history GROUP BY ALL)"""

WEEKLY_COHORTS = f"""
    WITH active AS (
        SELECT DISTINCT * FROM (
            SELECT unnest([from_address, to_address]) AS address, date_trunc('week', block_timestamp)::DATE AS week
            FROM token_transfers
        ) WHERE address <> {ZERO_ADDRESS_SQL} AND week IS NOT NULL
    ), newcomers AS (SELECT address, min(week) AS first_week FROM active GROUP BY address),
    sizes AS (SELECT first_week, count(*) AS size FROM newcomers GROUP BY first_week)
    SELECT first_week, ((week - first_week) // 7)::INT AS weeks_later, count(*) AS addresses,
        count(*) / min(size) AS retained_share
    FROM active JOIN newcomers USING (address) JOIN sizes USING (first_week) GROUP BY ALL"""

AIRDROPS = """
    WITH moments AS (
        SELECT token_address, from_address, block_timestamp, list(to_address) AS receivers,
            coalesce(block_timestamp > INTERVAL 1 HOUR + lag(block_timestamp) OVER (
                PARTITION BY token_address, from_address ORDER BY block_timestamp), true) AS opens
        FROM token_transfers
        WHERE token_address IS NOT NULL AND from_address IS NOT NULL AND to_address IS NOT NULL
            AND block_timestamp IS NOT NULL
        GROUP BY token_address, from_address, block_timestamp)
    SELECT token_address, from_address, min(block_timestamp) AS started_at, max(block_timestamp) AS ended_at,
        len(list_distinct(flatten(list(receivers)))) AS receivers
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY token_address, from_address ORDER BY block_timestamp) AS burst
        FROM moments) m
    GROUP BY token_address, from_address, burst HAVING len(list_distinct(flatten(list(m.receivers)))) >= 20"""
