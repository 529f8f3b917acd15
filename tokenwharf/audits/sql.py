"""DuckDB reference queries that give the expected results of the audits in tests."""

from tokenwharf.plans.sql import (
    HAS_REQUIRED_FIELDS,
    EXTRACT,
    HAS_POSITIVE_INDEXES,
    HAS_HEX_PREFIX,
    STAGED_BATCH,
    TARGET_AFTER_STAGED_LOAD,
    TARGET_COLUMNS,
    VALID_TRANSFERS,
    batch_sql,
    normalize_address_sql,
)

_LISTED = "coalesce(token_address IN (SELECT address FROM tokens), false)"

TRANSFERS_WITH_OUTCOME = f"""
    SELECT *, CASE WHEN NOT {HAS_REQUIRED_FIELDS} THEN 'missing_field' WHEN NOT {HAS_HEX_PREFIX} THEN 'bad_prefix'
        WHEN NOT {HAS_POSITIVE_INDEXES} THEN 'not_positive' WHEN NOT {_LISTED} THEN 'unknown_token' ELSE 'accepted' END AS outcome
    FROM token_transfers"""

REJECTED_TRANSFERS = f"""
    SELECT * EXCLUDE (outcome), outcome AS reason FROM ({TRANSFERS_WITH_OUTCOME}) WHERE outcome <> 'accepted'"""


def _daily_row_counts_sql(**stages: str) -> str:
    """Build SQL that returns daily row counts, with one column per named query."""
    counts = ", ".join(
        f"count(*) FILTER (stage = '{name}') AS {name}" for name in stages
    )
    rows = " UNION ALL ".join(
        f"SELECT block_timestamp, '{name}' AS stage FROM ({sql})"
        for name, sql in stages.items()
    )
    return f"SELECT block_timestamp::DATE AS block_date, {counts} FROM ({rows}) GROUP BY block_date"


EXTRACT_FUNNEL = _daily_row_counts_sql(
    source_rows="FROM token_transfers",
    complete_rows=f"FROM token_transfers WHERE {HAS_REQUIRED_FIELDS}",
    prefixed_rows=f"FROM token_transfers WHERE {HAS_REQUIRED_FIELDS} AND {HAS_HEX_PREFIX}",
    positive_rows=VALID_TRANSFERS,
    listed_rows=f"{VALID_TRANSFERS} AND {_LISTED}",
    paired_rows=f"SELECT v.* FROM ({VALID_TRANSFERS}) v JOIN tokens ON address = token_address",
    extract_rows=EXTRACT,
)

RECONCILIATION = f"WITH expected AS ({batch_sql(EXTRACT)}) " + _daily_row_counts_sql(
    expected_rows="FROM expected",
    target_rows="FROM loaded_transfers",
    matched_rows="FROM expected INTERSECT FROM loaded_transfers",
    missing_rows="FROM expected EXCEPT FROM loaded_transfers",
    unexpected_rows="FROM loaded_transfers EXCEPT FROM expected",
    repeated_rows="FROM loaded_transfers EXCEPT ALL SELECT DISTINCT * FROM loaded_transfers",
)

UNKNOWN_TOKENS = f"""
    SELECT token_address, count(*) AS transfers, min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen,
        (SELECT min(address) FROM tokens WHERE {normalize_address_sql("address")} = {normalize_address_sql("token_address")}) AS likely_address
    FROM (SELECT DISTINCT * FROM token_transfers) WHERE token_address IS NOT NULL AND NOT {_LISTED}
    GROUP BY token_address"""

METADATA_CONFLICTS = f"""
    SELECT *, transfers * (versions - 1) AS surplus_rows FROM (
        SELECT address, count(*) AS listings, count(DISTINCT [symbol, name, decimals, total_supply]) AS versions,
            concat_ws(',', if(count(DISTINCT [symbol]) > 1, 'symbol', NULL),
                if(count(DISTINCT [name]) > 1, 'name', NULL),
                if(count(DISTINCT [decimals]) > 1, 'decimals', NULL),
                if(count(DISTINCT [total_supply]) > 1, 'total_supply', NULL)) AS differing_columns,
            (SELECT count(*) FROM (SELECT DISTINCT * FROM ({VALID_TRANSFERS})) WHERE token_address = address)
                AS transfers
        FROM tokens WHERE address IS NOT NULL GROUP BY address
    ) WHERE versions > 1"""

DUPLICATE_LOG_KEYS = """
    SELECT transaction_hash, log_index, count(*) AS copies, count(DISTINCT t) AS variants,
        count(DISTINCT block_hash) AS block_hashes,
        CASE WHEN variants = 1 THEN 'repeat' WHEN block_hashes > 1 THEN 'fork' ELSE 'conflict' END AS kind
    FROM token_transfers t WHERE transaction_hash IS NOT NULL AND log_index IS NOT NULL
    GROUP BY transaction_hash, log_index HAVING count(*) > 1"""

INCONSISTENT_BLOCKS = """
    SELECT * FROM (
        SELECT block_number, count(DISTINCT block_hash) AS hashes, count(DISTINCT block_timestamp) AS timestamps,
            min(block_timestamp) AS first_timestamp, bool_or(heights > 1) AS shares_timestamp,
            min(block_timestamp) < max(min(block_timestamp)) OVER (ORDER BY block_number) AS runs_backwards
        FROM (
            SELECT *, count(DISTINCT block_number) OVER (PARTITION BY block_timestamp) AS heights FROM token_transfers
            WHERE block_number > 0 AND block_timestamp IS NOT NULL AND block_hash IS NOT NULL)
        GROUP BY block_number
    ) WHERE hashes > 1 OR timestamps > 1 OR shares_timestamp OR runs_backwards"""

COVERAGE_GAPS = f"""
    SELECT min(block_number) AS first_block, max(block_number) AS last_block, count(DISTINCT block_number) AS blocks,
        count(*) AS transfers, min(block_timestamp)::DATE AS start_date, max(block_timestamp)::DATE AS end_date
    FROM (
        SELECT *, dense_rank() OVER (ORDER BY block_number)
            - dense_rank() OVER (PARTITION BY covered ORDER BY block_number) AS stretch
        FROM (
            SELECT *, coalesce(block_number IN (SELECT block_number FROM loaded_transfers), false) AS covered
            FROM (SELECT DISTINCT * FROM ({VALID_TRANSFERS} AND {_LISTED}))))
    WHERE NOT covered GROUP BY stretch"""


def _column_profile_sql(table: str, column: str) -> str:
    if column in ("log_index", "block_number"):
        empty_rows = "NULL"
        max_chars = "NULL"
        is_oversize = f"{column} NOT BETWEEN -2147483648 AND 2147483647"
    elif column == "block_timestamp":
        empty_rows = "NULL"
        max_chars = "NULL"
        is_oversize = "false"
    else:
        empty_rows = f"count(*) FILTER ({column} = '')"
        max_chars = f"max(length({column}))::INT"
        is_oversize = "false" if column.endswith("_hash") else f"length({column}) > 50"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
            count(*) - count({column}) AS null_rows, count(DISTINCT {column}) AS distinct_values, {empty_rows} AS empty_rows,
            {max_chars} AS max_chars, count(*) FILTER ({is_oversize}) AS oversize_rows
        FROM {table}"""


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, column)
    for table, columns in [
        (
            "token_transfers",
            "token_address from_address to_address value transaction_hash log_index",
        ),
        ("tokens", "address symbol name decimals total_supply"),
    ]
    for column in [*columns.split(), "block_timestamp", "block_number", "block_hash"]
)

VOLUME_ALERTS = """
    WITH calendar AS (
        SELECT unnest(generate_series(min(block_timestamp)::DATE, max(block_timestamp)::DATE, INTERVAL 1 DAY))::DATE
            AS block_date
        FROM token_transfers
    ), days AS (
        SELECT block_date, count(block_timestamp) AS transfers
        FROM calendar LEFT JOIN (SELECT DISTINCT * FROM token_transfers) ON block_timestamp::DATE = block_date
        GROUP BY block_date
    ), compared AS (
        SELECT *, if(count(*) OVER week = 7, quantile_disc(transfers, 0.5) OVER week, NULL) AS baseline FROM days
        WINDOW week AS (ORDER BY block_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
    SELECT *, CASE WHEN baseline IS NULL THEN NULL WHEN transfers > 2 * baseline THEN 'high'
        WHEN 2 * transfers < baseline THEN 'low' ELSE 'normal' END AS alert
    FROM compared"""

DRY_RUN = f"""
    WITH batch AS ({STAGED_BATCH}), deleted AS (FROM loaded_transfers SEMI JOIN batch USING (block_timestamp))
""" + _daily_row_counts_sql(
    batch_rows="FROM batch",
    batch_timestamps="SELECT DISTINCT block_timestamp FROM batch",
    deleted_rows="FROM deleted",
    kept_rows="FROM loaded_transfers ANTI JOIN batch USING (block_timestamp)",
    lost_rows="FROM deleted ANTI JOIN batch USING (transaction_hash, log_index)",
)

CHANGE_FEED = f"""
    SELECT {TARGET_COLUMNS}, sum(sign)::BIGINT AS copies_change
    FROM (SELECT *, 1 AS sign FROM ({TARGET_AFTER_STAGED_LOAD}) UNION ALL SELECT *, -1 FROM loaded_transfers)
    GROUP BY ALL HAVING sum(sign) <> 0"""

DAY_CHECKSUMS = """
    SELECT block_date, count(*) AS stored_rows, sum(('0x' || left(sha256(text), 15))::BIGINT)::VARCHAR AS checksum
    FROM (
        SELECT block_timestamp::DATE AS block_date, array_to_string([
            coalesce(strlen(field) || ':' || field, '-')
            FOR field IN [token_address, symbol, name, decimals, total_supply, from_address, to_address, value,
                hex(transaction_hash), log_index::VARCHAR, block_timestamp::VARCHAR, block_number::VARCHAR, block_hash]
        ], '') AS text FROM loaded_transfers)
    GROUP BY block_date"""
