"""DuckDB SQL reference queries that define the expected output of this package's jobs and steps in tests.

The queries run on views named after the input tables. They share no code with the jobs, and favour
readability over performance.
"""

from string import ascii_lowercase, ascii_uppercase

TRANSFER_COLUMNS = """token_address, from_address, to_address, value, transaction_hash, log_index,
    block_timestamp, block_number, block_hash"""
TARGET_COLUMNS = """token_address, symbol, name, decimals, total_supply, from_address, to_address, value,
    transaction_hash, log_index, block_timestamp, block_number, block_hash"""

HAS_REQUIRED_FIELDS = """(token_address IS NOT NULL AND transaction_hash IS NOT NULL AND log_index IS NOT NULL
    AND block_timestamp IS NOT NULL AND block_number IS NOT NULL AND block_hash IS NOT NULL)"""
HAS_HEX_PREFIX = "(token_address LIKE '0x%')"
HAS_POSITIVE_INDEXES = "(block_number > 0 AND log_index > 0)"
METADATA_ORDER_DESC = """symbol DESC NULLS LAST, name DESC NULLS LAST, decimals DESC NULLS LAST,
    total_supply DESC NULLS LAST"""

_ON_DAY = "block_timestamp::DATE = DATE '2023-05-05'"
_IN_RANGE = "block_timestamp::DATE BETWEEN DATE '2023-04-01' AND DATE '2023-05-05'"

# For a row with target column names, the staging name of the first column that exceeds the target's limits.
FIRST_INVALID_COLUMN = """CASE
    WHEN length(token_address) > 50 THEN 'token_address' WHEN length(symbol) > 50 THEN 'symbol'
    WHEN length(name) > 50 THEN 'name' WHEN length(decimals) > 50 THEN 'decimals'
    WHEN length(total_supply) > 50 THEN 'total_supply' WHEN length(from_address) > 50 THEN 'from_address'
    WHEN length(to_address) > 50 THEN 'to_address' WHEN length(value) > 50 THEN 'eth_value'
    WHEN log_index NOT BETWEEN -2147483648 AND 2147483647 THEN 'log_index'
    WHEN block_number NOT BETWEEN -2147483648 AND 2147483647 THEN 'block_number' END"""


def batch_sql(staged_query: str, condition: str = "true") -> str:
    """Build a query for staged rows with the target's column names and the transaction hash encoded as bytes."""
    return f"""SELECT {TARGET_COLUMNS} FROM (
        SELECT * REPLACE (encode(transaction_hash) AS transaction_hash), eth_value AS value FROM ({staged_query})
    ) WHERE {condition}"""


def _target_after_load_sql(
    batch_query: str,
    delete_condition: str,
    insert_condition: str = "true",
    before: str = "FROM loaded_transfers",
) -> str:
    """Build a query for the target after deleting target rows `t` and inserting batch rows `b`.

    A batch with any invalid row is rejected and leaves the target unchanged.
    """
    return f"""
        WITH batch AS ({batch_query}), target AS ({before}), misfits AS (FROM batch WHERE {FIRST_INVALID_COLUMN} IS NOT NULL)
        SELECT * FROM target t WHERE EXISTS (FROM misfits) OR NOT ({delete_condition})
        UNION ALL SELECT * FROM batch b WHERE NOT EXISTS (FROM misfits) AND {insert_condition}"""


_SAME_TIMESTAMP = "EXISTS (FROM batch b WHERE b.block_timestamp = t.block_timestamp)"
_SAME_DATE = (
    "EXISTS (FROM batch b WHERE b.block_timestamp::DATE = t.block_timestamp::DATE)"
)
_SAME_LOG_KEY = "b.transaction_hash = t.transaction_hash AND b.log_index = t.log_index"
_NO_ROWS = "FROM loaded_transfers WHERE false"

ALL_TRANSFERS = "SELECT * FROM token_transfers"
ALL_TOKENS = "SELECT * FROM tokens"
TRANSFERS_OF_DAY = f"{ALL_TRANSFERS} WHERE {_ON_DAY}"
TRANSFERS_OF_RANGE = f"{ALL_TRANSFERS} WHERE {_IN_RANGE}"
COMPLETE_TRANSFERS = f"{ALL_TRANSFERS} WHERE {HAS_REQUIRED_FIELDS}"
PREFIXED_TRANSFERS = f"{ALL_TRANSFERS} WHERE {HAS_HEX_PREFIX}"
POSITIVE_TRANSFERS = f"{ALL_TRANSFERS} WHERE {HAS_POSITIVE_INDEXES}"
VALID_TRANSFERS = f"{ALL_TRANSFERS} WHERE {HAS_REQUIRED_FIELDS} AND {HAS_HEX_PREFIX} AND {HAS_POSITIVE_INDEXES}"

_STAGING_COLUMNS = """v.token_address, k.symbol, k.name, k.decimals, k.total_supply, v.from_address, v.to_address,
    v.value AS eth_value, v.transaction_hash, v.log_index, v.block_timestamp, v.block_number, v.block_hash"""
ENRICHED_TRANSFERS = f"""
    SELECT {_STAGING_COLUMNS} FROM ({VALID_TRANSFERS}) v
    JOIN (SELECT DISTINCT address, symbol, name, decimals, total_supply FROM tokens) k ON k.address = v.token_address"""


def _build_extract_sql(transfers_query: str) -> str:
    return f"""
        SELECT DISTINCT {_STAGING_COLUMNS}
        FROM (FROM ({transfers_query}) WHERE {HAS_REQUIRED_FIELDS} AND {HAS_HEX_PREFIX} AND {HAS_POSITIVE_INDEXES}) v
        JOIN tokens k ON k.address = v.token_address"""


EXTRACT = _build_extract_sql(ALL_TRANSFERS)

_ORDER_AND_LIMIT_CLAUSE = """ORDER BY block_timestamp, transaction_hash, log_index, token_address, symbol NULLS FIRST,
    name NULLS FIRST, decimals NULLS FIRST, total_supply NULLS FIRST, from_address NULLS FIRST,
    to_address NULLS FIRST, eth_value NULLS FIRST, block_number, block_hash LIMIT 10"""
LIMITED_EXTRACT = f"SELECT * FROM ({EXTRACT}) {_ORDER_AND_LIMIT_CLAUSE}"

STAGED_BATCH = batch_sql("FROM staged_transfers")
CONFORMING_EXTRACT = batch_sql(EXTRACT, f"{FIRST_INVALID_COLUMN} IS NULL")

CHECKED_STAGED_BATCH = f"""
    SELECT * REPLACE (TRY_CAST(log_index AS INT) AS log_index, TRY_CAST(block_number AS INT) AS block_number) FROM (
        SELECT *, CASE WHEN {FIRST_INVALID_COLUMN} IN ('log_index', 'block_number') THEN 'bad_integer'
            WHEN {FIRST_INVALID_COLUMN} IS NOT NULL THEN 'too_long' END AS fault
        FROM ({STAGED_BATCH}))"""

STAGED_TIMESTAMPS = "SELECT DISTINCT block_timestamp FROM staged_transfers"
DELETED_ROWS = (
    "SELECT * FROM loaded_transfers SEMI JOIN staged_transfers USING (block_timestamp)"
)
RETAINED_ROWS = (
    "SELECT * FROM loaded_transfers ANTI JOIN staged_transfers USING (block_timestamp)"
)

TARGET_DESCRIPTION = " UNION ALL ".join(
    f"""SELECT {ordinal} AS ordinal, '{name}' AS column_name, '{data_type}' AS kind,
        {50 if ordinal <= 8 else "NULL"} AS max_chars, count({name}) AS filled_rows FROM loaded_transfers"""
    for ordinal, (name, data_type) in enumerate(
        zip(
            TARGET_COLUMNS.replace(",", " ").split(),
            ["text"] * 8 + ["bytes", "int32", "timestamp", "int32", "text"],
        ),
        start=1,
    )
)

TARGET_AFTER_DAILY_RUN = _target_after_load_sql(
    batch_sql(EXTRACT, _ON_DAY), _SAME_TIMESTAMP
)
TARGET_AFTER_BACKFILL = _target_after_load_sql(
    batch_sql(EXTRACT, _IN_RANGE), _SAME_TIMESTAMP
)
TARGET_AFTER_TRIAL_RUN = _target_after_load_sql(
    batch_sql(f"FROM ({EXTRACT}) WHERE {_IN_RANGE} {_ORDER_AND_LIMIT_CLAUSE}"),
    _SAME_TIMESTAMP,
    before=_NO_ROWS,
)
TARGET_AFTER_BOOTSTRAP = f"""
    WITH history AS ({batch_sql(EXTRACT, _IN_RANGE)}),
        next_day AS ({batch_sql(EXTRACT, "block_timestamp::DATE = DATE '2023-05-06'")})
    SELECT * FROM (
        FROM history UNION ALL FROM next_day WHERE NOT EXISTS (FROM next_day WHERE {FIRST_INVALID_COLUMN} IS NOT NULL)
    ) WHERE NOT EXISTS (FROM history WHERE {FIRST_INVALID_COLUMN} IS NOT NULL)"""

TARGET_AFTER_STAGED_LOAD = _target_after_load_sql(STAGED_BATCH, _SAME_TIMESTAMP)
TARGET_AFTER_DATE_REPLACE = _target_after_load_sql(STAGED_BATCH, _SAME_DATE)
TARGET_AFTER_UPSERT = _target_after_load_sql(
    STAGED_BATCH, f"EXISTS (FROM batch b WHERE {_SAME_LOG_KEY})"
)
TARGET_AFTER_APPEND = _target_after_load_sql(
    STAGED_BATCH, "false", f"NOT EXISTS (FROM target t WHERE {_SAME_LOG_KEY})"
)
DATABASE_AFTER_STAGED_LOAD = _target_after_load_sql(
    STAGED_BATCH,
    _SAME_TIMESTAMP,
    before=f"FROM loaded_transfers WHERE {FIRST_INVALID_COLUMN} IS NULL",
)
TARGET_AFTER_INCREMENT = _target_after_load_sql(
    f"""FROM ({CONFORMING_EXTRACT})
        WHERE coalesce(block_timestamp >= (SELECT max(block_timestamp) FROM loaded_transfers), true)""",
    _SAME_TIMESTAMP,
)

TARGET_WITHOUT_GAPS = f"""
    FROM loaded_transfers UNION ALL FROM ({CONFORMING_EXTRACT}) ANTI JOIN loaded_transfers USING (block_number)"""

TARGET_AND_QUARANTINE = f"""
    SELECT * EXCLUDE (value), if({FIRST_INVALID_COLUMN} IS NULL, 'target', 'quarantine') AS destination, {FIRST_INVALID_COLUMN} AS misfit_column
    FROM (SELECT *, eth_value AS value FROM ({EXTRACT}))"""

CATCHUP_OUTCOMES = f"""
    WITH batch AS ({batch_sql(EXTRACT)}), days AS (
        SELECT block_date, count(block_timestamp) AS batch_rows,
            CASE WHEN batch_rows = 0 THEN 'empty' WHEN count({FIRST_INVALID_COLUMN}) > 0 THEN 'refused' ELSE 'loaded' END AS outcome
        FROM (SELECT DISTINCT block_timestamp::DATE AS block_date FROM token_transfers WHERE block_date IS NOT NULL)
        LEFT JOIN batch ON block_timestamp::DATE = block_date GROUP BY block_date)
    SELECT block_date, batch_rows, outcome,
        count(*) FILTER (outcome = 'loaded' AND block_timestamp IN (SELECT block_timestamp FROM batch)) AS deleted_rows,
        count(block_timestamp) - deleted_rows + if(outcome = 'loaded', batch_rows, 0) AS target_rows
    FROM days LEFT JOIN loaded_transfers ON block_timestamp::DATE = block_date
    GROUP BY block_date, batch_rows, outcome"""

STALE_TIMESTAMPS = f"""
    WITH fresh AS ({CONFORMING_EXTRACT}), differences AS (
        (FROM fresh EXCEPT ALL FROM loaded_transfers) UNION ALL (FROM loaded_transfers EXCEPT ALL FROM fresh))
    SELECT block_timestamp,
        (SELECT count(*) FROM loaded_transfers t WHERE t.block_timestamp = f.block_timestamp) AS rows_before,
        count(*) AS rows_after
    FROM fresh f WHERE block_timestamp IN (SELECT block_timestamp FROM differences) GROUP BY block_timestamp"""


def _escape_csv_field(name: str) -> str:
    return rf"""CASE WHEN {name} IS NULL THEN ''
        WHEN {name} = '' OR regexp_matches({name}, '[,"\r\n]') THEN '"' || replace({name}, '"', '""') || '"'
        ELSE {name} END"""


_LEADING_STRING_COLUMNS = "token_address symbol name decimals total_supply from_address to_address eth_value transaction_hash"
EXPORTED_RECORDS = f"""
    SELECT 'token_transfers_backfill.csv' AS file_name, concat_ws(',',
        {", ".join(map(_escape_csv_field, _LEADING_STRING_COLUMNS.split()))}, log_index,
        replace(strftime(block_timestamp, '%Y-%m-%d %H:%M:%S.%f UTC'), '.000000', ''),
        block_number, {_escape_csv_field("block_hash")}) AS csv_text
    FROM staged_transfers"""

_CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?( UTC)?"
)
_SPLIT_RECORDS = f"""
    SELECT *, regexp_full_match(csv_text || ',', '({_CSV_FIELD_PATTERN},)*') AS well_quoted, [
        if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), nullif(raw, ''))
        FOR raw IN regexp_extract_all(csv_text || ',', '{_CSV_FIELD_PATTERN},', 1)
    ] AS f FROM lake_records"""


def _parse_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[-+]?[0-9]+') THEN TRY_CAST({expr} AS INT) END"


def _parse_timestamp(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}') AND {expr} >= '0001'
        THEN TRY_CAST(rtrim({expr}, ' UTC') AS TIMESTAMP) END"""


_PARSED_RECORDS = f"""
    SELECT record_id, file_name, f[1] AS token_address, f[2] AS symbol, f[3] AS name, f[4] AS decimals,
        f[5] AS total_supply, f[6] AS from_address, f[7] AS to_address, f[8] AS value, encode(f[9]) AS transaction_hash,
        {_parse_integer("f[10]")} AS log_index, {_parse_timestamp("f[11]")} AS block_timestamp,
        {_parse_integer("f[12]")} AS block_number, f[13] AS block_hash,
        CASE WHEN NOT well_quoted THEN 'quoting'
            WHEN len(f) <> 13 THEN 'field_count'
            WHEN list_max([length(text) FOR text IN f[1:8]]) > 50 THEN 'too_long'
            WHEN (f[10] IS NOT NULL AND log_index IS NULL) OR (f[12] IS NOT NULL AND block_number IS NULL)
                THEN 'bad_integer'
            WHEN f[11] IS NOT NULL AND block_timestamp IS NULL THEN 'bad_timestamp' END AS reason
    FROM ({_SPLIT_RECORDS})"""

LEGACY_BATCH = _build_extract_sql(f"""
    FROM (
        SELECT f[1] AS from_address, f[2] AS to_address, f[3] AS value, f[4] AS transaction_hash,
            {_parse_integer("f[5]")}::BIGINT AS log_index, {_parse_timestamp("f[6]")} AS block_timestamp,
            {_parse_integer("f[7]")}::BIGINT AS block_number, f[8] AS block_hash
        FROM ({_SPLIT_RECORDS}) WHERE well_quoted AND len(f) = 8
    ) JOIN (
        SELECT transaction_hash, log_index, block_hash, min(token_address) AS token_address
        FROM token_transfers GROUP BY ALL HAVING count(DISTINCT token_address) = 1
    ) USING (transaction_hash, log_index, block_hash)""")


def normalize_address_sql(address: str) -> str:
    """Build an expression that trims spaces from an address, lowercases ASCII letters and strips the `0x` prefix."""
    return f"regexp_replace(translate(trim({address}, ' '), '{ascii_uppercase}', '{ascii_lowercase}'), '^0x', '')"


NORMALIZED_BATCH = _build_extract_sql(
    f"""
    WITH listed AS (SELECT DISTINCT address FROM tokens WHERE address LIKE '0x%')
    SELECT t.* REPLACE (m.address AS token_address)
    FROM (FROM token_transfers ANTI JOIN listed ON address = token_address) t
    JOIN (FROM listed QUALIFY count(*) OVER (PARTITION BY {normalize_address_sql("address")}) = 1) m
        ON {normalize_address_sql("m.address")} = {normalize_address_sql("t.token_address")}"""
)

BAD_RECORDS = f"SELECT record_id, file_name, reason FROM ({_PARSED_RECORDS}) WHERE reason IS NOT NULL"
GOOD_RECORDS = f"""
    SELECT file_name, {TARGET_COLUMNS} FROM ({_PARSED_RECORDS}) JOIN lake_files USING (file_name)
    WHERE reason IS NULL"""

TARGET_FROM_LAKE = f"""
    WITH parsed AS ({_PARSED_RECORDS})
    SELECT {TARGET_COLUMNS} FROM parsed JOIN lake_files USING (file_name)
    WHERE file_name NOT IN (SELECT file_name FROM parsed WHERE reason IS NOT NULL)
    QUALIFY block_timestamp IS NULL
        OR rank() OVER (PARTITION BY block_timestamp ORDER BY written_at DESC, file_name DESC) = 1"""
TARGET_AFTER_ALL_LAKE_FILES = _target_after_load_sql(TARGET_FROM_LAKE, _SAME_TIMESTAMP)
_BACKFILL_FILE = f"""
    SELECT {TARGET_COLUMNS} FROM ({_PARSED_RECORDS}) WHERE file_name = 'token_transfers_backfill.csv'
    QUALIFY count(reason) OVER () = 0"""
TARGET_AFTER_LAKE_FILE = _target_after_load_sql(_BACKFILL_FILE, _SAME_TIMESTAMP)
STORES_AFTER_LAKE_FILE = f"""
    SELECT unnest(['target', 'database']) AS store, *
    FROM ({_target_after_load_sql(_BACKFILL_FILE, _SAME_TIMESTAMP, before=f"FROM loaded_transfers WHERE {FIRST_INVALID_COLUMN} IS NULL")})"""

SYNC_ACTIONS = f"""
    WITH wanted AS (FROM loaded_transfers WHERE {FIRST_INVALID_COLUMN} IS NULL),
        held AS (FROM mirrored_transfers WHERE {FIRST_INVALID_COLUMN} IS NULL), sides AS (
        SELECT block_timestamp, if({FIRST_INVALID_COLUMN} IS NULL, 'after', 'left out') AS side FROM loaded_transfers
        UNION ALL SELECT block_timestamp, 'before' FROM held
        UNION ALL SELECT block_timestamp, 'differs' FROM (FROM wanted EXCEPT ALL FROM held)
        UNION ALL SELECT block_timestamp, 'differs' FROM (FROM held EXCEPT ALL FROM wanted))
    SELECT block_timestamp::DATE AS block_date,
        CASE WHEN NOT bool_or(side = 'differs') THEN 'kept' WHEN NOT bool_or(side = 'before') THEN 'added'
            WHEN NOT bool_or(side = 'after') THEN 'removed' ELSE 'replaced' END AS action,
        count(*) FILTER (side = 'before') AS rows_before, count(*) FILTER (side = 'after') AS rows_after,
        count(*) FILTER (side = 'left out') AS rows_left_out
    FROM sides GROUP BY block_date"""

TARGET_AFTER_TYPE_WIDENING = f"""
    WITH batch AS (FROM ({batch_sql(EXTRACT)}) QUALIFY count({FIRST_INVALID_COLUMN}) OVER (PARTITION BY block_timestamp::DATE) > 0)
    FROM batch UNION ALL FROM loaded_transfers ANTI JOIN batch USING (block_timestamp)"""

FILE_LINEAGE = f"""
    WITH parsed AS ({_PARSED_RECORDS}), effective AS (
        SELECT record_id FROM parsed JOIN lake_files USING (file_name)
        WHERE file_name NOT IN (SELECT file_name FROM parsed WHERE reason IS NOT NULL)
        QUALIFY block_timestamp IS NULL
            OR rank() OVER (PARTITION BY block_timestamp ORDER BY written_at DESC, file_name DESC) = 1)
    SELECT file_name, written_at, count(record_id) AS records, count(reason) AS bad_records,
        count(*) FILTER (record_id IN (FROM effective)) AS effective_records
    FROM lake_files LEFT JOIN parsed USING (file_name) GROUP BY file_name, written_at"""

RETENTION_DECISIONS = f"""
    WITH parsed AS ({_PARSED_RECORDS}), judged AS (
        SELECT record_id, file_name, reason, reason IS NULL AND NOT EXISTS (
            FROM loaded_transfers t WHERE {" AND ".join(
                f"t.{name} IS NOT DISTINCT FROM p.{name}" for name in TARGET_COLUMNS.replace(",", " ").split()
            )}) AS missing
        FROM parsed p)
    SELECT file_name, count(record_id) AS records, count(reason) AS bad_records,
        count(*) FILTER (missing) AS missing_records, bad_records + missing_records = 0 AS purged
    FROM lake_files LEFT JOIN judged USING (file_name) GROUP BY file_name"""

COMPACTED_TARGET = "SELECT DISTINCT * FROM loaded_transfers"

TARGET_AFTER_REPAIR = """
    SELECT t.* REPLACE (if(t.value = 'value' AND length(s.value) <= 50, s.value, t.value) AS value)
    FROM loaded_transfers t LEFT JOIN (
        SELECT encode(transaction_hash) AS hash, log_index, block_hash, min(value) AS value
        FROM token_transfers GROUP BY ALL HAVING count(DISTINCT value) = 1
    ) s ON s.hash = t.transaction_hash AND s.log_index = t.log_index AND s.block_hash = t.block_hash"""

ORPHANED_BLOCKS = """
    SELECT block_number, block_hash, count(*) AS removed_rows, count(DISTINCT transaction_hash) AS transactions,
        count(DISTINCT transaction_hash)
            FILTER (transaction_hash IN (SELECT encode(transaction_hash) FROM token_transfers)) AS remined_transactions
    FROM loaded_transfers t
    WHERE EXISTS (FROM token_transfers s WHERE s.block_number = t.block_number AND s.block_hash <> t.block_hash)
        AND NOT EXISTS (FROM token_transfers s WHERE s.block_number = t.block_number AND s.block_hash = t.block_hash)
    GROUP BY block_number, block_hash"""

LATEST_LISTINGS = f"""
    SELECT address, symbol, name, decimals, total_supply, block_number FROM tokens WHERE address IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY address ORDER BY block_number DESC NULLS LAST, {METADATA_ORDER_DESC}) = 1"""

TARGET_AFTER_REFRESH = f"""
    WITH latest AS (
        SELECT address AS token_address, symbol, name, decimals, total_supply FROM ({LATEST_LISTINGS})
        WHERE greatest(0, length(symbol), length(name), length(decimals), length(total_supply)) <= 50)
    SELECT * FROM loaded_transfers ANTI JOIN latest USING (token_address)
    UNION SELECT {TARGET_COLUMNS}
    FROM (SELECT * EXCLUDE (symbol, name, decimals, total_supply) FROM loaded_transfers)
    JOIN latest USING (token_address)"""

_LISTING_PER_BLOCK = f"""
    FROM tokens WHERE address IS NOT NULL AND block_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY address, block_number ORDER BY {METADATA_ORDER_DESC}) = 1"""

METADATA_HISTORY = f"""
    SELECT address, (row_number() OVER upwards)::INT AS version_no, symbol, name, decimals, total_supply,
        block_number AS valid_from_block, lead(block_number) OVER upwards AS valid_to_block
    FROM (
        FROM ({_LISTING_PER_BLOCK})
        QUALIFY [symbol, name, decimals, total_supply] IS DISTINCT FROM
            lag([symbol, name, decimals, total_supply]) OVER (PARTITION BY address ORDER BY block_number))
    WINDOW upwards AS (PARTITION BY address ORDER BY block_number)"""

TRANSFERS_AS_OF_BLOCK = f"""
    SELECT {_STAGING_COLUMNS}, k.block_number AS listed_at_block
    FROM (SELECT DISTINCT * FROM ({VALID_TRANSFERS})) v
    ASOF LEFT JOIN ({_LISTING_PER_BLOCK}) k ON v.token_address = k.address AND v.block_number >= k.block_number"""
