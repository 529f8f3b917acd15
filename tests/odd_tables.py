"""Small, randomly generated test tables with frequent key collisions and edge-case values."""

import random
from datetime import datetime

from tests.rows import ZERO_ADDRESS, csv_record, staged, stored

EDGE_CASE_TEXTS = [
    "",
    " padded ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "\\N",
    "NULL",
    "é代🪙",
    "nul\0,",
]
MAX_LENGTH_TEXT = "🪙" * 50
OVERSIZED_TEXT = "x" * 50 + " "

_TOKENS = [f"0x{number:02x}" for number in range(10, 22)]
_EDGE_CASE_TOKENS = [None, "", "0X0A", " 0x0b ", "0c", "0x0D", "0xunlisted", "0xİ"]
_ACCOUNTS = [f"0xa{number}" for number in range(14)]
_EDGE_CASE_ACCOUNTS = [None, "", ZERO_ADDRESS, ZERO_ADDRESS, "0xA1", "0xa1 ", "￿", "🪙"]
_AMOUNTS = [
    "1",
    "5",
    "100",
    "9" * 26,
    "1" + "0" * 26,
    "9" * 36,
    "1" + "0" * 36,
    "7" * 50,
]
_EDGE_CASE_AMOUNTS = [
    None,
    "",
    "0",
    "000731",
    "1e18",
    "-250",
    " 42",
    "42\n",
    "１２",
    "value",
]
_HUGE_AMOUNTS = ["9" * 78, "1" + "0" * 52, "9" * 52, "1" * 79]
_EDGE_CASE_TIMESTAMPS = [
    # Falls in the daylight saving time gap of the test session's time zone.
    datetime(2023, 3, 26, 2, 30),
    datetime(2023, 3, 31, 23, 59, 59, 999999),
    datetime(2023, 4, 1),
    datetime(2023, 5, 4, 12, 0, 0, 500000),
    datetime(2023, 5, 5),
    datetime(2023, 5, 5, 12, 0, 0, 500000),
    datetime(2023, 5, 5, 12, 0, 0, 500001),
    datetime(2023, 5, 5, 23, 59, 59, 999999),
    datetime(2023, 5, 6),
    datetime(2023, 5, 7, 0, 15),
]
_BLOCK_NUMBERS = [1, 2, 5, 16383, 16384, 16385, 40000, 40001, 900000, 2**31 - 1]

# Deliberately malformed synthetic CSV records, mapped to their expected error codes.
MALFORMED_RECORDS = {
    "": "field_count",
    ",,,,,,,,,,,": "field_count",
    ",,,,,,,,,,,,,": "field_count",
    '"unclosed,,,,,,,,,,,,': "quoting",
    '"closed" early,,,,,,,,,,,,': "quoting",
    'in"side,,,,,,,,,,,,': "quoting",
    "bare\rreturn,,,,,,,,,,,,": "quoting",
    ",,,,,,,,,,,,end\n": "quoting",
    f",,,,,,,{OVERSIZED_TEXT},,x,x,x,": "too_long",
    ',,,,,,,,,"",,,': "bad_integer",
    ",,,,,,,,, 1,,,": "bad_integer",
    ",,,,,,,,,1.0,x,,": "bad_integer",
    ",,,,,,,,,,,2147483648,": "bad_integer",
    ",,,,,,,,,,,１,": "bad_integer",
    ',,,,,,,,,"1\n",,,': "bad_integer",
    ",,,,,,,,,,2023-02-29 00:00:00,,": "bad_timestamp",
    ",,,,,,,,,,2023-05-05 24:00:00,,": "bad_timestamp",
    ",,,,,,,,,,2023-05-05 23:59:60,,": "bad_timestamp",
    ",,,,,,,,,,2023-05-05T00:00:00,,": "bad_timestamp",
    ",,,,,,,,,,2023-05-05 00:00:00.1234567,,": "bad_timestamp",
    ",,,,,,,,,,0000-01-01 00:00:00,,": "bad_timestamp",
    ",,,,,,,,,,2023-05-05,,": "bad_timestamp",
}
VALID_EDGE_CASE_RECORDS = [
    ",,,,,,,,,,,,",
    '"",,,,,,,,,"+007","2023-05-05 00:00:00.0",-2147483648,"a\nb"',
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables. Rows that overflow the target are dated outside 1 April to 6 May so loads succeed."""
    rng = random.Random(seed)

    def sample_value(
        typical_values: list, edge_cases: list, edge_case_rate: float = 0.12
    ):
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else typical_values
        )

    def make_transfer() -> dict:
        block_index = rng.randrange(len(_BLOCK_NUMBERS))
        timestamp = sample_value(
            [_EDGE_CASE_TIMESTAMPS[block_index]],
            [None, None, _EDGE_CASE_TIMESTAMPS[block_index // 2 * 2]],
            0.04,
        )
        in_load_window = timestamp is not None and datetime(
            2023, 4, 1
        ) <= timestamp < datetime(2023, 5, 7)
        return {
            "token_address": sample_value(_TOKENS + _TOKENS[:1] * 6, _EDGE_CASE_TOKENS),
            "from_address": sample_value(
                _ACCOUNTS + _ACCOUNTS[:2] * 6, _EDGE_CASE_ACCOUNTS, 0.3
            ),
            "to_address": sample_value(
                _ACCOUNTS + _ACCOUNTS[:2] * 6, _EDGE_CASE_ACCOUNTS, 0.2
            ),
            "value": sample_value(
                _AMOUNTS + ["5"] * 8,
                _EDGE_CASE_AMOUNTS + ([] if in_load_window else _HUGE_AMOUNTS * 5),
                0.25,
            ),
            "transaction_hash": sample_value(
                [f"0xt{block_index + rng.randrange(2)}-{rng.randrange(12)}"],
                [None, ""],
                0.05,
            ),
            "log_index": sample_value(
                [1, 2, 3, 4], [None, 0, -1] + ([] if in_load_window else [2**31]), 0.08
            ),
            "block_timestamp": timestamp,
            "block_number": sample_value(
                [_BLOCK_NUMBERS[block_index]],
                [None, 0, -1] + ([] if in_load_window else [2**31]),
                0.05,
            ),
            "block_hash": sample_value(
                [f"0xb{block_index}"], [None, f"0xb{block_index // 3 * 3}"], 0.05
            ),
        }

    def make_token() -> dict:
        address = sample_value(
            _TOKENS[:-1], [None, "", "0xi̇", "0x0A", "0xunused", "0xunused"], 0.2
        )
        return {
            "address": address,
            "symbol": sample_value(["S"], [None, "", "s", MAX_LENGTH_TEXT]),
            "name": (
                OVERSIZED_TEXT
                if address == "0xunused"
                else sample_value(["Name"], [None, *EDGE_CASE_TEXTS], 0.3)
            ),
            "decimals": sample_value(
                ["18"], [None, "", "0", "002", "255", "256", "18.0"], 0.2
            ),
            "total_supply": sample_value(["1000"], [None, "999"]),
            "block_timestamp": sample_value([datetime(2020, 1, 1)], [None]),
            "block_number": sample_value(_BLOCK_NUMBERS, [None, -5, 2**40]),
            "block_hash": sample_value(["0xlisting"], [None]),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    def maybe_corrupt(row: dict, overrides: list[dict]) -> dict:
        return row | sample_value([{}], overrides, 0.3)

    transfers = add_duplicates([make_transfer() for _ in range(700)])
    tokens = add_duplicates([make_token() for _ in range(40)])
    enriched_rows = [
        staged(**(token | transfer), eth_value=transfer["value"])
        for transfer in transfers
        for token in tokens
        if token["address"] == transfer["token_address"]
        and None not in [transfer[name] for name in list(transfer)[4:]]
    ]
    valid_rows = [
        row
        for row in enriched_rows
        if row["token_address"]
        and len(row["eth_value"] or "") <= 50
        and 2**31 not in row.values()
    ]
    batch = {
        csv_record(row): row
        for row in rng.sample(valid_rows, 200)
        if row["block_number"] in _BLOCK_NUMBERS[3:7:2]
    }
    corruptions = [{"value": "value"}] * 6 + [{name: None} for name in stored()]
    corruptions += [
        {"block_hash": "0xorphan"},
        {"token_address": "0xunused"},
        {"name": OVERSIZED_TEXT},
    ]
    corruptions += [{"transaction_hash": b"\xff"}]
    loaded_rows = [
        maybe_corrupt(stored(**row), corruptions)
        for row in rng.sample(valid_rows, 400)
        if row["block_number"] not in (2, 5, 900000, 2**31 - 1)
        and row["block_timestamp"] < datetime(2023, 5, 6)
    ]
    already_loaded_rows = rng.sample(
        [row for row in valid_rows if row["block_number"] == 1], 5
    )
    records_by_suffix = {
        "backfill": [csv_record(row) for row in add_duplicates(list(batch.values()))]
        + VALID_EDGE_CASE_RECORDS,
        "2023-05-01": [csv_record(row) for row in rng.sample(valid_rows, 6)]
        + VALID_EDGE_CASE_RECORDS,
        "2023-05-02": [csv_record(row) for row in rng.sample(valid_rows, 6)],
        "2023-05-03": [csv_record(row) for row in rng.sample(valid_rows, 6)]
        + list(MALFORMED_RECORDS),
        "2023-05-04": [csv_record(row) for row in already_loaded_rows * 2],
        "2023-05-05": [],
        "unlisted": [csv_record(row) for row in rng.sample(valid_rows, 6)],
    }
    records = [
        (f"token_transfers_{suffix}.csv", text)
        for suffix, texts in records_by_suffix.items()
        for text in texts
    ]
    tables = {
        "token_transfers": transfers,
        "tokens": tokens,
        "token_labels": [
            {"address": address, "is_spam": rng.random() < 0.4}
            for address in _TOKENS[1:]
        ],
        "staged_transfers": list(batch.values()),
        "loaded_transfers": add_duplicates(loaded_rows)
        + [stored(**row) for row in already_loaded_rows],
        "lake_files": [
            {
                "file_name": f"token_transfers_{suffix}.csv",
                "written_at": datetime(2023, 6, 1 + rng.randrange(3)),
            }
            for suffix in list(records_by_suffix)[:-1]
        ],
        "lake_records": [
            {"record_id": index, "file_name": name, "csv_text": text}
            for index, (name, text) in enumerate(records)
        ],
    }
    return tables | {
        "mirrored_transfers": _make_drifted_copy(tables["loaded_transfers"])
    }


def _make_drifted_copy(loaded_rows: list[dict]) -> list[dict]:
    """Return a copy with one day missing, one day added, and null names replaced by empty strings on a third day."""

    def get_date(row: dict) -> str:
        return str(row["block_timestamp"])[:10]

    coalesced_rows = [
        row | {"name": row["name"] or ""} if get_date(row) == "2023-05-05" else row
        for row in loaded_rows
    ]
    return [row for row in coalesced_rows if get_date(row) != "2023-05-04"] + [
        stored(block_timestamp=datetime(2023, 1, 1))
    ]
