"""DuckDB SQL reference implementation of mint tracing, used to verify results in tests."""

from tokenwharf.analytics.sql import ZERO_ADDRESS_SQL

MINT_TRACES = f"""
    WITH RECURSIVE moves AS (
        SELECT DISTINCT token_address, from_address, to_address, block_number, log_index FROM token_transfers
        WHERE token_address IS NOT NULL AND to_address <> {ZERO_ADDRESS_SQL} AND block_number IS NOT NULL AND log_index IS NOT NULL
    ), chains AS (
        SELECT token_address, to_address AS address, 1 AS hops, [block_number, log_index] AS moment
        FROM moves WHERE from_address = {ZERO_ADDRESS_SQL}
        UNION ALL
        SELECT m.token_address, m.to_address, c.hops + 1, min([m.block_number, m.log_index])
        FROM chains c JOIN moves m ON m.token_address = c.token_address AND m.from_address = c.address
        WHERE [m.block_number, m.log_index] > c.moment GROUP BY ALL)
    SELECT token_address, address, min(hops) AS hops, min(moment[1]) AS first_block FROM chains GROUP BY ALL"""
