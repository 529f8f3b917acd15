"""What the corpus queries return, where DuckDB SQL can state it. The tests compare the two."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, words, least(len(words), 13) AS n FROM (SELECT item_id, {_WORDS} AS words FROM benchmark)),
ngrams AS (
    SELECT item_id, n, array_to_string(words[first : first + n - 1], ' ') AS ngram
    FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS first FROM items WHERE n > 0)),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
following AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed),
windows AS (
    SELECT doc_id, place, array_to_string(words[1 : n], ' ') AS ngram
    FROM following JOIN (SELECT DISTINCT n FROM ngrams) AS lengths ON n <= len(words)),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + n)) AS place
    FROM windows JOIN ngrams USING (ngram)),
found AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, coalesce(20 * hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""
