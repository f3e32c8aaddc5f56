"""Reference implementations of corpus jobs in DuckDB SQL."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
lengths AS (SELECT DISTINCT least(len(words), 13) AS length FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, length, unnest(range(len(words) - length + 1)) AS start,
           unnest([array_to_string(words[n + 1 : n + length], ' ') FOR n IN range(len(words) - length + 1)]) AS phrase
    FROM texts JOIN lengths ON NOT is_item OR length = least(len(words), 13)),
covered AS (
    SELECT own.id, item.id::TEXT AS item_id, unnest(range(own.start, own.start + own.length)) AS word_no
    FROM windows own JOIN windows item USING (phrase) WHERE item.is_item AND NOT own.is_item),
hits AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM covered GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""
