WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, NULL, item_id::VARCHAR, text FROM benchmark
), split AS MATERIALIZED (
    SELECT row_no, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 13) AS size,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM split
    WHERE row_no IS NULL AND len(words) > 0
), numbered AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM split WHERE row_no IS NOT NULL
), following AS (
    SELECT row_no, word_no,
        list(word) OVER (PARTITION BY row_no ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM numbered
), hit_words AS (
    SELECT row_no, item_id, unnest(range(word_no, word_no + size)) AS word_no
    FROM (SELECT *, array_to_string(words[:size], ' ') AS phrase FROM following, (SELECT DISTINCT size FROM windows))
    JOIN windows USING (size, phrase)
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hit_words
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (row_no)
WHERE row_no IS NOT NULL
