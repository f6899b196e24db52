-- Each report's last stated total against the sum of its borough lines.
WITH lines AS (
    SELECT report_id, report_year, line_no,
        regexp_extract(line, '^(("(?:[^"]|"")*"|[^",][^,]*|),("(?:[^"]|"")*"|[^",][^,]*|))$', ['whole', 'a', 'b']) AS f
    FROM borough_reports, unnest(regexp_split_to_array(body, '\r?\n')) WITH ORDINALITY AS split(line, line_no)
),
fields AS (
    SELECT report_id, report_year, line_no,
        nullif(if(f.a LIKE '"%', replace(f.a[2:-2], '""', '"'), f.a), '') AS borough,
        trim(replace(if(f.b LIKE '"%', f.b[2:-2], f.b), ',', ''), ' ') AS digits
    FROM lines
    WHERE line_no > 1 AND f.whole <> ''
),
typed AS (
    SELECT report_id, CAST(line_no AS INTEGER) AS line_no, report_year, borough,
        CASE WHEN regexp_full_match(digits, '[0-9]{1,18}') THEN CAST(digits AS BIGINT) END AS accidents,
        coalesce(borough = 'TOTAL', false) AS is_total
    FROM fields
),
sums AS (
    SELECT report_id,
        count(*) FILTER (NOT is_total) AS borough_lines,
        count(*) FILTER (NOT is_total AND accidents IS NULL) AS unreadable_lines,
        CAST(coalesce(sum(accidents) FILTER (NOT is_total), 0) AS BIGINT) AS borough_sum,
        last(accidents ORDER BY line_no) FILTER (is_total) AS stated_total
    FROM borough_reports
    LEFT JOIN typed USING (report_id)
    GROUP BY report_id
)
SELECT *,
    CASE
        WHEN stated_total IS NULL THEN 'no_total'
        WHEN unreadable_lines > 0 THEN 'unreadable'
        WHEN borough_sum = stated_total THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM sums
