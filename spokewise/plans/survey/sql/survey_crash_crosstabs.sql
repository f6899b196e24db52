-- Crashes by kind and by blame against the other side, with every combination present.
WITH coded AS (
    SELECT crosstab, question,
        regexp_replace(CAST(bar AS VARCHAR), '\.0$', '') AS bar_code,
        regexp_replace(CAST(p17_2 AS VARCHAR), '\.0$', '') AS side_code
    FROM (
        SELECT 'kind' AS crosstab, 'p17_1' AS question, p17_1 AS bar, p17_2
        FROM cyclist_survey WHERE p17_1 NOT IN (8, 9)
        UNION ALL SELECT 'blame', 'p17_3', p17_3, p17_2 FROM cyclist_survey
    )
    WHERE NOT isnan(bar) AND NOT isnan(p17_2)
),
records AS (
    SELECT crosstab, coalesce(b.label_text, bar_code) AS bar, coalesce(s.label_text, side_code) AS other_side
    FROM coded
    LEFT JOIN code_labels b ON b.field_name = question AND b.code = bar_code
    LEFT JOIN code_labels s ON s.field_name = 'p17_2' AND s.code = side_code
),
totals AS (
    SELECT crosstab, bar, count(*) AS bar_total,
        row_number() OVER (PARTITION BY crosstab ORDER BY count(*) DESC, bar) AS bar_rank
    FROM records
    GROUP BY crosstab, bar
),
cells AS (
    SELECT crosstab, bar, other_side, count(*) AS n FROM records GROUP BY ALL
)
SELECT crosstab, bar, other_side, coalesce(n, 0) AS respondents, bar_total, bar_rank
FROM totals
JOIN (SELECT DISTINCT crosstab, other_side FROM records) USING (crosstab)
LEFT JOIN cells USING (crosstab, bar, other_side)
