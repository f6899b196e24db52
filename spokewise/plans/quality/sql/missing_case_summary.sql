-- The number and share of missing cells in each accident report.
WITH gaps AS (
    SELECT id AS report,
        COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan')
    FROM cyclist_accidents
),
counted AS (
    SELECT report AS id, CAST(list_sum(CAST([*COLUMNS(* EXCLUDE report)] AS INTEGER[])) AS INTEGER) AS n_missing
    FROM gaps
)
SELECT id, n_missing, 100 * n_missing / 41 AS pct_missing
FROM counted
