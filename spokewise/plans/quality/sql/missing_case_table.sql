-- How many questionnaires have each number of missing answers.
WITH gaps AS (
    SELECT COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan')
    FROM cyclist_survey
),
counted AS (
    SELECT CAST(list_sum(CAST([*COLUMNS(*)] AS INTEGER[])) AS INTEGER) AS n_missing_in_case FROM gaps
)
SELECT n_missing_in_case, count(*) AS n_cases, 100 * count(*) / sum(count(*)) OVER () AS pct_case,
    CAST(row_number() OVER (ORDER BY count(*) DESC, n_missing_in_case) AS INTEGER) AS rank_no
FROM counted
GROUP BY n_missing_in_case
