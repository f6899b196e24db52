-- How many columns of the accident file have each number of missing cells.
WITH gaps AS (
    SELECT COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan')
    FROM cyclist_accidents
),
tallies AS (
    SELECT count(nullif(COLUMNS(*), false)) FROM gaps
)
SELECT n AS n_missing_in_variable, count(*) AS n_variables, 100 * count(*) / 41 AS pct_variables,
    CAST(row_number() OVER (ORDER BY count(*) DESC, n) AS INTEGER) AS rank_no
FROM tallies UNPIVOT (n FOR variable IN (COLUMNS(*)))
GROUP BY n
