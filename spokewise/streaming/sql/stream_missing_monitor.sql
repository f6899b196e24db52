-- Missing cells per upload day and column of the trip table.
WITH gaps AS (
    SELECT CAST(uploaded_at AS DATE) AS upload_date,
        COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan')
    FROM bike_trips
)
SELECT upload_date, variable, count(*) AS n_cases, count(*) FILTER (is_gap) AS n_missing,
    100 * count(*) FILTER (is_gap) / count(*) AS pct_missing
FROM gaps UNPIVOT (is_gap FOR variable IN (COLUMNS(* EXCLUDE upload_date)))
GROUP BY upload_date, variable
