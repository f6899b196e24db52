-- Missing rider ages in blocks of 500 rows in the order of trip_id.
WITH blocks AS (
    SELECT (row_number() OVER (ORDER BY trip_id) - 1) // 500 AS span_counter,
        rider_age IS NULL OR isnan(rider_age) AS is_gap
    FROM bike_trips
)
SELECT span_counter, count(*) FILTER (is_gap) AS n_missing, count(*) FILTER (NOT is_gap) AS n_complete,
    100 * count(*) FILTER (is_gap) / count(*) AS pct_missing,
    100 - 100 * count(*) FILTER (is_gap) / count(*) AS pct_complete
FROM blocks
GROUP BY span_counter
