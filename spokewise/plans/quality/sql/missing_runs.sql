-- Unbroken runs of missing and of present rider ages in the order of trip_id.
WITH states AS (
    SELECT trip_id, if(rider_age IS NULL OR isnan(rider_age), 'missing', 'complete') AS is_na FROM bike_trips
),
starts AS (
    SELECT *, is_na IS DISTINCT FROM lag(is_na) OVER (ORDER BY trip_id) AS is_start FROM states
),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (ORDER BY trip_id) AS run_no FROM starts
)
SELECT run_no, is_na, count(*) AS run_length, min(trip_id) AS first_trip_id
FROM numbered
GROUP BY run_no, is_na
