-- Departures and arrivals per station id and month, in one pass over all trips.
WITH trips AS (
    SELECT DISTINCT * FROM bike_trips
),
ends AS (
    SELECT origin_id AS station_id, started_at AS event_at, true AS is_departure FROM trips
    UNION ALL SELECT dest_id, ended_at, false FROM trips
)
SELECT station_id, CAST(date_trunc('month', event_at) AS DATE) AS month_start,
    count(*) FILTER (is_departure) AS origin, count(*) FILTER (NOT is_departure) AS destination,
    count(*) AS global_events
FROM ends
WHERE station_id IS NOT NULL AND event_at IS NOT NULL
GROUP BY station_id, month_start
