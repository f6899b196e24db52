-- Events per registered station and year, beside those of the year before.
WITH trips AS (
    SELECT DISTINCT * FROM bike_trips
),
ends AS (
    SELECT origin_id AS station_id, started_at AS event_at, true AS is_departure FROM trips
    UNION ALL SELECT dest_id, ended_at, false FROM trips
),
years AS (
    SELECT station_id, short_name, CAST(year(event_at) AS INTEGER) AS year,
        count(*) FILTER (is_departure) AS origin, count(*) FILTER (NOT is_departure) AS destination,
        count(*) AS global_events
    FROM ends
    JOIN stations USING (station_id)
    WHERE event_at IS NOT NULL
    GROUP BY ALL
)
SELECT later.*, coalesce(earlier.global_events, 0) AS previous_events
FROM years later
LEFT JOIN years earlier ON earlier.station_id = later.station_id AND earlier.year = later.year - 1
