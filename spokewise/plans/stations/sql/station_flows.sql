-- Departures and arrivals of each registered station, busiest first.
WITH trips AS (
    SELECT DISTINCT * FROM bike_trips
),
ends AS (
    SELECT origin_id AS station_id, started_at AS event_at, true AS is_departure FROM trips
    UNION ALL SELECT dest_id, ended_at, false FROM trips
)
SELECT station_id, short_name,
    count(*) FILTER (is_departure) AS origin, count(*) FILTER (NOT is_departure) AS destination,
    count(*) AS global_events, lat, lon, capacity,
    row_number() OVER (ORDER BY count(*) DESC, station_id) AS rank_no
FROM ends
JOIN stations USING (station_id)
GROUP BY station_id, short_name, lat, lon, capacity
