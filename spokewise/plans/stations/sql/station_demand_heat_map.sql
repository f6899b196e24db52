-- Departures plus arrivals per map cell of 1/256 degree.
WITH placed AS (
    SELECT * FROM stations WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND lon <> 0
),
trips AS (
    SELECT DISTINCT * FROM bike_trips
),
ends AS (
    SELECT origin_id AS station_id, started_at AS event_at, true AS is_departure FROM trips
    UNION ALL SELECT dest_id, ended_at, false FROM trips
),
cells AS (
    SELECT CAST(floor(lon * 256) AS BIGINT) AS cell_x, CAST(floor(lat * 256) AS BIGINT) AS cell_y,
        count(*) AS n_stations, CAST(coalesce(sum(n), 0) AS BIGINT) AS global_events,
        avg(lat) AS mean_lat, avg(lon) AS mean_lon
    FROM placed
    LEFT JOIN (SELECT station_id, count(*) AS n FROM ends GROUP BY station_id) USING (station_id)
    GROUP BY cell_x, cell_y
)
SELECT *, global_events / nullif(max(global_events) OVER (), 0) AS intensity
FROM cells
