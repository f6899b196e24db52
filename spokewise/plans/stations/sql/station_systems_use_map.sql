-- Stations, trip ends and shares of all trip ends per map cell, for the old and the new system.
WITH sites AS (
    SELECT true AS is_old, old_id AS id, latitud AS lat, longitud AS lon FROM stations_old
    UNION ALL
    SELECT false, station_id, lat, lon FROM stations
),
trips AS (
    SELECT true AS is_old, trip_id, origin_id, dest_id FROM bike_trips_old
    UNION
    SELECT false, trip_id, origin_id, dest_id FROM bike_trips
),
cells AS (
    SELECT CAST(floor(lon * 256) AS BIGINT) AS cell_x, CAST(floor(lat * 256) AS BIGINT) AS cell_y,
        count(DISTINCT id) FILTER (is_old) AS old_stations, count(DISTINCT id) FILTER (NOT is_old) AS new_stations,
        count(trip_id) FILTER (is_old) AS old_events, count(trip_id) FILTER (NOT is_old) AS new_events
    FROM sites
    LEFT JOIN (SELECT is_old, trip_id, unnest([origin_id, dest_id]) AS id FROM trips) USING (is_old, id)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND lon <> 0
    GROUP BY ALL
)
SELECT *, 100 * old_events / nullif(sum(old_events) OVER (), 0) AS old_pct,
    100 * new_events / nullif(sum(new_events) OVER (), 0) AS new_pct
FROM cells
