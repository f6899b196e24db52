-- Accidents within 300 m of each station, against the station's use.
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
points AS (
    SELECT coordena_1 AS lat, coordenada AS lon, total_occi
    FROM cyclist_accidents
    WHERE abs(coordena_1) <= 90 AND abs(coordenada) <= 180 AND coordenada <> 0
),
harm AS (
    SELECT station_id, count(*) AS n, count(*) FILTER (total_occi > 0) AS fatal
    FROM placed a
    JOIN points b ON b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003
    WHERE round(2 * 6370 * asin(least(1, sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        ))), 2) <= 0.3
    GROUP BY station_id
),
used AS (
    SELECT station_id, count(*) AS n FROM ends GROUP BY station_id
)
SELECT station_id, coalesce(harm.n, 0) AS accidents, coalesce(fatal, 0) AS fatal_accidents,
    coalesce(used.n, 0) AS global_events, 1000 * coalesce(harm.n, 0) / used.n AS accidents_per_1000_events
FROM placed
LEFT JOIN harm USING (station_id)
LEFT JOIN used USING (station_id)
