-- How many stations have each number of neighbours within 300 m.
WITH placed AS (
    SELECT * FROM stations WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND lon <> 0
),
pairs AS (
    SELECT a.station_id, b.station_id AS neighbour_id,
        round(2 * 6370 * asin(least(1, sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        ))), 2) AS distance_km
    FROM placed a
    JOIN placed b ON b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003
    WHERE a.station_id <> b.station_id AND coalesce(a.short_name <> b.short_name, true) AND distance_km <= 0.3
),
counts AS (
    SELECT station_id, short_name, count(neighbour_id) AS neighbours
    FROM placed
    LEFT JOIN pairs USING (station_id)
    GROUP BY station_id, short_name
)
SELECT neighbours, count(station_id) AS n_stations, 100 * count(station_id) / (SELECT count(*) FROM placed) AS pct
FROM (SELECT unnest(generate_series(0, max(neighbours))) AS neighbours FROM counts)
LEFT JOIN counts USING (neighbours)
GROUP BY neighbours
