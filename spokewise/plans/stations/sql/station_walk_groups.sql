-- Stations linked by chains of steps of at most 300 m: every id is passed on to the higher ids it reaches.
WITH RECURSIVE placed AS (
    SELECT * FROM stations WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND lon <> 0
),
links AS (
    SELECT a.station_id AS here, b.station_id AS there
    FROM placed a
    JOIN placed b ON b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003
    WHERE round(2 * 6370 * asin(least(1, sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        ))), 2) <= 0.3
),
reached AS (
    SELECT station_id AS start_id, station_id FROM placed
    UNION
    SELECT start_id, there FROM reached JOIN links ON here = station_id WHERE there > start_id
),
members AS (
    SELECT station_id, min(start_id) AS group_id FROM reached GROUP BY station_id
)
SELECT station_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    CAST(coalesce(sum(capacity) OVER (PARTITION BY group_id), 0) AS BIGINT) AS group_capacity
FROM members
JOIN placed USING (station_id)
