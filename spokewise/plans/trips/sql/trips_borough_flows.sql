-- Trips between boroughs, with each station placed by counting the polygon edges east of it.
WITH shapes AS (
    SELECT nomgeo, CASE geometry ->> '$.type'
        WHEN 'Polygon' THEN [TRY_CAST(geometry -> '$.coordinates' AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN TRY_CAST(geometry -> '$.coordinates' AS DOUBLE[][][][])
    END AS polygons
    FROM (SELECT nomgeo, TRY_CAST(geometry_json AS JSON) AS geometry FROM boroughs)
),
edges AS (
    SELECT nomgeo, part_no, ring_no, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
    FROM shapes,
        unnest(polygons) WITH ORDINALITY AS parts(rings, part_no),
        unnest(rings) WITH ORDINALITY AS outlines(ring, ring_no),
        unnest(range(1, len(ring))) AS vertices(i)
),
placed AS (
    SELECT * FROM stations WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND lon <> 0
),
holders AS (
    SELECT station_id, nomgeo
    FROM placed
    JOIN edges ON lat >= least(y1, y2) AND lat < greatest(y1, y2)
    WHERE lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY station_id, nomgeo, part_no
    HAVING count(*) % 2 = 1
),
homes AS (
    SELECT station_id, min(nomgeo) AS borough FROM holders GROUP BY station_id
)
SELECT a.borough AS origin_borough, b.borough AS dest_borough, count(DISTINCT trip_id) AS trips,
    100 * count(DISTINCT trip_id) / sum(count(DISTINCT trip_id)) OVER (PARTITION BY a.borough) AS pct_of_origin
FROM bike_trips
JOIN homes a ON a.station_id = origin_id
JOIN homes b ON b.station_id = dest_id
GROUP BY a.borough, b.borough
