-- Accidents per borough with their share and the borough's area centroid.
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
ring_sums AS (
    SELECT nomgeo, ring_no,
        sum((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) AS size,
        sum(((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) * (x0 + x1 + x2) / 3) AS moment_x,
        sum(((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) * (y0 + y1 + y2) / 3) AS moment_y
    FROM (SELECT *, min(x1) OVER (PARTITION BY nomgeo) AS x0, min(y1) OVER (PARTITION BY nomgeo) AS y0 FROM edges)
    GROUP BY nomgeo, part_no, ring_no
),
anchors AS (
    SELECT nomgeo,
        sum(weight * moment_x) / sum(weight * size) AS anchor_lon,
        sum(weight * moment_y) / sum(weight * size) AS anchor_lat
    FROM (SELECT *, sign(size) * if(ring_no = 1, 1, -1) AS weight FROM ring_sums)
    GROUP BY nomgeo
    HAVING sum(weight * size) > 1e-14
),
counts AS (
    SELECT label_text AS nomgeo, count(*) AS accidents
    FROM cyclist_accidents
    JOIN code_labels ON field_name = 'alcaldia' AND code = alcaldia
    GROUP BY label_text
)
SELECT nomgeo AS borough, accidents,
    round_even(10000 * accidents / sum(accidents) OVER (), 0) / 100 AS pct,
    anchor_lon, anchor_lat
FROM boroughs
LEFT JOIN counts USING (nomgeo)
LEFT JOIN anchors USING (nomgeo)
