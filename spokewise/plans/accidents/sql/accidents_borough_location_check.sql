-- Each accident's stated borough against the polygon that holds it, by counting the edges east of the point.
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
reports AS (
    SELECT id, label_text AS stated_borough, coordenada AS x, coordena_1 AS y,
        coalesce(abs(coordena_1) <= 90 AND abs(coordenada) <= 180 AND coordenada <> 0, false) AS placed
    FROM cyclist_accidents
    LEFT JOIN code_labels ON field_name = 'alcaldia' AND code = alcaldia
),
holders AS (
    SELECT id, nomgeo
    FROM reports
    JOIN edges ON y >= least(y1, y2) AND y < greatest(y1, y2)
    WHERE placed AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY id, nomgeo, part_no
    HAVING count(*) % 2 = 1
)
SELECT id, stated_borough, located_borough,
    CASE
        WHEN NOT placed THEN 'no_position'
        WHEN located_borough IS NULL THEN 'outside'
        WHEN stated_borough IS NULL THEN 'not_stated'
        WHEN stated_borough = located_borough THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM reports
LEFT JOIN (SELECT id, min(nomgeo) AS located_borough FROM holders GROUP BY id) USING (id)
