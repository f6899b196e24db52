-- Ten passes of k-means over the accident positions, started from the first 133 distinct ones.
WITH RECURSIVE points AS (
    SELECT id, coordena_1 AS lat, coordenada AS lon
    FROM cyclist_accidents
    WHERE abs(coordena_1) <= 90 AND abs(coordenada) <= 180 AND coordenada <> 0
),
seeds AS (
    SELECT row_number() OVER (ORDER BY min(id)) - 1 AS centre_no, lat, lon
    FROM points
    GROUP BY lat, lon
    QUALIFY centre_no < 133
),
centres AS (
    SELECT 0 AS pass, centre_no, lat, lon, CAST(0 AS BIGINT) AS accidents FROM seeds
    UNION ALL
    SELECT c.pass + 1, c.centre_no, coalesce(avg(m.lat), c.lat), coalesce(avg(m.lon), c.lon), count(m.lat)
    FROM centres c
    LEFT JOIN (
        SELECT p.lat, p.lon,
            min({
                'gap': (p.lat - o.lat) * (p.lat - o.lat) + (p.lon - o.lon) * (p.lon - o.lon), 'centre_no': o.centre_no
            }).centre_no AS centre_no
        FROM points p, centres o
        GROUP BY p.id, p.lat, p.lon
    ) m USING (centre_no)
    WHERE c.pass < 10
    GROUP BY c.pass, c.centre_no, c.lat, c.lon
)
SELECT CAST(centre_no AS INTEGER) AS centre_no, lat, lon, accidents
FROM centres
WHERE pass = 10
