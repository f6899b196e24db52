-- Trips started in every clock hour from the first to the last.
WITH counted AS (
    SELECT date_trunc('hour', started_at) AS fecha_hora, count(DISTINCT trip_id) AS n
    FROM bike_trips
    WHERE started_at IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT fecha_hora, coalesce(n, 0) AS events
    FROM (SELECT unnest(generate_series(min(fecha_hora), max(fecha_hora), INTERVAL 1 HOUR)) AS fecha_hora FROM counted)
    LEFT JOIN counted USING (fecha_hora)
)
SELECT * FROM series
