-- Statistics of hourly demand in each part of the January split.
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
),
parts AS (
    SELECT CAST(events AS DOUBLE) AS x,
        if(fecha_hora < '2024-01-01', 'train', if(fecha_hora < '2024-01-02', 'gap', 'test')) AS split
    FROM series
)
SELECT split, count(*) AS n, avg(x) AS mean_events, stddev_samp(x) AS std_events, min(x) AS min_events,
    quantile_cont(x, 0.25) AS q1_events, quantile_cont(x, 0.5) AS median_events, quantile_cont(x, 0.75) AS q3_events,
    max(x) AS max_events
FROM parts
GROUP BY split
