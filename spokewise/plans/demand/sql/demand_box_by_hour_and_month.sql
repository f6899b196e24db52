-- Box-plot statistics of hourly demand per hour of the day and per month.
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
grouped AS (
    SELECT 'hour' AS grouped_by, CAST(hour(fecha_hora) AS INTEGER) AS group_no, CAST(events AS DOUBLE) AS x FROM series
    UNION ALL SELECT 'month', CAST(month(fecha_hora) AS INTEGER), events FROM series
),
boxes AS (
    SELECT grouped_by, group_no,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM grouped
    GROUP BY grouped_by, group_no
)
SELECT grouped_by, group_no, count(*) AS n, q1, median, q3,
    least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM grouped
JOIN boxes USING (grouped_by, group_no)
GROUP BY grouped_by, group_no, q1, median, q3
