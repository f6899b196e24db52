-- The hourly series with its calendar features, both splits and the sample week.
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
SELECT fecha_hora, events,
    CAST(hour(fecha_hora) AS INTEGER) AS hour,
    CAST(isodow(fecha_hora) - 1 AS INTEGER) AS dayofweek,
    CAST(quarter(fecha_hora) AS INTEGER) AS quarter,
    CAST(month(fecha_hora) AS INTEGER) AS month,
    CAST(year(fecha_hora) AS INTEGER) AS year,
    CAST(dayofyear(fecha_hora) AS INTEGER) AS dayofyear,
    CAST(day(fecha_hora) AS INTEGER) AS dayofmonth,
    CAST(week(fecha_hora) AS INTEGER) AS weekofyear,
    CASE WHEN fecha_hora < '2024-01-01' THEN 'train' WHEN fecha_hora >= '2024-01-02' THEN 'test' END AS first_split,
    CASE WHEN fecha_hora >= '2023-12-01' THEN 'test' WHEN fecha_hora >= '2023-01-02' THEN 'train' END AS second_split,
    fecha_hora > '2023-01-01' AND fecha_hora < '2023-01-08' AS in_sample_week
FROM series
