-- The ten January days on which the mean per weekday and hour errs most.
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
slots AS (
    SELECT *, isodow(fecha_hora) * 24 + hour(fecha_hora) AS slot FROM series
),
errors AS (
    SELECT CAST(fecha_hora AS DATE) AS test_date, abs(events - prediction) AS miss
    FROM slots
    JOIN (SELECT slot, avg(events) AS prediction FROM slots WHERE fecha_hora < '2024-01-01' GROUP BY slot) USING (slot)
    WHERE fecha_hora >= '2024-01-02'
)
SELECT test_date, CAST(row_number() OVER (ORDER BY round(avg(miss), 10) DESC, test_date) AS INTEGER) AS worst_rank,
    CAST(count(*) AS INTEGER) AS n_hours, avg(miss) AS mean_abs_error,
    (SELECT sqrt(avg(miss * miss)) FROM errors) AS test_rmse
FROM errors
GROUP BY test_date
QUALIFY worst_rank <= 10
