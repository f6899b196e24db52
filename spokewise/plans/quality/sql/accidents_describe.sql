-- Statistics of the finite values in each numeric column of the accident file.
WITH variables AS (
    SELECT column_name AS variable
    FROM (DESCRIBE cyclist_accidents)
    WHERE column_type IN ('BIGINT', 'INTEGER', 'DOUBLE')
),
cells AS (
    SELECT *
    FROM (
        SELECT CAST(COLUMNS([
            'id', 'no_folio', 'ano_evento', 'coordenada', 'coordena_1', 'total_occi', 'occisos_fe', 'occisos_ma',
            'total_lesi', 'lesionados', 'lesionad_1', 'lesionado_', 'trasladado'
        ]) AS DOUBLE)
        FROM cyclist_accidents
    ) UNPIVOT (x FOR variable IN (COLUMNS(*)))
    WHERE isfinite(x)
)
SELECT variable, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM variables
LEFT JOIN cells USING (variable)
GROUP BY variable
