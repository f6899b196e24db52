-- Box-plot statistics of segment lengths per kind and per borough.
WITH lengths AS (
    SELECT *
    FROM (
        SELECT 'tipo_ic' AS grouped_by, tipo_ic AS group_name, long_km AS x FROM bikeways
        UNION ALL SELECT 'alcaldia', alcaldia, long_km FROM bikeways
    )
    WHERE group_name IS NOT NULL AND isfinite(x)
),
boxes AS (
    SELECT grouped_by, group_name,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM lengths
    GROUP BY grouped_by, group_name
)
SELECT grouped_by, group_name, count(*) AS n, q1, median, q3,
    least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM lengths
JOIN boxes USING (grouped_by, group_name)
GROUP BY grouped_by, group_name, q1, median, q3
