-- Box-plot statistics of the stated ride time in minutes, per purpose.
WITH rides AS (
    SELECT coalesce(label_text, CAST(p6 AS VARCHAR)) AS purpose, CAST(p7_hr AS DOUBLE) * 60 + p7_min AS x
    FROM cyclist_survey
    LEFT JOIN code_labels ON field_name = 'p6' AND code = CAST(p6 AS VARCHAR)
    WHERE p6 IS NOT NULL AND p7_hr <> 99 AND p7_min <> 99
),
boxes AS (
    SELECT purpose, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM rides
    GROUP BY purpose
)
SELECT purpose, count(*) AS n, q1, median, q3,
    least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM rides
JOIN boxes USING (purpose)
GROUP BY purpose, q1, median, q3
