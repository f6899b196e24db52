-- Segments per borough and status, and per borough and kind, with every combination present.
WITH records AS (
    SELECT *
    FROM (
        SELECT 'estado' AS breakdown, alcaldia AS borough, estado AS category FROM bikeways
        UNION ALL SELECT 'tipo_ic', alcaldia, tipo_ic FROM bikeways
    )
    WHERE borough IS NOT NULL AND category IS NOT NULL
),
totals AS (
    SELECT breakdown, borough, count(*) AS borough_total,
        row_number() OVER (PARTITION BY breakdown ORDER BY count(*) DESC, borough) AS borough_rank
    FROM records
    GROUP BY breakdown, borough
),
cells AS (
    SELECT breakdown, borough, category, count(*) AS n FROM records GROUP BY ALL
)
SELECT breakdown, borough, category, coalesce(n, 0) AS segments, borough_total, borough_rank
FROM totals
JOIN (SELECT DISTINCT breakdown, category FROM records) USING (breakdown)
LEFT JOIN cells USING (breakdown, borough, category)
