-- Kilometres for every borough and kind of bikeway.
WITH cells AS (
    SELECT alcaldia AS borough, tipo_ic AS kind, sum(long_km) FILTER (isfinite(long_km)) AS km
    FROM bikeways
    WHERE alcaldia IS NOT NULL AND tipo_ic IS NOT NULL
    GROUP BY alcaldia, tipo_ic
),
grid AS (
    SELECT borough, kind FROM (SELECT DISTINCT borough FROM cells), (SELECT DISTINCT kind FROM cells)
)
SELECT borough, kind, coalesce(km, 0) AS total_km
FROM grid
LEFT JOIN cells USING (borough, kind)
