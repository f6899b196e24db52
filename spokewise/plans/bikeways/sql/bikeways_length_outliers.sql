-- Segments outside the box-plot fences of their kind.
WITH boxed AS (
    SELECT id_tramo, tipo_ic, long_km,
        quantile_cont(long_km, 0.25) OVER (PARTITION BY tipo_ic) AS q1,
        quantile_cont(long_km, 0.75) OVER (PARTITION BY tipo_ic) AS q3
    FROM bikeways
    WHERE tipo_ic IS NOT NULL AND isfinite(long_km)
),
fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM boxed
)
SELECT id_tramo, tipo_ic, long_km, if(long_km < low, 'low', 'high') AS side, if(long_km < low, low, high) AS fence_km
FROM fenced
WHERE long_km < low OR long_km > high
