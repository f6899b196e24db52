-- Segments and kilometres opened per borough and year, and the network's length at the end of that year.
WITH years AS (
    SELECT alcaldia AS borough, a_habilita AS year, count(*) AS segments,
        coalesce(sum(long_km) FILTER (isfinite(long_km) AND long_km >= 0), 0) AS opened_km
    FROM bikeways
    WHERE alcaldia IS NOT NULL AND a_habilita IS NOT NULL
    GROUP BY alcaldia, a_habilita
)
SELECT *, sum(opened_km) OVER (PARTITION BY borough ORDER BY year) AS network_km
FROM years
