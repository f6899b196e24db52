-- Pearson's coefficient for every pair of numeric columns, over the rows where both are finite.
WITH variables AS (
    SELECT unnest(['id_tramo', 'id_proy', 'a_habilita', 'a_licita', 'a_corte', 'long_km']) AS variable
),
cells AS (
    SELECT id_tramo AS segment,
        unnest(['id_tramo', 'id_proy', 'a_habilita', 'a_licita', 'a_corte', 'long_km']) AS variable,
        unnest(CAST([id_tramo, id_proy, a_habilita, a_licita, a_corte, long_km] AS DOUBLE[])) AS x
    FROM bikeways
),
centred AS (
    SELECT segment, variable, x - avg(x) OVER (PARTITION BY variable) AS x FROM cells WHERE isfinite(x)
),
measured AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS n,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM centred a
    JOIN centred b USING (segment)
    GROUP BY a.variable, b.variable
)
SELECT variable_a, variable_b, coalesce(n, 0) AS n_pairs, correlation
FROM (SELECT a.variable AS variable_a, b.variable AS variable_b FROM variables a, variables b)
LEFT JOIN measured USING (variable_a, variable_b)
