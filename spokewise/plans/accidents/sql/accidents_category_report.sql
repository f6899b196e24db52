-- Accidents per condition, kind of event and priority, with share and rank.
WITH cells AS (
    SELECT 'condicion' AS variable, condicion AS category FROM cyclist_accidents
    UNION ALL SELECT 'tipo_de_ev', tipo_de_ev FROM cyclist_accidents
    UNION ALL SELECT 'prioridad', prioridad FROM cyclist_accidents
)
SELECT variable, category, count(*) AS accidents,
    round_even(10000 * count(*) / sum(count(*)) OVER (PARTITION BY variable), 0) / 100 AS pct,
    row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, category) AS rank_no
FROM cells
WHERE category IS NOT NULL
GROUP BY variable, category
