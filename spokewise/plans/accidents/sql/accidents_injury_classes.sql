-- Injury classes with more than five reports.
WITH worded AS (
    SELECT CASE
        WHEN regexp_full_match(lesiones, 'POLICONTUDIDO|POLICONTUNDIDO( POLICONTUNDIDO){1,2}') THEN 'POLICONTUNDIDO'
        WHEN lesiones = 'SIN SIGNOS VITALES' THEN 'DECESO'
        WHEN lesiones IN ('SIN DIAGNOSTICO', 'SIN DIAGNOSTICO SIN DIAGNOSTICO') THEN 'SD'
        WHEN lesiones = 'LUXACIÓN' THEN 'LX'
        ELSE lesiones
    END AS injury
    FROM cyclist_accidents
    WHERE lesiones IS NOT NULL
)
SELECT
    CASE
        WHEN injury LIKE '%CX%' THEN 'CX - Cirugía'
        WHEN injury LIKE '%FX%' THEN 'FX - Fractura'
        WHEN injury LIKE '%DECESO%' OR injury LIKE '%MUERTE%' THEN 'DECESO'
        WHEN injury LIKE '%POLICONTUNDIDO%' THEN 'POLICONTUNDIDO'
        WHEN injury LIKE '%EC%' THEN 'EC'
        WHEN injury LIKE '%TCE%' THEN 'TCE'
        WHEN injury LIKE '%HX%' THEN 'HX - Anamnesis'
        WHEN injury LIKE '%LX%' THEN 'LX - Luxacción'
        ELSE injury
    END AS injury_class,
    count(*) AS accidents
FROM worded
GROUP BY injury_class
HAVING count(*) > 5
