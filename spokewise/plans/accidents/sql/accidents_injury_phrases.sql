-- Every normalised injury phrase, ranked, and whether no class rule catches it.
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
SELECT injury AS phrase, count(*) AS accidents,
    NOT regexp_matches(injury, 'CX|FX|DECESO|MUERTE|POLICONTUNDIDO|EC|TCE|HX|LX') AS falls_through,
    row_number() OVER (ORDER BY count(*) DESC, injury) AS rank_no
FROM worded
GROUP BY injury
