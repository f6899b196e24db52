-- The last report of each case, with the case's first id and number of versions.
SELECT id, no_folio, min(id) OVER same_case AS first_id, count(*) OVER same_case AS versions,
    fecha_even, alcaldia, prioridad, lesiones
FROM cyclist_accidents
WINDOW same_case AS (PARTITION BY no_folio, CASE WHEN no_folio IS NULL THEN id END)
QUALIFY id = max(id) OVER same_case
