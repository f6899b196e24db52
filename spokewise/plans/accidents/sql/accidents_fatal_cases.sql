-- Reports that record exactly one death or describe one.
SELECT *
FROM (
    SELECT id, no_folio, fecha_even, total_occi, lesiones,
        coalesce(total_occi = 1, false) AS by_count,
        coalesce(regexp_matches(lower(lesiones), 'muerte|deceso'), false) AS by_text
    FROM cyclist_accidents
)
WHERE by_count OR by_text
