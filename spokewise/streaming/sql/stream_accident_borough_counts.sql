-- Cases per borough, month and priority, each case by its last report.
WITH cases AS (
    SELECT *
    FROM cyclist_accidents
    QUALIFY no_folio IS NULL OR id = max(id) OVER (PARTITION BY no_folio)
)
SELECT label_text AS borough, CAST(date_trunc('month', fecha_even) AS DATE) AS month_start, prioridad AS priority,
    count(*) AS cases
FROM cases
JOIN code_labels ON field_name = 'alcaldia' AND code = alcaldia
WHERE fecha_even IS NOT NULL AND prioridad IS NOT NULL
GROUP BY ALL
