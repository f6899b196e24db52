-- Rides between boroughs as weighted links with node numbers.
WITH links AS (
    SELECT coalesce(s.label_text, CAST(munori AS VARCHAR)) AS source,
        coalesce(t.label_text, CAST(mundes AS VARCHAR)) AS target,
        count(*) AS respondents
    FROM cyclist_survey
    LEFT JOIN code_labels s ON s.field_name = 'munori' AND s.code = CAST(munori AS VARCHAR)
    LEFT JOIN code_labels t ON t.field_name = 'mundes' AND t.code = CAST(mundes AS VARCHAR)
    WHERE munori IS NOT NULL AND mundes IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT *, min(place) OVER (PARTITION BY target) AS first_place
    FROM (SELECT *, row_number() OVER (ORDER BY source, target) AS place FROM links)
)
SELECT source, target, respondents,
    dense_rank() OVER (ORDER BY source) - 1 AS source_node,
    count(DISTINCT source) OVER () + dense_rank() OVER (ORDER BY first_place) - 1 AS target_node
FROM placed
