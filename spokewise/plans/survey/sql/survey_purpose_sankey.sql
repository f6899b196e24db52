-- Links from kinds of destination to kinds of origin, with node numbers and colours.
WITH links AS (
    SELECT coalesce(s.label_text, CAST(p3 AS VARCHAR)) AS source,
        coalesce(t.label_text, CAST(p1 AS VARCHAR)) AS target,
        count(*) AS respondents
    FROM cyclist_survey
    LEFT JOIN code_labels s ON s.field_name = 'p3' AND s.code = CAST(p3 AS VARCHAR)
    LEFT JOIN code_labels t ON t.field_name = 'p1' AND t.code = CAST(p1 AS VARCHAR)
    WHERE p3 IS NOT NULL AND p1 IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT *, min(place) OVER (PARTITION BY target) AS first_place
    FROM (SELECT *, row_number() OVER (ORDER BY source, target) AS place FROM links)
)
SELECT source, target, respondents,
    dense_rank() OVER (ORDER BY source) - 1 AS source_node,
    count(DISTINCT source) OVER () + dense_rank() OVER (ORDER BY first_place) - 1 AS target_node,
    list_extract(
        ['red', 'blue', 'orange', 'yellow', 'green', 'cyan', 'purple', 'pink'], dense_rank() OVER (ORDER BY source)
    ) AS colour
FROM placed
