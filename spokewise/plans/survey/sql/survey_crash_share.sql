-- Answers to the crash question, with the non-answers folded into 'Otro'.
WITH answers AS (
    SELECT coalesce(label_text, CAST(p17 AS VARCHAR)) AS given, 1 AS weight
    FROM cyclist_survey
    LEFT JOIN code_labels ON field_name = 'p17' AND code = CAST(p17 AS VARCHAR)
    WHERE p17 IS NOT NULL
    UNION ALL SELECT 'Otro', 0
)
SELECT if(given IN ('No sabe', 'No contesto'), 'Otro', given) AS answer,
    CAST(sum(weight) AS BIGINT) AS respondents,
    100 * sum(weight) / nullif(sum(sum(weight)) OVER (), 0) AS pct
FROM answers
GROUP BY answer
