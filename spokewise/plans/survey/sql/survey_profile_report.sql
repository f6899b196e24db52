-- Cyclists per income band, schooling and bike owner, with share and rank.
WITH coded AS (
    SELECT 'p23_1' AS question, CAST(p23_1 AS VARCHAR) AS given FROM cyclist_survey
    UNION ALL SELECT 'p21_nivel', CAST(p21_nivel AS VARCHAR) FROM cyclist_survey
    UNION ALL SELECT 'p24', CAST(p24 AS VARCHAR) FROM cyclist_survey
),
counts AS (
    SELECT question, coalesce(label_text, given) AS answer, count(*) AS respondents
    FROM coded
    LEFT JOIN code_labels ON field_name = question AND code = given
    WHERE given IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    100 * respondents / sum(respondents) OVER (PARTITION BY question) AS pct,
    row_number() OVER (PARTITION BY question ORDER BY respondents DESC, answer) AS rank_no
FROM counts
