-- Each motive's rating profile in percent, with the two non-answers merged.
WITH questions(question) AS (
    VALUES ('p14_1'), ('p14_2'), ('p14_3'), ('p14_4')
),
ratings AS (
    SELECT *
    FROM (
        SELECT unnest(['p14_1', 'p14_2', 'p14_3', 'p14_4']) AS question, unnest([p14_1, p14_2, p14_3, p14_4]) AS code
        FROM cyclist_survey
    )
    WHERE code IN (1, 2, 3, 4, 8, 9)
)
SELECT question,
    round_even(10000 * count(*) FILTER (code = 1) / nullif(count(code), 0), 0) / 100 AS mucho,
    round_even(10000 * count(*) FILTER (code = 2) / nullif(count(code), 0), 0) / 100 AS algo,
    round_even(10000 * count(*) FILTER (code = 3) / nullif(count(code), 0), 0) / 100 AS poco,
    round_even(10000 * count(*) FILTER (code = 4) / nullif(count(code), 0), 0) / 100 AS nada,
    (round_even(10000 * count(*) FILTER (code = 8) / nullif(count(code), 0), 0)
        + round_even(10000 * count(*) FILTER (code = 9) / nullif(count(code), 0), 0)) / 100 AS otro
FROM questions
LEFT JOIN ratings USING (question)
GROUP BY question
