-- Counts and percentages with a row per rating and a column per motive.
WITH levels(level_no, code, level_name) AS (
    VALUES (1, 1, 'Mucho'), (2, 2, 'Algo'), (3, 3, 'Poco'), (4, 4, 'Nada'), (5, 8, 'No sabe'), (6, 9, 'No contesto')
),
counts AS (
    SELECT level_no, level_name,
        (SELECT count(*) FROM cyclist_survey s WHERE s.p14_1 = code) AS p14_1,
        (SELECT count(*) FROM cyclist_survey s WHERE s.p14_2 = code) AS p14_2,
        (SELECT count(*) FROM cyclist_survey s WHERE s.p14_3 = code) AS p14_3,
        (SELECT count(*) FROM cyclist_survey s WHERE s.p14_4 = code) AS p14_4
    FROM levels
)
SELECT *,
    round_even(10000 * p14_1 / nullif(sum(p14_1) OVER (), 0), 0) / 100 AS pct_p14_1,
    round_even(10000 * p14_2 / nullif(sum(p14_2) OVER (), 0), 0) / 100 AS pct_p14_2,
    round_even(10000 * p14_3 / nullif(sum(p14_3) OVER (), 0), 0) / 100 AS pct_p14_3,
    round_even(10000 * p14_4 / nullif(sum(p14_4) OVER (), 0), 0) / 100 AS pct_p14_4
FROM counts
