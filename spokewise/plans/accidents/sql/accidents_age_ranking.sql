-- Injured cyclists per age in whole years, ranked by frequency.
WITH ages AS (
    SELECT CAST(round_even(TRY_CAST(trim(edad_lesio, ' ') AS DOUBLE), 0) AS INTEGER) AS age
    FROM cyclist_accidents
    WHERE regexp_full_match(trim(edad_lesio, ' '), '[0-9]{1,9}(\.[0-9]+)?')
),
ranked AS (
    SELECT age, count(*) AS accidents, row_number() OVER (ORDER BY count(*) DESC, age) AS rank_no
    FROM ages
    GROUP BY age
)
SELECT age, accidents, rank_no, rank_no <= 10 AS in_top_ten
FROM ranked
