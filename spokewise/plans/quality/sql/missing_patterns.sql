-- How many questionnaires lack each combination of answers.
WITH gaps AS (
    SELECT COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan')
    FROM cyclist_survey
),
lacking AS (
    SELECT list_where(json_keys(to_json(gaps)), [*COLUMNS(*)]) AS variables FROM gaps
)
SELECT coalesce(array_to_string(variables, ','), '') AS pattern, CAST(len(variables) AS INTEGER) AS n_variables,
    count(*) AS n_cases
FROM lacking
GROUP BY variables
