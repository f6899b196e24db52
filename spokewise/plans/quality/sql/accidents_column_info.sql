-- Type, filled cells and distinct values of each column of the accident file.
WITH variables AS (
    SELECT name AS variable, CAST(cid + 1 AS INTEGER) AS ordinal,
        CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END AS data_type
    FROM pragma_table_info('cyclist_accidents')
),
reports AS (
    SELECT * REPLACE (
        CASE WHEN coordenada = 0 THEN 0 WHEN NOT isnan(coordenada) THEN coordenada END AS coordenada,
        CASE WHEN coordena_1 = 0 THEN 0 WHEN NOT isnan(coordena_1) THEN coordena_1 END AS coordena_1
    )
    FROM cyclist_accidents
),
cells AS (
    SELECT * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM reports) UNPIVOT (cell FOR variable IN (COLUMNS(*)))
)
SELECT variable, ordinal, data_type, (SELECT count(*) FROM cyclist_accidents) AS n_rows,
    count(cell) AS n_present, count(DISTINCT cell) AS n_distinct
FROM variables
LEFT JOIN cells USING (variable)
GROUP BY variable, ordinal, data_type
