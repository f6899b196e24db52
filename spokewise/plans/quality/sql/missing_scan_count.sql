-- Cells equal to 'SD', empty text, 0 or 99 in each column of the accident file.
WITH tallies AS (
    SELECT count(CASE typeof(COLUMNS(*))
        WHEN 'VARCHAR' THEN nullif(CAST(COLUMNS(*) AS VARCHAR) IN ('SD', ''), false)
        ELSE nullif(TRY_CAST(CAST(COLUMNS(*) AS VARCHAR) AS DOUBLE) IN (0, 99), false)
    END)
    FROM cyclist_accidents
)
SELECT variable, n,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS original_type
FROM (SELECT * FROM tallies UNPIVOT (n FOR variable IN (COLUMNS(*))))
JOIN (DESCRIBE cyclist_accidents) ON column_name = variable
