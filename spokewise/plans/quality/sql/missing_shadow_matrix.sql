-- The shadow of each bikeway cell, for the columns that lack something.
WITH gaps AS (
    SELECT id_tramo AS segment,
        COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan')
    FROM bikeways
)
SELECT segment AS id_tramo, variable || '_NA' AS shadow_column, if(is_gap, 'Missing', 'Not Missing') AS shadow
FROM gaps UNPIVOT (is_gap FOR variable IN (COLUMNS(* EXCLUDE segment)))
QUALIFY bool_or(is_gap) OVER (PARTITION BY variable)
