-- The trip table with a shadow of each column.
SELECT *,
    if(
        COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan'),
        'Missing', 'Not Missing'
    ) AS "\0_NA"
FROM bike_trips
