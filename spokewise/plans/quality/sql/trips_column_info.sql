-- Type, filled cells and distinct values of each column of the trip table.
WITH variables(variable, ordinal, data_type) AS (
    VALUES ('trip_id', 1, 'bigint'), ('bike_id', 2, 'bigint'), ('origin_id', 3, 'bigint'), ('dest_id', 4, 'bigint'),
        ('started_at', 5, 'timestamp_ntz'), ('ended_at', 6, 'timestamp_ntz'), ('uploaded_at', 7, 'timestamp_ntz'),
        ('rider_gender', 8, 'string'), ('rider_age', 9, 'double')
),
trips AS (
    SELECT * REPLACE (CASE WHEN rider_age = 0 THEN 0 WHEN NOT isnan(rider_age) THEN rider_age END AS rider_age)
    FROM bike_trips
),
cells AS (
    SELECT * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM trips) UNPIVOT (cell FOR variable IN (COLUMNS(*)))
)
SELECT variable, ordinal, data_type, (SELECT count(*) FROM bike_trips) AS n_rows,
    count(cell) AS n_present, count(DISTINCT cell) AS n_distinct
FROM variables
LEFT JOIN cells USING (variable)
GROUP BY variable, ordinal, data_type
