-- Missing and complete cells of five raw tables.
WITH tallies AS (
    SELECT 'bike_trips' AS table_name, (SELECT count(*) FROM bike_trips) AS n_rows,
        json_keys(to_json(t)) AS variables, [*COLUMNS(*)] AS present
    FROM (SELECT count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan', NULL, COLUMNS(*)))
          FROM bike_trips) t
    UNION ALL
    SELECT 'bikeways' AS table_name, (SELECT count(*) FROM bikeways) AS n_rows,
        json_keys(to_json(t)) AS variables, [*COLUMNS(*)] AS present
    FROM (SELECT count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan', NULL, COLUMNS(*)))
          FROM bikeways) t
    UNION ALL
    SELECT 'cyclist_accidents' AS table_name, (SELECT count(*) FROM cyclist_accidents) AS n_rows,
        json_keys(to_json(t)) AS variables, [*COLUMNS(*)] AS present
    FROM (SELECT count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan', NULL, COLUMNS(*)))
          FROM cyclist_accidents) t
    UNION ALL
    SELECT 'cyclist_survey' AS table_name, (SELECT count(*) FROM cyclist_survey) AS n_rows,
        json_keys(to_json(t)) AS variables, [*COLUMNS(*)] AS present
    FROM (SELECT count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan', NULL, COLUMNS(*)))
          FROM cyclist_survey) t
    UNION ALL
    SELECT 'stations' AS table_name, (SELECT count(*) FROM stations) AS n_rows,
        json_keys(to_json(t)) AS variables, [*COLUMNS(*)] AS present
    FROM (SELECT count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND CAST(COLUMNS(*) AS VARCHAR) LIKE '%nan', NULL, COLUMNS(*)))
          FROM stations) t
)
SELECT table_name, n_rows, CAST(len(variables) AS INTEGER) AS n_columns,
    CAST(n_rows * len(variables) - list_sum(present) AS BIGINT) AS n_missing,
    CAST(list_sum(present) AS BIGINT) AS n_complete
FROM tallies
