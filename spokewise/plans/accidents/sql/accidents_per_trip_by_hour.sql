-- Accidents and trips in each of the week's 168 hours.
WITH week AS (
    SELECT CAST(i // 24 AS INTEGER) AS dayofweek, CAST(i % 24 AS INTEGER) AS hour FROM range(168) AS slots(i)
),
harm AS (
    SELECT isodow(fecha_even) - 1 AS dayofweek,
        TRY_CAST(regexp_extract(hora, '^([01]?[0-9]|2[0-3]):[0-5][0-9]$', 1) AS INTEGER) AS hour,
        count(*) AS n
    FROM cyclist_accidents
    GROUP BY ALL
),
riding AS (
    SELECT isodow(started_at) - 1 AS dayofweek, hour(started_at) AS hour, count(DISTINCT trip_id) AS n
    FROM bike_trips
    GROUP BY ALL
)
SELECT week.dayofweek, week.hour, coalesce(harm.n, 0) AS accidents, coalesce(riding.n, 0) AS trips,
    1000 * coalesce(harm.n, 0) / riding.n AS accidents_per_1000_trips
FROM week
LEFT JOIN harm USING (dayofweek, hour)
LEFT JOIN riding USING (dayofweek, hour)
