-- Each trip once, with its validation status and number of copies.
SELECT trip_id, CAST(started_at AS DATE) AS start_date,
    CAST(floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000000) AS BIGINT) AS duration_s,
    CASE
        WHEN started_at IS NULL THEN 'no_start'
        WHEN origin_id IS NULL OR origin_id NOT IN (SELECT station_id FROM stations) THEN 'unknown_origin'
        WHEN dest_id IS NULL OR ended_at IS NULL THEN 'not_returned'
        WHEN dest_id NOT IN (SELECT station_id FROM stations) THEN 'unknown_destination'
        WHEN ended_at < started_at THEN 'ends_before_start'
        ELSE 'ok'
    END AS status,
    copies
FROM (SELECT trip_id, origin_id, dest_id, started_at, ended_at, count(*) AS copies FROM bike_trips GROUP BY ALL)
