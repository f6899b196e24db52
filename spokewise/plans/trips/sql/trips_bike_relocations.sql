-- Bikes taken from and brought to each station between one trip's end and the bike's next start.
WITH moves AS (
    SELECT lag(dest_id) OVER (PARTITION BY bike_id ORDER BY started_at, trip_id) AS left_at, origin_id AS found_at
    FROM (SELECT DISTINCT * FROM bike_trips WHERE bike_id IS NOT NULL AND started_at IS NOT NULL)
    QUALIFY left_at <> found_at
)
SELECT station_id, count(*) FILTER (is_taken) AS taken_away, count(*) FILTER (NOT is_taken) AS brought_in
FROM (SELECT left_at AS station_id, true AS is_taken FROM moves UNION ALL SELECT found_at, false FROM moves)
GROUP BY station_id
