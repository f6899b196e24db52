-- How far each station's stock of bikes swings on each day.
WITH trips AS (
    SELECT DISTINCT * FROM bike_trips
),
ends AS (
    SELECT origin_id AS station_id, started_at AS event_at, true AS is_departure FROM trips
    UNION ALL SELECT dest_id, ended_at, false FROM trips
),
balances AS (
    SELECT station_id, CAST(event_at AS DATE) AS event_date, is_departure,
        sum(if(is_departure, -1, 1)) OVER (PARTITION BY station_id, CAST(event_at AS DATE) ORDER BY event_at) AS balance
    FROM ends
    WHERE event_at IS NOT NULL
),
days AS (
    SELECT station_id, event_date,
        count(*) FILTER (is_departure) AS departures, count(*) FILTER (NOT is_departure) AS arrivals,
        CAST(greatest(max(balance), 0) - least(min(balance), 0) AS BIGINT) AS swing
    FROM balances
    GROUP BY station_id, event_date
)
SELECT days.*, swing > capacity AS over_capacity
FROM days
JOIN stations USING (station_id)
