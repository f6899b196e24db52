-- Trips per hour of their start, without those uploaded more than 24 hours after it.
SELECT date_trunc('hour', started_at) AS fecha_hora, count(DISTINCT trip_id) AS events
FROM bike_trips
WHERE uploaded_at <= started_at + INTERVAL 24 HOURS
GROUP BY ALL
