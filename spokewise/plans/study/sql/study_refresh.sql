-- The manifest of the study's base tables: rows read and rows stored.
SELECT 'accidents' AS output_name, 'interim' AS layer, count(*) AS source_rows,
    count(*) FILTER (alcaldia IN (SELECT code FROM code_labels WHERE field_name = 'alcaldia')) AS written_rows
FROM cyclist_accidents
UNION ALL
SELECT 'survey', 'interim', count(*), count(*) FROM cyclist_survey
UNION ALL
SELECT 'bikeways', 'interim', count(*), count(*) FROM bikeways
UNION ALL
SELECT 'stations', 'interim', count(*), count(*) FILTER (abs(lat) <= 90 AND abs(lon) <= 180 AND lon <> 0) FROM stations
UNION ALL
SELECT 'trips', 'interim', count(*), count(DISTINCT trip_id) FROM bike_trips
UNION ALL
SELECT 'station_flows', 'processed', (SELECT count(*) FROM bike_trips), count(*)
FROM stations
WHERE station_id IN (SELECT origin_id FROM bike_trips UNION SELECT dest_id FROM bike_trips)
UNION ALL
SELECT 'hourly_demand', 'processed', count(*), coalesce(date_diff('hour', min(started_at), max(started_at)) + 1, 0)
FROM bike_trips
