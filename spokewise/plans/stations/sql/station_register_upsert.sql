-- The station register after the newest entry of each station has replaced its values.
WITH documents AS (
    SELECT fetch_id, fetched_at, TRY_CAST(body AS JSON) AS doc FROM station_feed
),
-- As JSON text, a string keeps its quotes and so is not cast to a number.
entries AS (
    SELECT fetch_id, fetched_at, CAST(entry_no AS INTEGER) AS entry_no,
        TRY_CAST(concat(doc -> '$.last_updated') AS DOUBLE) AS last_updated,
        entry ->> '$.station_id' AS station_id,
        entry ->> '$.short_name' AS short_name,
        entry ->> '$.name' AS station_name,
        TRY_CAST(concat(entry -> '$.lat') AS DOUBLE) AS lat,
        TRY_CAST(concat(entry -> '$.lon') AS DOUBLE) AS lon,
        TRY_CAST(concat(entry -> '$.capacity') AS INTEGER) AS capacity,
        entry
    FROM documents, unnest(json_extract(doc, '$.data.stations[*]')) WITH ORDINALITY AS listed(entry, entry_no)
    WHERE json_type(entry) = 'OBJECT'
),
winners AS (
    SELECT TRY_CAST(station_id AS BIGINT) AS id, short_name, station_name, lat, lon, capacity, fetch_id
    FROM entries
    WHERE last_updated IS NOT NULL AND lon IS DISTINCT FROM 0 AND regexp_full_match(station_id, '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, fetch_id DESC, entry_no DESC) = 1
)
SELECT id AS station_id, w.short_name, w.station_name, w.lat, w.lon, w.capacity, fetch_id,
    CASE
        WHEN s.station_id IS NULL THEN 'inserted'
        WHEN (w.short_name, w.station_name, w.lat, w.lon, w.capacity)
            IS DISTINCT FROM (s.short_name, s.station_name, s.lat, s.lon, s.capacity) THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM winners w
LEFT JOIN stations s ON s.station_id = id
UNION ALL
SELECT station_id, short_name, station_name, lat, lon, capacity, NULL, 'unchanged'
FROM stations
WHERE station_id NOT IN (SELECT id FROM winners)
