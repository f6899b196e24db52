-- When each station appears, moves or changes capacity, skipping documents that are not newer.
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
sightings AS (
    SELECT *
    FROM entries
    WHERE last_updated IS NOT NULL AND station_id IS NOT NULL AND lon IS DISTINCT FROM 0
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY fetch_id, station_id)
),
accepted AS (
    SELECT *
    FROM sightings
    QUALIFY coalesce(last_updated > max(last_updated) OVER (
        PARTITION BY station_id ORDER BY fetched_at, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
),
compared AS (
    SELECT station_id, fetch_id,
        CASE
            WHEN row_number() OVER history = 1 THEN 'appeared'
            WHEN lat IS DISTINCT FROM lag(lat) OVER history OR lon IS DISTINCT FROM lag(lon) OVER history THEN 'moved'
            WHEN capacity IS DISTINCT FROM lag(capacity) OVER history THEN 'resized'
        END AS event,
        lat, lon, capacity, lag(capacity) OVER history AS previous_capacity
    FROM accepted
    WINDOW history AS (PARTITION BY station_id ORDER BY fetched_at, fetch_id)
)
SELECT * FROM compared WHERE event IS NOT NULL
