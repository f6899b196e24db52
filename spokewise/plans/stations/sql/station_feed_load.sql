-- The entries of all fetched station documents, without those at longitude 0.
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
)
SELECT fetch_id, entry_no, make_timestamp(CAST(last_updated * 1000000 AS BIGINT)) AS last_updated,
    station_id, short_name, station_name, lat, lon, capacity,
    TRY_CAST(entry -> '$.rental_methods' AS VARCHAR[]) AS rental_methods,
    entry ->> '$.rental_uris.android' AS android_uri,
    entry ->> '$.rental_uris.ios' AS ios_uri
FROM entries
WHERE lon IS DISTINCT FROM 0
