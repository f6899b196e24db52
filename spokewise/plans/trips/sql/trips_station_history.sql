-- Each trip with the fetched version of its two stations that held at the time, or else their registered values.
WITH entries AS (
    SELECT fetch_id, entry_no, entry ->> '$.station_id' AS station_id,
        TRY_CAST(concat(doc -> '$.last_updated') AS DOUBLE) AS last_updated,
        TRY_CAST(concat(entry -> '$.lat') AS DOUBLE) AS lat,
        TRY_CAST(concat(entry -> '$.lon') AS DOUBLE) AS lon,
        TRY_CAST(concat(entry -> '$.capacity') AS INTEGER) AS capacity
    FROM (SELECT fetch_id, TRY_CAST(body AS JSON) AS doc FROM station_feed),
        unnest(json_extract(doc, '$.data.stations[*]')) WITH ORDINALITY AS listed(entry, entry_no)
),
versions AS (
    SELECT TRY_CAST(station_id AS BIGINT) AS id, last_updated, fetch_id, lat, lon, capacity
    FROM entries
    WHERE last_updated IS NOT NULL AND lon IS DISTINCT FROM 0 AND regexp_full_match(station_id, '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY id, last_updated ORDER BY fetch_id DESC, entry_no DESC) = 1
    UNION ALL
    SELECT station_id, -1e300, NULL, lat, lon, capacity FROM stations
)
SELECT trip_id,
    o.fetch_id AS origin_fetch_id, o.lat AS origin_lat, o.lon AS origin_lon, o.capacity AS origin_capacity,
    d.fetch_id AS dest_fetch_id, d.lat AS dest_lat, d.lon AS dest_lon, d.capacity AS dest_capacity
FROM (
    SELECT DISTINCT trip_id, origin_id, dest_id, epoch(started_at) AS started, epoch(ended_at) AS ended FROM bike_trips
)
ASOF LEFT JOIN versions o ON o.id = origin_id AND started >= o.last_updated
ASOF LEFT JOIN versions d ON d.id = dest_id AND ended >= d.last_updated
