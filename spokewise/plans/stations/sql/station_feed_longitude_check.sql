-- Statistics of the fetched longitudes with and without the placeholders at 0.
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
longitudes AS (
    SELECT 'as_fetched' AS chosen, lon AS x FROM entries WHERE lon IS NOT NULL
    UNION ALL SELECT 'without_placeholders', lon FROM entries WHERE lon <> 0
)
SELECT chosen AS entries, count(*) AS n, avg(x) AS mean_lon, stddev_samp(x) AS std_lon, min(x) AS min_lon,
    quantile_cont(x, 0.25) AS q1_lon, quantile_cont(x, 0.5) AS median_lon, quantile_cont(x, 0.75) AS q3_lon,
    max(x) AS max_lon
FROM longitudes
GROUP BY chosen
