-- Trips between stations as weighted links with node numbers.
WITH links AS (
    SELECT origin_id, dest_id, count(DISTINCT trip_id) AS trips,
        row_number() OVER (ORDER BY origin_id, dest_id) AS place
    FROM bike_trips
    WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL
    GROUP BY origin_id, dest_id
)
SELECT origin_id, dest_id, trips,
    dense_rank() OVER (ORDER BY origin_id) - 1 AS source_node,
    count(DISTINCT origin_id) OVER () + dense_rank() OVER (ORDER BY first_place) - 1 AS target_node
FROM (SELECT *, min(place) OVER (PARTITION BY dest_id) AS first_place FROM links)
