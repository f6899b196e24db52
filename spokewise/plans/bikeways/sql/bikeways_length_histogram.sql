-- Segments in 30 equal bins of length from 0 to 5 km.
SELECT CAST(i AS INTEGER) AS bin_no, i / 6 AS km_from, (i + 1) / 6 AS km_to, count(id_tramo) AS segments
FROM range(30) AS bins(i)
LEFT JOIN bikeways ON long_km >= i / 6 AND (long_km < (i + 1) / 6 OR (i = 29 AND long_km = 5))
GROUP BY i
