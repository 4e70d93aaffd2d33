-- Ordered pairs of distinct songs whose durations differ by at most 0.001.
WITH pts AS (
    SELECT track_id, coalesce(CASE WHEN isnan(CAST(any_value(duration) AS DOUBLE)) THEN 0 ELSE CAST(any_value(duration) AS DOUBLE) END, 0) AS x FROM song_info GROUP BY track_id
)
SELECT a.track_id AS left_id, b.track_id AS right_id, abs(a.x - b.x) AS distance
FROM pts a JOIN pts b ON b.x BETWEEN a.x - 0.001 AND a.x + 0.001
WHERE a.track_id <> b.track_id AND abs(a.x - b.x) <= 0.001
