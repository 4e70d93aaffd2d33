-- The pair of distinct songs with the closest durations, ties by left id then right id.
WITH pts AS (
    SELECT track_id, coalesce(CASE WHEN isnan(CAST(any_value(duration) AS DOUBLE)) THEN 0 ELSE CAST(any_value(duration) AS DOUBLE) END, 0) AS x FROM song_info GROUP BY track_id
),
srt AS (
    SELECT track_id, x, row_number() OVER w AS pos, lag(x) OVER w AS lx, lag(track_id) OVER w AS lid
    FROM pts WINDOW w AS (ORDER BY x, track_id)
),
d AS (SELECT min(x - lx) AS d FROM srt WHERE lx IS NOT NULL)
SELECT a.track_id AS left_id, b.track_id AS right_id, abs(a.x - b.x) AS distance
FROM pts a JOIN pts b ON b.x BETWEEN a.x - (SELECT d FROM d) AND a.x + (SELECT d FROM d)
WHERE a.track_id < b.track_id AND abs(a.x - b.x) = (SELECT d FROM d)
ORDER BY left_id, right_id LIMIT 1
