-- One assignment from the (max, min, mean) seeds per measure: member counts and new centroids.
WITH tracks AS (
    SELECT track_id, coalesce(CASE WHEN isnan(CAST(any_value(loudness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(loudness) AS DOUBLE) END, 0) AS loudness, coalesce(CASE WHEN isnan(CAST(any_value(duration) AS DOUBLE)) THEN 0 ELSE CAST(any_value(duration) AS DOUBLE) END, 0) AS duration, coalesce(CASE WHEN isnan(CAST(any_value(tempo) AS DOUBLE)) THEN 0 ELSE CAST(any_value(tempo) AS DOUBLE) END, 0) AS tempo, coalesce(CASE WHEN isnan(CAST(any_value(song_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(song_hotness) AS DOUBLE) END, 0) AS song_hotness, coalesce(CASE WHEN isnan(CAST(any_value(artist_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(artist_hotness) AS DOUBLE) END, 0) AS artist_hotness
    FROM song_info GROUP BY track_id
),
long AS (SELECT 'loudness' AS measure, loudness AS x FROM tracks
UNION ALL SELECT 'duration' AS measure, duration AS x FROM tracks
UNION ALL SELECT 'tempo' AS measure, tempo AS x FROM tracks
UNION ALL SELECT 'song_hotness' AS measure, song_hotness AS x FROM tracks),
seeds AS (SELECT measure, max(x) AS c0, min(x) AS c1, avg(x) AS c2 FROM long GROUP BY measure),
lab AS (SELECT measure, x, CASE WHEN abs(x - c0) <= abs(x - c1) AND abs(x - c0) <= abs(x - c2) THEN 0 WHEN abs(x - c1) <= abs(x - c2) THEN 1 ELSE 2 END AS cid FROM long JOIN seeds USING (measure))
SELECT s.measure, CAST(c.cluster_id AS INTEGER) AS cluster_id, count(l.x) AS n, coalesce(avg(l.x), 0) AS centroid
FROM seeds s CROSS JOIN (SELECT unnest([0, 1, 2]) AS cluster_id) c
LEFT JOIN lab l ON l.measure = s.measure AND l.cid = c.cluster_id
GROUP BY s.measure, c.cluster_id
