-- The (max, min, mean) starting centroids of each song measure.
WITH tracks AS (
    SELECT track_id, coalesce(CASE WHEN isnan(CAST(any_value(loudness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(loudness) AS DOUBLE) END, 0) AS loudness, coalesce(CASE WHEN isnan(CAST(any_value(duration) AS DOUBLE)) THEN 0 ELSE CAST(any_value(duration) AS DOUBLE) END, 0) AS duration, coalesce(CASE WHEN isnan(CAST(any_value(tempo) AS DOUBLE)) THEN 0 ELSE CAST(any_value(tempo) AS DOUBLE) END, 0) AS tempo, coalesce(CASE WHEN isnan(CAST(any_value(song_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(song_hotness) AS DOUBLE) END, 0) AS song_hotness, coalesce(CASE WHEN isnan(CAST(any_value(artist_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(artist_hotness) AS DOUBLE) END, 0) AS artist_hotness
    FROM song_info GROUP BY track_id
),
long AS (SELECT 'loudness' AS measure, loudness AS x FROM tracks
UNION ALL SELECT 'duration' AS measure, duration AS x FROM tracks
UNION ALL SELECT 'tempo' AS measure, tempo AS x FROM tracks
UNION ALL SELECT 'song_hotness' AS measure, song_hotness AS x FROM tracks)
SELECT measure, CAST(c.cluster_id AS INTEGER) AS cluster_id,
       CASE c.cluster_id WHEN 0 THEN max(x) WHEN 1 THEN min(x) ELSE avg(x) END AS centroid
FROM long CROSS JOIN (SELECT unnest([0, 1, 2]) AS cluster_id) c
GROUP BY measure, c.cluster_id
