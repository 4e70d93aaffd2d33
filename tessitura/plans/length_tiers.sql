-- Length tiers: ten assignments of 1-D k-means from (max, min, mean) seeds, one point per distinct track, tiers named by ascending member mean.
WITH RECURSIVE tracks AS (
    SELECT track_id, coalesce(CASE WHEN isnan(CAST(any_value(loudness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(loudness) AS DOUBLE) END, 0) AS loudness, coalesce(CASE WHEN isnan(CAST(any_value(duration) AS DOUBLE)) THEN 0 ELSE CAST(any_value(duration) AS DOUBLE) END, 0) AS duration, coalesce(CASE WHEN isnan(CAST(any_value(tempo) AS DOUBLE)) THEN 0 ELSE CAST(any_value(tempo) AS DOUBLE) END, 0) AS tempo, coalesce(CASE WHEN isnan(CAST(any_value(song_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(song_hotness) AS DOUBLE) END, 0) AS song_hotness, coalesce(CASE WHEN isnan(CAST(any_value(artist_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(artist_hotness) AS DOUBLE) END, 0) AS artist_hotness
    FROM song_info GROUP BY track_id
),
it_length(i, c0, c1, c2) AS (
    SELECT 1, max(duration), min(duration), avg(duration) FROM tracks
    UNION ALL
    SELECT i + 1,
           coalesce(avg(x) FILTER (WHERE cid = 0), 0),
           coalesce(avg(x) FILTER (WHERE cid = 1), 0),
           coalesce(avg(x) FILTER (WHERE cid = 2), 0)
    FROM (SELECT i, duration AS x, CASE WHEN abs(duration - c0) <= abs(duration - c1) AND abs(duration - c0) <= abs(duration - c2) THEN 0 WHEN abs(duration - c1) <= abs(duration - c2) THEN 1 ELSE 2 END AS cid FROM it_length, tracks) a
    WHERE i < 10
    GROUP BY i
),
lab_length AS (
    SELECT track_id, duration AS x, CASE WHEN abs(duration - c0) <= abs(duration - c1) AND abs(duration - c0) <= abs(duration - c2) THEN 0 WHEN abs(duration - c1) <= abs(duration - c2) THEN 1 ELSE 2 END AS cluster_id
    FROM tracks, (SELECT * FROM it_length WHERE i = 10) f
),
rk_length AS (
    SELECT cluster_id, row_number() OVER (ORDER BY avg(x), cluster_id) AS r
    FROM lab_length GROUP BY cluster_id
),
length_t AS (
    SELECT track_id, x, CAST(cluster_id AS INTEGER) AS cluster_id, ['Short', 'Medium', 'Long'][r] AS tier
    FROM lab_length JOIN rk_length USING (cluster_id)
)
SELECT track_id, x, cluster_id, tier FROM length_t
