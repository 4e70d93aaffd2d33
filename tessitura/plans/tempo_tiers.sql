-- Tempo tiers: ten assignments of 1-D k-means from (max, min, mean) seeds, one point per distinct track, tiers named by ascending member mean.
WITH RECURSIVE tracks AS (
    SELECT track_id, coalesce(CASE WHEN isnan(CAST(any_value(loudness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(loudness) AS DOUBLE) END, 0) AS loudness, coalesce(CASE WHEN isnan(CAST(any_value(duration) AS DOUBLE)) THEN 0 ELSE CAST(any_value(duration) AS DOUBLE) END, 0) AS duration, coalesce(CASE WHEN isnan(CAST(any_value(tempo) AS DOUBLE)) THEN 0 ELSE CAST(any_value(tempo) AS DOUBLE) END, 0) AS tempo, coalesce(CASE WHEN isnan(CAST(any_value(song_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(song_hotness) AS DOUBLE) END, 0) AS song_hotness, coalesce(CASE WHEN isnan(CAST(any_value(artist_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(artist_hotness) AS DOUBLE) END, 0) AS artist_hotness
    FROM song_info GROUP BY track_id
),
it_tempo(i, c0, c1, c2) AS (
    SELECT 1, max(tempo), min(tempo), avg(tempo) FROM tracks
    UNION ALL
    SELECT i + 1,
           coalesce(avg(x) FILTER (WHERE cid = 0), 0),
           coalesce(avg(x) FILTER (WHERE cid = 1), 0),
           coalesce(avg(x) FILTER (WHERE cid = 2), 0)
    FROM (SELECT i, tempo AS x, CASE WHEN abs(tempo - c0) <= abs(tempo - c1) AND abs(tempo - c0) <= abs(tempo - c2) THEN 0 WHEN abs(tempo - c1) <= abs(tempo - c2) THEN 1 ELSE 2 END AS cid FROM it_tempo, tracks) a
    WHERE i < 10
    GROUP BY i
),
lab_tempo AS (
    SELECT track_id, tempo AS x, CASE WHEN abs(tempo - c0) <= abs(tempo - c1) AND abs(tempo - c0) <= abs(tempo - c2) THEN 0 WHEN abs(tempo - c1) <= abs(tempo - c2) THEN 1 ELSE 2 END AS cluster_id
    FROM tracks, (SELECT * FROM it_tempo WHERE i = 10) f
),
rk_tempo AS (
    SELECT cluster_id, row_number() OVER (ORDER BY avg(x), cluster_id) AS r
    FROM lab_tempo GROUP BY cluster_id
),
tempo_t AS (
    SELECT track_id, x, CAST(cluster_id AS INTEGER) AS cluster_id, ['Slow', 'Medium', 'Fast'][r] AS tier
    FROM lab_tempo JOIN rk_tempo USING (cluster_id)
)
SELECT track_id, x, cluster_id, tier FROM tempo_t
