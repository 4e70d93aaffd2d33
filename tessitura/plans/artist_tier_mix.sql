-- Per artist, songs in the Cool, Mild and Hot hotness tiers and the hot share.
WITH RECURSIVE tracks AS (
    SELECT track_id, any_value(artist_id) AS artist_id, coalesce(CASE WHEN isnan(CAST(any_value(loudness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(loudness) AS DOUBLE) END, 0) AS loudness, coalesce(CASE WHEN isnan(CAST(any_value(duration) AS DOUBLE)) THEN 0 ELSE CAST(any_value(duration) AS DOUBLE) END, 0) AS duration, coalesce(CASE WHEN isnan(CAST(any_value(tempo) AS DOUBLE)) THEN 0 ELSE CAST(any_value(tempo) AS DOUBLE) END, 0) AS tempo, coalesce(CASE WHEN isnan(CAST(any_value(song_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(song_hotness) AS DOUBLE) END, 0) AS song_hotness, coalesce(CASE WHEN isnan(CAST(any_value(artist_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(artist_hotness) AS DOUBLE) END, 0) AS artist_hotness
    FROM song_info GROUP BY track_id
),
it_hotness(i, c0, c1, c2) AS (
    SELECT 1, max(song_hotness), min(song_hotness), avg(song_hotness) FROM tracks
    UNION ALL
    SELECT i + 1,
           coalesce(avg(x) FILTER (WHERE cid = 0), 0),
           coalesce(avg(x) FILTER (WHERE cid = 1), 0),
           coalesce(avg(x) FILTER (WHERE cid = 2), 0)
    FROM (SELECT i, song_hotness AS x, CASE WHEN abs(song_hotness - c0) <= abs(song_hotness - c1) AND abs(song_hotness - c0) <= abs(song_hotness - c2) THEN 0 WHEN abs(song_hotness - c1) <= abs(song_hotness - c2) THEN 1 ELSE 2 END AS cid FROM it_hotness, tracks) a
    WHERE i < 10
    GROUP BY i
),
lab_hotness AS (
    SELECT track_id, song_hotness AS x, CASE WHEN abs(song_hotness - c0) <= abs(song_hotness - c1) AND abs(song_hotness - c0) <= abs(song_hotness - c2) THEN 0 WHEN abs(song_hotness - c1) <= abs(song_hotness - c2) THEN 1 ELSE 2 END AS cluster_id
    FROM tracks, (SELECT * FROM it_hotness WHERE i = 10) f
),
rk_hotness AS (
    SELECT cluster_id, row_number() OVER (ORDER BY avg(x), cluster_id) AS r
    FROM lab_hotness GROUP BY cluster_id
),
hotness_t AS (
    SELECT track_id, x, CAST(cluster_id AS INTEGER) AS cluster_id, ['Cool', 'Mild', 'Hot'][r] AS tier
    FROM lab_hotness JOIN rk_hotness USING (cluster_id)
)
SELECT artist_id, count(*) AS n_tracks,
       count(*) FILTER (WHERE tier = 'Cool') AS n_cool,
       count(*) FILTER (WHERE tier = 'Mild') AS n_mild,
       count(*) FILTER (WHERE tier = 'Hot') AS n_hot,
       count(*) FILTER (WHERE tier = 'Hot') / count(*) AS hot_share
FROM hotness_t JOIN tracks USING (track_id)
GROUP BY artist_id
