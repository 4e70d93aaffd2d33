-- Songs per cluster id 0-2 of each tier job, empty clusters included.
WITH RECURSIVE tracks AS (
    SELECT track_id, coalesce(CASE WHEN isnan(CAST(any_value(loudness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(loudness) AS DOUBLE) END, 0) AS loudness, coalesce(CASE WHEN isnan(CAST(any_value(duration) AS DOUBLE)) THEN 0 ELSE CAST(any_value(duration) AS DOUBLE) END, 0) AS duration, coalesce(CASE WHEN isnan(CAST(any_value(tempo) AS DOUBLE)) THEN 0 ELSE CAST(any_value(tempo) AS DOUBLE) END, 0) AS tempo, coalesce(CASE WHEN isnan(CAST(any_value(song_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(song_hotness) AS DOUBLE) END, 0) AS song_hotness, coalesce(CASE WHEN isnan(CAST(any_value(artist_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(artist_hotness) AS DOUBLE) END, 0) AS artist_hotness
    FROM song_info GROUP BY track_id
),
it_loudness(i, c0, c1, c2) AS (
    SELECT 1, max(loudness), min(loudness), avg(loudness) FROM tracks
    UNION ALL
    SELECT i + 1,
           coalesce(avg(x) FILTER (WHERE cid = 0), 0),
           coalesce(avg(x) FILTER (WHERE cid = 1), 0),
           coalesce(avg(x) FILTER (WHERE cid = 2), 0)
    FROM (SELECT i, loudness AS x, CASE WHEN abs(loudness - c0) <= abs(loudness - c1) AND abs(loudness - c0) <= abs(loudness - c2) THEN 0 WHEN abs(loudness - c1) <= abs(loudness - c2) THEN 1 ELSE 2 END AS cid FROM it_loudness, tracks) a
    WHERE i < 10
    GROUP BY i
),
lab_loudness AS (
    SELECT track_id, loudness AS x, CASE WHEN abs(loudness - c0) <= abs(loudness - c1) AND abs(loudness - c0) <= abs(loudness - c2) THEN 0 WHEN abs(loudness - c1) <= abs(loudness - c2) THEN 1 ELSE 2 END AS cluster_id
    FROM tracks, (SELECT * FROM it_loudness WHERE i = 10) f
),
rk_loudness AS (
    SELECT cluster_id, row_number() OVER (ORDER BY avg(x), cluster_id) AS r
    FROM lab_loudness GROUP BY cluster_id
),
loudness_t AS (
    SELECT track_id, x, CAST(cluster_id AS INTEGER) AS cluster_id, ['Quiet', 'Medium', 'Loud'][r] AS tier
    FROM lab_loudness JOIN rk_loudness USING (cluster_id)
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
),
allt AS (SELECT 'loudness' AS job, * FROM loudness_t
UNION ALL SELECT 'length' AS job, * FROM length_t
UNION ALL SELECT 'tempo' AS job, * FROM tempo_t
UNION ALL SELECT 'hotness' AS job, * FROM hotness_t)
SELECT j.job, CAST(c.cluster_id AS INTEGER) AS cluster_id, count(a.track_id) AS n
FROM (SELECT DISTINCT job FROM allt) j CROSS JOIN (SELECT unnest([0, 1, 2]) AS cluster_id) c
LEFT JOIN allt a ON a.job = j.job AND a.cluster_id = c.cluster_id
GROUP BY j.job, c.cluster_id
