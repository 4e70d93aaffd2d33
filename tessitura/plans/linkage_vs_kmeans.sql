-- Songs per (loudness tier, three-way single-linkage loudness cluster).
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
)
, srt AS (
    SELECT track_id, x, x - lag(x) OVER (ORDER BY x, track_id) AS w,
           lag(x) OVER (ORDER BY x, track_id) AS lx, lag(track_id) OVER (ORDER BY x, track_id) AS lid,
           row_number() OVER (ORDER BY x, track_id) AS pos
    FROM loudness_t
),
ranked AS (SELECT pos, row_number() OVER (ORDER BY w DESC, lx DESC, lid DESC) AS r FROM srt WHERE w IS NOT NULL),
cut AS (SELECT s.*, CASE WHEN r.r <= 2 THEN 1 ELSE 0 END AS opened FROM srt s LEFT JOIN ranked r USING (pos)),
seg AS (SELECT track_id, sum(opened) OVER (ORDER BY pos) AS g FROM cut),
named AS (SELECT track_id, min(track_id) OVER (PARTITION BY g) AS linkage_cluster FROM seg)
SELECT l.tier, n.linkage_cluster, count(*) AS n FROM loudness_t l JOIN named n USING (track_id) GROUP BY 1, 2
