-- Loudness k-means from (max, min, mean) seeds until no point changes cluster (at most 100 assignments).
WITH RECURSIVE tracks AS (
    SELECT track_id, coalesce(CASE WHEN isnan(CAST(any_value(loudness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(loudness) AS DOUBLE) END, 0) AS loudness, coalesce(CASE WHEN isnan(CAST(any_value(duration) AS DOUBLE)) THEN 0 ELSE CAST(any_value(duration) AS DOUBLE) END, 0) AS duration, coalesce(CASE WHEN isnan(CAST(any_value(tempo) AS DOUBLE)) THEN 0 ELSE CAST(any_value(tempo) AS DOUBLE) END, 0) AS tempo, coalesce(CASE WHEN isnan(CAST(any_value(song_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(song_hotness) AS DOUBLE) END, 0) AS song_hotness, coalesce(CASE WHEN isnan(CAST(any_value(artist_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(artist_hotness) AS DOUBLE) END, 0) AS artist_hotness
    FROM song_info GROUP BY track_id
),
it(i, c0, c1, c2, p0, p1, p2, stable) AS (
    SELECT 1, max(loudness), min(loudness), avg(loudness), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, false FROM tracks
    UNION ALL
    SELECT i + 1,
           coalesce(avg(x) FILTER (WHERE cid = 0), 0), coalesce(avg(x) FILTER (WHERE cid = 1), 0), coalesce(avg(x) FILTER (WHERE cid = 2), 0),
           any_value(c0), any_value(c1), any_value(c2),
           false
    FROM (SELECT i, c0, c1, c2, p0, p1, p2, loudness AS x, CASE WHEN abs(loudness - c0) <= abs(loudness - c1) AND abs(loudness - c0) <= abs(loudness - c2) THEN 0 WHEN abs(loudness - c1) <= abs(loudness - c2) THEN 1 ELSE 2 END AS cid,
                 CASE WHEN p0 IS NULL THEN 1
                      WHEN (CASE WHEN abs(loudness - c0) <= abs(loudness - c1) AND abs(loudness - c0) <= abs(loudness - c2) THEN 0 WHEN abs(loudness - c1) <= abs(loudness - c2) THEN 1 ELSE 2 END) <> (CASE WHEN abs(loudness - p0) <= abs(loudness - p1) AND abs(loudness - p0) <= abs(loudness - p2) THEN 0 WHEN abs(loudness - p1) <= abs(loudness - p2) THEN 1 ELSE 2 END) THEN 1
                      ELSE 0 END AS changed
          FROM it, tracks WHERE NOT stable) a
    GROUP BY i
    HAVING i < 100 AND max(changed) = 1
),
last AS (SELECT * FROM it ORDER BY i DESC LIMIT 1),
lab AS (SELECT CASE WHEN abs(loudness - c0) <= abs(loudness - c1) AND abs(loudness - c0) <= abs(loudness - c2) THEN 0 WHEN abs(loudness - c1) <= abs(loudness - c2) THEN 1 ELSE 2 END AS cid FROM tracks, last)
SELECT CAST(c.cluster_id AS INTEGER) AS cluster_id, count(l.cid) AS n,
       CASE c.cluster_id WHEN 0 THEN any_value(last.c0) WHEN 1 THEN any_value(last.c1) ELSE any_value(last.c2) END AS centroid,
       CAST(any_value(last.i) AS INTEGER) AS passes
FROM (SELECT unnest([0, 1, 2]) AS cluster_id) c CROSS JOIN last
LEFT JOIN lab l ON l.cid = c.cluster_id
GROUP BY c.cluster_id
