-- 2-D k-means on (song hotness, artist hotness) from seeds (0,0), (0.5,0.5), (1,1); tiers by ascending mean x + mean y.
WITH RECURSIVE tracks AS (
    SELECT track_id, coalesce(CASE WHEN isnan(CAST(any_value(loudness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(loudness) AS DOUBLE) END, 0) AS loudness, coalesce(CASE WHEN isnan(CAST(any_value(duration) AS DOUBLE)) THEN 0 ELSE CAST(any_value(duration) AS DOUBLE) END, 0) AS duration, coalesce(CASE WHEN isnan(CAST(any_value(tempo) AS DOUBLE)) THEN 0 ELSE CAST(any_value(tempo) AS DOUBLE) END, 0) AS tempo, coalesce(CASE WHEN isnan(CAST(any_value(song_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(song_hotness) AS DOUBLE) END, 0) AS song_hotness, coalesce(CASE WHEN isnan(CAST(any_value(artist_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(artist_hotness) AS DOUBLE) END, 0) AS artist_hotness
    FROM song_info GROUP BY track_id
),
pts AS (SELECT track_id, song_hotness AS x, artist_hotness AS y FROM tracks),
it(i, cx0, cy0, cx1, cy1, cx2, cy2) AS (
    SELECT 1, 0.0::DOUBLE, 0.0::DOUBLE, 0.5::DOUBLE, 0.5::DOUBLE, 1.0::DOUBLE, 1.0::DOUBLE
    UNION ALL
    SELECT i + 1,
           coalesce(avg(x) FILTER (WHERE cid = 0), 0), coalesce(avg(y) FILTER (WHERE cid = 0), 0),
           coalesce(avg(x) FILTER (WHERE cid = 1), 0), coalesce(avg(y) FILTER (WHERE cid = 1), 0),
           coalesce(avg(x) FILTER (WHERE cid = 2), 0), coalesce(avg(y) FILTER (WHERE cid = 2), 0)
    FROM (SELECT i, x, y, CASE WHEN sqrt(pow(x - cx0, 2) + pow(y - cy0, 2)) <= sqrt(pow(x - cx1, 2) + pow(y - cy1, 2)) AND sqrt(pow(x - cx0, 2) + pow(y - cy0, 2)) <= sqrt(pow(x - cx2, 2) + pow(y - cy2, 2)) THEN 0 WHEN sqrt(pow(x - cx1, 2) + pow(y - cy1, 2)) <= sqrt(pow(x - cx2, 2) + pow(y - cy2, 2)) THEN 1 ELSE 2 END AS cid FROM it, pts) a
    WHERE i < 10
    GROUP BY i
),
lab AS (SELECT track_id, x, y, CASE WHEN sqrt(pow(x - cx0, 2) + pow(y - cy0, 2)) <= sqrt(pow(x - cx1, 2) + pow(y - cy1, 2)) AND sqrt(pow(x - cx0, 2) + pow(y - cy0, 2)) <= sqrt(pow(x - cx2, 2) + pow(y - cy2, 2)) THEN 0 WHEN sqrt(pow(x - cx1, 2) + pow(y - cy1, 2)) <= sqrt(pow(x - cx2, 2) + pow(y - cy2, 2)) THEN 1 ELSE 2 END AS cluster_id FROM pts, (SELECT * FROM it WHERE i = 10) f),
rk AS (SELECT cluster_id, row_number() OVER (ORDER BY avg(x) + avg(y), cluster_id) AS r FROM lab GROUP BY cluster_id),
comb AS (SELECT track_id, x, y, CAST(cluster_id AS INTEGER) AS cluster_id, ['Cool', 'Mild', 'Hot'][r] AS tier FROM lab JOIN rk USING (cluster_id))
SELECT track_id, x, y, cluster_id, tier FROM comb
