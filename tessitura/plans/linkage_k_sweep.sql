-- Sizes and ranges of single-linkage duration clusters for k = 2..10.
WITH pts AS (
    SELECT track_id, coalesce(CASE WHEN isnan(CAST(any_value(duration) AS DOUBLE)) THEN 0 ELSE CAST(any_value(duration) AS DOUBLE) END, 0) AS x FROM song_info GROUP BY track_id
),
srt AS (
    SELECT track_id, x, row_number() OVER w AS pos, lag(x) OVER w AS lx, lag(track_id) OVER w AS lid
    FROM pts WINDOW w AS (ORDER BY x, track_id)
),
ranked AS (SELECT pos, row_number() OVER (ORDER BY x - lx DESC, lx DESC, lid DESC) AS r FROM srt WHERE lx IS NOT NULL),
ks AS (SELECT unnest(range(2, 11)) AS k),
cut AS (SELECT ks.k, s.*, CASE WHEN r.r <= ks.k - 1 THEN 1 ELSE 0 END AS opened FROM srt s LEFT JOIN ranked r USING (pos) CROSS JOIN ks),
seg AS (SELECT k, track_id, x, sum(opened) OVER (PARTITION BY k ORDER BY pos) AS g FROM cut),
lab AS (SELECT k, track_id, x, min(track_id) OVER (PARTITION BY k, g) AS cluster_id FROM seg)
SELECT CAST(k AS INTEGER) AS k, cluster_id, count(*) AS n, min(x) AS min_x, max(x) AS max_x FROM lab GROUP BY k, cluster_id
