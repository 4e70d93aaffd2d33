-- Members, size and range of each three-way single-linkage duration cluster.
WITH pts AS (
    SELECT track_id, coalesce(CASE WHEN isnan(CAST(any_value(duration) AS DOUBLE)) THEN 0 ELSE CAST(any_value(duration) AS DOUBLE) END, 0) AS x FROM song_info GROUP BY track_id
),
srt AS (
    SELECT track_id, x, row_number() OVER w AS pos, lag(x) OVER w AS lx, lag(track_id) OVER w AS lid
    FROM pts WINDOW w AS (ORDER BY x, track_id)
),
ranked AS (SELECT pos, row_number() OVER (ORDER BY x - lx DESC, lx DESC, lid DESC) AS r FROM srt WHERE lx IS NOT NULL),
cut AS (SELECT s.*, CASE WHEN r.r <= 2 THEN 1 ELSE 0 END AS opened FROM srt s LEFT JOIN ranked r USING (pos)),
seg AS (SELECT track_id, x, sum(opened) OVER (ORDER BY pos) AS g FROM cut),
lab AS (SELECT track_id, x, min(track_id) OVER (PARTITION BY g) AS cluster_id FROM seg)
SELECT cluster_id, count(*) AS n, list_sort(list(track_id)) AS members, min(x) AS min_x, max(x) AS max_x FROM lab GROUP BY cluster_id
