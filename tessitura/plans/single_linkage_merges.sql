-- Single linkage of songs by loudness after min(100, n - 1) merges of the narrowest gaps.
WITH pts AS (
    SELECT track_id, coalesce(CASE WHEN isnan(CAST(any_value(loudness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(loudness) AS DOUBLE) END, 0) AS x FROM song_info GROUP BY track_id
),
srt AS (
    SELECT track_id, x, row_number() OVER w AS pos, lag(x) OVER w AS lx, lag(track_id) OVER w AS lid
    FROM pts WINDOW w AS (ORDER BY x, track_id)
),
ranked AS (SELECT pos, row_number() OVER (ORDER BY x - lx, lx, lid) AS r FROM srt WHERE lx IS NOT NULL),
m AS (SELECT least(100, count(*) - 1) AS m FROM pts),
cut AS (SELECT s.*, CASE WHEN s.lx IS NULL OR r.r <= m.m THEN 0 ELSE 1 END AS opened FROM srt s LEFT JOIN ranked r USING (pos), m),
seg AS (SELECT track_id, x, sum(opened) OVER (ORDER BY pos) AS g FROM cut)
SELECT track_id, x, min(track_id) OVER (PARTITION BY g) AS cluster_id FROM seg
