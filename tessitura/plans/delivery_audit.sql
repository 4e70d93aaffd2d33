-- Per delivered batch: lines, irregular lines, lag in whole seconds and whether the file came before.
WITH l AS (
    SELECT batch_id, line_no, file_name, split_part(file_name, '-', 1) AS kind, line, string_split(line, ';') AS f, produced_at, received_at
    FROM song_deliveries
),
r AS (
    SELECT *, CASE kind WHEN 'song_info' THEN 27 WHEN 'artist_terms' THEN 4 WHEN 'similar_artists' THEN 2 END AS expected,
           CASE WHEN line = '' THEN 'empty'
                WHEN len(f) < CASE kind WHEN 'song_info' THEN 27 WHEN 'artist_terms' THEN 4 WHEN 'similar_artists' THEN 2 END THEN 'short'
                WHEN len(f) > CASE kind WHEN 'song_info' THEN 27 WHEN 'artist_terms' THEN 4 WHEN 'similar_artists' THEN 2 END THEN 'long'
                WHEN trim(coalesce(f[1], '')) = '' OR (kind = 'song_info' AND trim(coalesce(f[17], '')) = '') THEN 'missing_id'
           END AS reason
    FROM l
),
b AS (
    SELECT batch_id, any_value(file_name) AS file_name, any_value(kind) AS kind, count(*) AS n_lines,
           count(*) FILTER (WHERE reason IS NOT NULL AND line_no <> 1) AS n_irregular,
           min(produced_at) AS produced_at, min(received_at) AS first_received_at
    FROM r GROUP BY batch_id
)
SELECT batch_id, file_name, kind, n_lines, n_irregular, produced_at, first_received_at,
       CAST(floor((epoch_us(first_received_at) - epoch_us(produced_at)) / 1000000) AS BIGINT) AS lag_seconds,
       row_number() OVER (PARTITION BY file_name ORDER BY first_received_at, batch_id) > 1 AS "repeat"
FROM b
