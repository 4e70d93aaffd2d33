-- Every non-header delivered line that breaks its kind's format, with the first matching reason.
WITH l AS (
    SELECT batch_id, line_no, file_name, split_part(file_name, '-', 1) AS kind, line, string_split(line, ';') AS f, produced_at, received_at
    FROM song_deliveries WHERE line_no <> 1
),
r AS (
    SELECT *, CASE kind WHEN 'song_info' THEN 27 WHEN 'artist_terms' THEN 4 WHEN 'similar_artists' THEN 2 END AS expected,
           CASE WHEN line = '' THEN 'empty'
                WHEN len(f) < CASE kind WHEN 'song_info' THEN 27 WHEN 'artist_terms' THEN 4 WHEN 'similar_artists' THEN 2 END THEN 'short'
                WHEN len(f) > CASE kind WHEN 'song_info' THEN 27 WHEN 'artist_terms' THEN 4 WHEN 'similar_artists' THEN 2 END THEN 'long'
                WHEN trim(coalesce(f[1], '')) = '' OR (kind = 'song_info' AND trim(coalesce(f[17], '')) = '') THEN 'missing_id'
           END AS reason
    FROM l
)
SELECT batch_id, line_no, file_name, kind, reason, CAST(len(f) AS INTEGER) AS n_fields FROM r WHERE reason IS NOT NULL
