-- Stored plus delivered edges with multiplicity; a file delivered again adds nothing.
WITH firsts AS (
    SELECT file_name, arg_min(batch_id, (first_received_at, batch_id)) AS batch_id
    FROM (SELECT batch_id, any_value(file_name) AS file_name, min(received_at) AS first_received_at FROM song_deliveries GROUP BY batch_id)
    GROUP BY file_name
),
delivered AS (SELECT batch_id,
       coalesce(f[1], '') AS artist_id,
       coalesce(f[2], '') AS similar_artist_id
FROM (SELECT *, string_split(line, ';') AS f FROM song_deliveries
      WHERE split_part(file_name, '-', 1) = 'similar_artists' AND line_no <> 1 AND line <> '')),
edges AS (
    SELECT artist_id, similar_artist_id FROM similar_artists
    UNION ALL
    SELECT artist_id, similar_artist_id FROM delivered WHERE batch_id IN (SELECT batch_id FROM firsts) AND artist_id <> '' AND similar_artist_id <> ''
)
SELECT artist_id, similar_artist_id, count(*) AS n_edges FROM edges GROUP BY 1, 2
