-- Delivered similarity lines as directed edges.
SELECT batch_id, line_no,
       coalesce(f[1], '') AS artist_id,
       coalesce(f[2], '') AS similar_artist_id
FROM (SELECT *, string_split(line, ';') AS f FROM song_deliveries
      WHERE split_part(file_name, '-', 1) = 'similar_artists' AND line_no <> 1 AND line <> '')
