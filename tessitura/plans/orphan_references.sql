-- Artist references in tags and edges that name no artist with a song.
WITH known AS (SELECT DISTINCT artist_id FROM song_info),
refs AS (
    SELECT 'artist_terms' AS source, 'artist_id' AS "column", artist_id AS id FROM artist_terms
    UNION ALL SELECT 'similar_artists', 'artist_id', artist_id FROM similar_artists
    UNION ALL SELECT 'similar_artists', 'similar_artist_id', similar_artist_id FROM similar_artists
)
SELECT source, "column", count(*) FILTER (WHERE k.artist_id IS NULL) AS n_rows,
       count(DISTINCT id) FILTER (WHERE k.artist_id IS NULL) AS n_ids
FROM refs LEFT JOIN known k ON k.artist_id = refs.id
GROUP BY source, "column"
