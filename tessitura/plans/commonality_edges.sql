-- Undirected similar-artist pairs without self-loops, weighted by shared distinct tags.
WITH ts AS (SELECT artist_id, list(DISTINCT term) AS terms FROM artist_terms WHERE term IS NOT NULL GROUP BY artist_id),
pairs AS (
    SELECT DISTINCT least(artist_id, similar_artist_id) AS artist_a, greatest(artist_id, similar_artist_id) AS artist_b
    FROM similar_artists WHERE artist_id <> similar_artist_id
)
SELECT artist_a, artist_b, CAST(len(list_intersect(coalesce(a.terms, []), coalesce(b.terms, []))) AS INTEGER) AS weight
FROM pairs LEFT JOIN ts a ON a.artist_id = artist_a LEFT JOIN ts b ON b.artist_id = artist_b
