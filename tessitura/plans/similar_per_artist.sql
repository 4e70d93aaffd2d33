-- Out-degree per artist, repeated edges and self-loops included.
SELECT artist_id, count(*) AS n_similar FROM similar_artists GROUP BY artist_id
