-- Distinct tracks per artist.
SELECT artist_id, count(*) AS n_tracks
FROM (SELECT track_id, any_value(artist_id) AS artist_id FROM song_info GROUP BY track_id)
GROUP BY artist_id
