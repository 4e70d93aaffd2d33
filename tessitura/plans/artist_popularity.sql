-- Popularity = distinct tracks x out-degree x mean familiarity, for artists with both.
WITH tracks AS (
    SELECT track_id, any_value(artist_id) AS artist_id,
           coalesce(CASE WHEN isnan(CAST(any_value(artist_familiarity) AS DOUBLE)) THEN 0 ELSE CAST(any_value(artist_familiarity) AS DOUBLE) END, 0) AS fam
    FROM song_info GROUP BY track_id
),
stats AS (SELECT artist_id, count(*) AS n_tracks, avg(fam) AS mean_familiarity FROM tracks GROUP BY artist_id),
deg AS (SELECT artist_id, count(*) AS n_similar FROM similar_artists GROUP BY artist_id),
pop AS (
    SELECT artist_id, n_tracks, n_similar, mean_familiarity,
           CAST(n_tracks AS DOUBLE) * CAST(n_similar AS DOUBLE) * mean_familiarity AS popularity
    FROM stats JOIN deg USING (artist_id)
),
top AS (
    SELECT artist_id, popularity, row_number() OVER (ORDER BY popularity DESC, artist_id) AS rank FROM pop
    QUALIFY rank <= 30
),
ts AS (
    SELECT artist_id, list_sort(list(DISTINCT term)) AS terms FROM artist_terms WHERE term IS NOT NULL GROUP BY artist_id
),
seeds AS (
    SELECT CAST(row_number() OVER (ORDER BY rank) - 1 AS INTEGER) AS cluster_id, artist_id, terms
    FROM top JOIN ts USING (artist_id)
)
SELECT artist_id, n_tracks, n_similar, mean_familiarity, popularity FROM pop
