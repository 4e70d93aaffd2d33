-- Each tagged artist's cluster in the tenth assignment and tags shared with that centroid.
WITH RECURSIVE tracks AS (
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
),
it(i, cluster_id, terms, n_members) AS (
    SELECT 0, cluster_id, terms, CAST(0 AS BIGINT) FROM seeds
    UNION ALL
    SELECT i + 1, cluster_id,
           CASE WHEN count(*) FILTER (WHERE best) = 0 THEN any_value(cterms)
                WHEN count(*) FILTER (WHERE best) = 1 THEN arg_min(aterms, artist_id) FILTER (WHERE best)
                ELSE list_sort(list_intersect(any_value(cterms), arg_min(aterms, artist_id) FILTER (WHERE best))) END,
           count(*) FILTER (WHERE best)
    FROM (
        SELECT i, c.cluster_id, c.terms AS cterms, a.artist_id, a.terms AS aterms,
               row_number() OVER (PARTITION BY i, a.artist_id ORDER BY len(list_intersect(a.terms, c.terms)) DESC, c.cluster_id) = 1 AS best
        FROM it c, ts a
    ) x
    WHERE i < 10
    GROUP BY i, cluster_id
)
SELECT a.artist_id, c.cluster_id, CAST(len(list_intersect(a.terms, c.terms)) AS INTEGER) AS shared
FROM ts a CROSS JOIN (SELECT * FROM it WHERE i = 9) c
QUALIFY row_number() OVER (PARTITION BY a.artist_id ORDER BY len(list_intersect(a.terms, c.terms)) DESC, c.cluster_id) = 1
