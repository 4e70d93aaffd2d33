-- Artists per tag and the mean of its non-null, non-NaN weights.
SELECT term, count(DISTINCT artist_id) AS n_artists,
       avg(CASE WHEN isnan(CAST(term_weight AS DOUBLE)) THEN NULL ELSE CAST(term_weight AS DOUBLE) END) AS mean_weight
FROM artist_terms WHERE term IS NOT NULL GROUP BY term
