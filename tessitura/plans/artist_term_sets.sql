-- Each artist's sorted set of distinct non-null tags.
SELECT artist_id, list_sort(list(DISTINCT term)) AS terms, CAST(count(DISTINCT term) AS INTEGER) AS n_terms
FROM artist_terms WHERE term IS NOT NULL GROUP BY artist_id
