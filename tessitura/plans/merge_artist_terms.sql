-- Distinct (artist, tag) pairs with the newest delivered numbers, else stored ones with null as 0.
WITH delivered AS (SELECT produced_at, batch_id, line_no,
       coalesce(f[1], '') AS artist_id,
       coalesce(f[2], '') AS term,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[3], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[3], '')) AS FLOAT) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[3], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[3], '')) AS FLOAT) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[3], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[3], '')) AS FLOAT) END)) THEN CAST(0 AS FLOAT) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[3], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[3], '')) AS FLOAT) END) END AS term_freq,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[4], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[4], '')) AS FLOAT) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[4], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[4], '')) AS FLOAT) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[4], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[4], '')) AS FLOAT) END)) THEN CAST(0 AS FLOAT) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[4], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[4], '')) AS FLOAT) END) END AS term_weight
FROM (SELECT *, string_split(line, ';') AS f FROM song_deliveries
      WHERE split_part(file_name, '-', 1) = 'artist_terms' AND line_no <> 1 AND line <> '')),
versions AS (
    SELECT 0 AS priority, NULL::TIMESTAMPTZ AS produced_at, NULL::BIGINT AS batch_id, NULL::INTEGER AS line_no,
           artist_id, term, coalesce(term_freq, 0)::FLOAT AS term_freq, coalesce(term_weight, 0)::FLOAT AS term_weight
    FROM artist_terms WHERE term IS NOT NULL
    UNION ALL
    SELECT 1, produced_at, batch_id, line_no, artist_id, term, term_freq, term_weight FROM delivered WHERE artist_id <> '' AND term <> ''
)
SELECT artist_id, term, term_freq, term_weight FROM versions
QUALIFY row_number() OVER (PARTITION BY artist_id, term ORDER BY priority DESC, produced_at DESC NULLS LAST, batch_id DESC NULLS LAST, line_no DESC NULLS LAST, term_freq DESC, term_weight DESC) = 1
