-- Delivered tag lines parsed into typed rows.
SELECT batch_id, line_no,
       coalesce(f[1], '') AS artist_id,
       coalesce(f[2], '') AS term,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[3], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[3], '')) AS FLOAT) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[3], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[3], '')) AS FLOAT) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[3], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[3], '')) AS FLOAT) END)) THEN CAST(0 AS FLOAT) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[3], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[3], '')) AS FLOAT) END) END AS term_freq,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[4], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[4], '')) AS FLOAT) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[4], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[4], '')) AS FLOAT) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[4], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[4], '')) AS FLOAT) END)) THEN CAST(0 AS FLOAT) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[4], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[4], '')) AS FLOAT) END) END AS term_weight
FROM (SELECT *, string_split(line, ';') AS f FROM song_deliveries
      WHERE split_part(file_name, '-', 1) = 'artist_terms' AND line_no <> 1 AND line <> '')
