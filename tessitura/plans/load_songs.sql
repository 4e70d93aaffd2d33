-- Delivered song lines parsed into typed song rows: bad or missing numbers 0, missing text ''.
SELECT batch_id, line_no,
       coalesce(f[1], '') AS track_id,
       coalesce(f[2], '') AS audio_md5,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[3], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[3], '')) AS FLOAT) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[3], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[3], '')) AS FLOAT) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[3], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[3], '')) AS FLOAT) END)) THEN CAST(0 AS FLOAT) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[3], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[3], '')) AS FLOAT) END) END AS end_of_fade_in,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[4], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[4], '')) AS FLOAT) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[4], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[4], '')) AS FLOAT) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[4], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[4], '')) AS FLOAT) END)) THEN CAST(0 AS FLOAT) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[4], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[4], '')) AS FLOAT) END) END AS start_of_fade_out,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[5], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[5], '')) AS FLOAT) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[5], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[5], '')) AS FLOAT) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[5], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[5], '')) AS FLOAT) END)) THEN CAST(0 AS FLOAT) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[5], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[5], '')) AS FLOAT) END) END AS sample_rate,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[6], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[6], '')) AS FLOAT) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[6], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[6], '')) AS FLOAT) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[6], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[6], '')) AS FLOAT) END)) THEN CAST(0 AS FLOAT) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[6], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[6], '')) AS FLOAT) END) END AS duration,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[7], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[7], '')) AS DOUBLE) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[7], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[7], '')) AS DOUBLE) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[7], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[7], '')) AS DOUBLE) END)) THEN CAST(0 AS DOUBLE) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[7], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[7], '')) AS DOUBLE) END) END AS loudness,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[8], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[8], '')) AS FLOAT) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[8], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[8], '')) AS FLOAT) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[8], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[8], '')) AS FLOAT) END)) THEN CAST(0 AS FLOAT) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[8], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[8], '')) AS FLOAT) END) END AS tempo,
       coalesce(CASE WHEN regexp_full_match(trim(coalesce(f[9], '')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(coalesce(f[9], '')) AS INTEGER) END, 0) AS key,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[10], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[10], '')) AS FLOAT) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[10], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[10], '')) AS FLOAT) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[10], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[10], '')) AS FLOAT) END)) THEN CAST(0 AS FLOAT) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[10], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[10], '')) AS FLOAT) END) END AS key_confidence,
       coalesce(CASE WHEN regexp_full_match(trim(coalesce(f[11], '')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(coalesce(f[11], '')) AS INTEGER) END, 0) AS mode,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[12], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[12], '')) AS FLOAT) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[12], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[12], '')) AS FLOAT) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[12], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[12], '')) AS FLOAT) END)) THEN CAST(0 AS FLOAT) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[12], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[12], '')) AS FLOAT) END) END AS mode_confidence,
       coalesce(CASE WHEN regexp_full_match(trim(coalesce(f[13], '')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(coalesce(f[13], '')) AS INTEGER) END, 0) AS time_signature,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[14], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[14], '')) AS FLOAT) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[14], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[14], '')) AS FLOAT) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[14], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[14], '')) AS FLOAT) END)) THEN CAST(0 AS FLOAT) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[14], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[14], '')) AS FLOAT) END) END AS time_signature_confidence,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[15], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[15], '')) AS FLOAT) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[15], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[15], '')) AS FLOAT) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[15], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[15], '')) AS FLOAT) END)) THEN CAST(0 AS FLOAT) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[15], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[15], '')) AS FLOAT) END) END AS danceability,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[16], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[16], '')) AS FLOAT) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[16], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[16], '')) AS FLOAT) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[16], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[16], '')) AS FLOAT) END)) THEN CAST(0 AS FLOAT) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[16], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[16], '')) AS FLOAT) END) END AS energy,
       coalesce(f[17], '') AS artist_id,
       coalesce(f[18], '') AS artist_name,
       coalesce(f[19], '') AS artist_location,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[20], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[20], '')) AS FLOAT) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[20], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[20], '')) AS FLOAT) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[20], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[20], '')) AS FLOAT) END)) THEN CAST(0 AS FLOAT) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[20], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[20], '')) AS FLOAT) END) END AS artist_familiarity,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[21], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[21], '')) AS FLOAT) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[21], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[21], '')) AS FLOAT) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[21], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[21], '')) AS FLOAT) END)) THEN CAST(0 AS FLOAT) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[21], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[21], '')) AS FLOAT) END) END AS artist_hotness,
       coalesce(f[22], '') AS genre,
       coalesce(f[23], '') AS release,
       coalesce(f[24], '') AS song_id,
       coalesce(f[25], '') AS title,
       CASE WHEN (CASE WHEN regexp_full_match(trim(coalesce(f[26], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[26], '')) AS FLOAT) END) IS NULL OR isnan((CASE WHEN regexp_full_match(trim(coalesce(f[26], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[26], '')) AS FLOAT) END)) OR isinf((CASE WHEN regexp_full_match(trim(coalesce(f[26], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[26], '')) AS FLOAT) END)) THEN CAST(0 AS FLOAT) ELSE (CASE WHEN regexp_full_match(trim(coalesce(f[26], '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(coalesce(f[26], '')) AS FLOAT) END) END AS song_hotness,
       coalesce(CASE WHEN regexp_full_match(trim(coalesce(f[27], '')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(coalesce(f[27], '')) AS INTEGER) END, 0) AS year
FROM (SELECT *, string_split(line, ';') AS f FROM song_deliveries
      WHERE split_part(file_name, '-', 1) = 'song_info' AND line_no <> 1 AND line <> '')
