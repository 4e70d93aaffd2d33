-- Per-artist track counts and mean familiarity of the upserted catalogue.
WITH cat AS (WITH stored AS (SELECT coalesce(track_id, '') AS track_id,
       coalesce(audio_md5, '') AS audio_md5,
       CASE WHEN end_of_fade_in IS NULL OR isnan(end_of_fade_in) OR isinf(end_of_fade_in) THEN CAST(0 AS FLOAT) ELSE end_of_fade_in END AS end_of_fade_in,
       CASE WHEN start_of_fade_out IS NULL OR isnan(start_of_fade_out) OR isinf(start_of_fade_out) THEN CAST(0 AS FLOAT) ELSE start_of_fade_out END AS start_of_fade_out,
       CASE WHEN sample_rate IS NULL OR isnan(sample_rate) OR isinf(sample_rate) THEN CAST(0 AS FLOAT) ELSE sample_rate END AS sample_rate,
       CASE WHEN duration IS NULL OR isnan(duration) OR isinf(duration) THEN CAST(0 AS FLOAT) ELSE duration END AS duration,
       CASE WHEN loudness IS NULL OR isnan(loudness) OR isinf(loudness) THEN CAST(0 AS DOUBLE) ELSE loudness END AS loudness,
       CASE WHEN tempo IS NULL OR isnan(tempo) OR isinf(tempo) THEN CAST(0 AS FLOAT) ELSE tempo END AS tempo,
       coalesce(key, 0) AS key,
       CASE WHEN key_confidence IS NULL OR isnan(key_confidence) OR isinf(key_confidence) THEN CAST(0 AS FLOAT) ELSE key_confidence END AS key_confidence,
       coalesce(mode, 0) AS mode,
       CASE WHEN mode_confidence IS NULL OR isnan(mode_confidence) OR isinf(mode_confidence) THEN CAST(0 AS FLOAT) ELSE mode_confidence END AS mode_confidence,
       coalesce(time_signature, 0) AS time_signature,
       CASE WHEN time_signature_confidence IS NULL OR isnan(time_signature_confidence) OR isinf(time_signature_confidence) THEN CAST(0 AS FLOAT) ELSE time_signature_confidence END AS time_signature_confidence,
       CASE WHEN danceability IS NULL OR isnan(danceability) OR isinf(danceability) THEN CAST(0 AS FLOAT) ELSE danceability END AS danceability,
       CASE WHEN energy IS NULL OR isnan(energy) OR isinf(energy) THEN CAST(0 AS FLOAT) ELSE energy END AS energy,
       coalesce(artist_id, '') AS artist_id,
       coalesce(artist_name, '') AS artist_name,
       coalesce(artist_location, '') AS artist_location,
       CASE WHEN artist_familiarity IS NULL OR isnan(artist_familiarity) OR isinf(artist_familiarity) THEN CAST(0 AS FLOAT) ELSE artist_familiarity END AS artist_familiarity,
       CASE WHEN artist_hotness IS NULL OR isnan(artist_hotness) OR isinf(artist_hotness) THEN CAST(0 AS FLOAT) ELSE artist_hotness END AS artist_hotness,
       coalesce(genre, '') AS genre,
       coalesce(release, '') AS release,
       coalesce(song_id, '') AS song_id,
       coalesce(title, '') AS title,
       CASE WHEN song_hotness IS NULL OR isnan(song_hotness) OR isinf(song_hotness) THEN CAST(0 AS FLOAT) ELSE song_hotness END AS song_hotness,
       coalesce(year, 0) AS year
FROM (SELECT DISTINCT ON (track_id) * FROM song_info)),
delivered AS (SELECT produced_at, batch_id, line_no,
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
      WHERE split_part(file_name, '-', 1) = 'song_info' AND line_no <> 1 AND line <> '')),
versions AS (
    SELECT 0 AS priority, NULL::TIMESTAMPTZ AS produced_at, NULL::BIGINT AS batch_id, NULL::INTEGER AS line_no, track_id, audio_md5, end_of_fade_in, start_of_fade_out, sample_rate, duration, loudness, tempo, key, key_confidence, mode, mode_confidence, time_signature, time_signature_confidence, danceability, energy, artist_id, artist_name, artist_location, artist_familiarity, artist_hotness, genre, release, song_id, title, song_hotness, year FROM stored
    UNION ALL
    SELECT 1, produced_at, batch_id, line_no, track_id, audio_md5, end_of_fade_in, start_of_fade_out, sample_rate, duration, loudness, tempo, key, key_confidence, mode, mode_confidence, time_signature, time_signature_confidence, danceability, energy, artist_id, artist_name, artist_location, artist_familiarity, artist_hotness, genre, release, song_id, title, song_hotness, year FROM delivered WHERE track_id <> ''
)
SELECT track_id, audio_md5, end_of_fade_in, start_of_fade_out, sample_rate, duration, loudness, tempo, key, key_confidence, mode, mode_confidence, time_signature, time_signature_confidence, danceability, energy, artist_id, artist_name, artist_location, artist_familiarity, artist_hotness, genre, release, song_id, title, song_hotness, year FROM versions
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY priority DESC, produced_at DESC NULLS LAST, batch_id DESC NULLS LAST, line_no DESC NULLS LAST) = 1)
SELECT artist_id, count(*) AS n_tracks, avg(CAST(artist_familiarity AS DOUBLE)) AS mean_familiarity FROM cat GROUP BY artist_id
