-- One row per track with null, NaN and infinite numbers as 0 and null text ''.
SELECT coalesce(track_id, '') AS track_id,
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
FROM (SELECT DISTINCT ON (track_id) * FROM song_info)
