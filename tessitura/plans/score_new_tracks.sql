-- Delivered tracks absent from song_info placed into the tiers learned on song_info.
WITH RECURSIVE tracks AS (
    SELECT track_id, coalesce(CASE WHEN isnan(CAST(any_value(loudness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(loudness) AS DOUBLE) END, 0) AS loudness, coalesce(CASE WHEN isnan(CAST(any_value(duration) AS DOUBLE)) THEN 0 ELSE CAST(any_value(duration) AS DOUBLE) END, 0) AS duration, coalesce(CASE WHEN isnan(CAST(any_value(tempo) AS DOUBLE)) THEN 0 ELSE CAST(any_value(tempo) AS DOUBLE) END, 0) AS tempo, coalesce(CASE WHEN isnan(CAST(any_value(song_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(song_hotness) AS DOUBLE) END, 0) AS song_hotness, coalesce(CASE WHEN isnan(CAST(any_value(artist_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(artist_hotness) AS DOUBLE) END, 0) AS artist_hotness
    FROM song_info GROUP BY track_id
),
it_loudness(i, c0, c1, c2) AS (
    SELECT 1, max(loudness), min(loudness), avg(loudness) FROM tracks
    UNION ALL
    SELECT i + 1,
           coalesce(avg(x) FILTER (WHERE cid = 0), 0),
           coalesce(avg(x) FILTER (WHERE cid = 1), 0),
           coalesce(avg(x) FILTER (WHERE cid = 2), 0)
    FROM (SELECT i, loudness AS x, CASE WHEN abs(loudness - c0) <= abs(loudness - c1) AND abs(loudness - c0) <= abs(loudness - c2) THEN 0 WHEN abs(loudness - c1) <= abs(loudness - c2) THEN 1 ELSE 2 END AS cid FROM it_loudness, tracks) a
    WHERE i < 10
    GROUP BY i
),
lab_loudness AS (
    SELECT track_id, loudness AS x, CASE WHEN abs(loudness - c0) <= abs(loudness - c1) AND abs(loudness - c0) <= abs(loudness - c2) THEN 0 WHEN abs(loudness - c1) <= abs(loudness - c2) THEN 1 ELSE 2 END AS cluster_id
    FROM tracks, (SELECT * FROM it_loudness WHERE i = 10) f
),
rk_loudness AS (
    SELECT cluster_id, row_number() OVER (ORDER BY avg(x), cluster_id) AS r
    FROM lab_loudness GROUP BY cluster_id
),
loudness_t AS (
    SELECT track_id, x, CAST(cluster_id AS INTEGER) AS cluster_id, ['Quiet', 'Medium', 'Loud'][r] AS tier
    FROM lab_loudness JOIN rk_loudness USING (cluster_id)
),
it_length(i, c0, c1, c2) AS (
    SELECT 1, max(duration), min(duration), avg(duration) FROM tracks
    UNION ALL
    SELECT i + 1,
           coalesce(avg(x) FILTER (WHERE cid = 0), 0),
           coalesce(avg(x) FILTER (WHERE cid = 1), 0),
           coalesce(avg(x) FILTER (WHERE cid = 2), 0)
    FROM (SELECT i, duration AS x, CASE WHEN abs(duration - c0) <= abs(duration - c1) AND abs(duration - c0) <= abs(duration - c2) THEN 0 WHEN abs(duration - c1) <= abs(duration - c2) THEN 1 ELSE 2 END AS cid FROM it_length, tracks) a
    WHERE i < 10
    GROUP BY i
),
lab_length AS (
    SELECT track_id, duration AS x, CASE WHEN abs(duration - c0) <= abs(duration - c1) AND abs(duration - c0) <= abs(duration - c2) THEN 0 WHEN abs(duration - c1) <= abs(duration - c2) THEN 1 ELSE 2 END AS cluster_id
    FROM tracks, (SELECT * FROM it_length WHERE i = 10) f
),
rk_length AS (
    SELECT cluster_id, row_number() OVER (ORDER BY avg(x), cluster_id) AS r
    FROM lab_length GROUP BY cluster_id
),
length_t AS (
    SELECT track_id, x, CAST(cluster_id AS INTEGER) AS cluster_id, ['Short', 'Medium', 'Long'][r] AS tier
    FROM lab_length JOIN rk_length USING (cluster_id)
),
it_tempo(i, c0, c1, c2) AS (
    SELECT 1, max(tempo), min(tempo), avg(tempo) FROM tracks
    UNION ALL
    SELECT i + 1,
           coalesce(avg(x) FILTER (WHERE cid = 0), 0),
           coalesce(avg(x) FILTER (WHERE cid = 1), 0),
           coalesce(avg(x) FILTER (WHERE cid = 2), 0)
    FROM (SELECT i, tempo AS x, CASE WHEN abs(tempo - c0) <= abs(tempo - c1) AND abs(tempo - c0) <= abs(tempo - c2) THEN 0 WHEN abs(tempo - c1) <= abs(tempo - c2) THEN 1 ELSE 2 END AS cid FROM it_tempo, tracks) a
    WHERE i < 10
    GROUP BY i
),
lab_tempo AS (
    SELECT track_id, tempo AS x, CASE WHEN abs(tempo - c0) <= abs(tempo - c1) AND abs(tempo - c0) <= abs(tempo - c2) THEN 0 WHEN abs(tempo - c1) <= abs(tempo - c2) THEN 1 ELSE 2 END AS cluster_id
    FROM tracks, (SELECT * FROM it_tempo WHERE i = 10) f
),
rk_tempo AS (
    SELECT cluster_id, row_number() OVER (ORDER BY avg(x), cluster_id) AS r
    FROM lab_tempo GROUP BY cluster_id
),
tempo_t AS (
    SELECT track_id, x, CAST(cluster_id AS INTEGER) AS cluster_id, ['Slow', 'Medium', 'Fast'][r] AS tier
    FROM lab_tempo JOIN rk_tempo USING (cluster_id)
),
it_hotness(i, c0, c1, c2) AS (
    SELECT 1, max(song_hotness), min(song_hotness), avg(song_hotness) FROM tracks
    UNION ALL
    SELECT i + 1,
           coalesce(avg(x) FILTER (WHERE cid = 0), 0),
           coalesce(avg(x) FILTER (WHERE cid = 1), 0),
           coalesce(avg(x) FILTER (WHERE cid = 2), 0)
    FROM (SELECT i, song_hotness AS x, CASE WHEN abs(song_hotness - c0) <= abs(song_hotness - c1) AND abs(song_hotness - c0) <= abs(song_hotness - c2) THEN 0 WHEN abs(song_hotness - c1) <= abs(song_hotness - c2) THEN 1 ELSE 2 END AS cid FROM it_hotness, tracks) a
    WHERE i < 10
    GROUP BY i
),
lab_hotness AS (
    SELECT track_id, song_hotness AS x, CASE WHEN abs(song_hotness - c0) <= abs(song_hotness - c1) AND abs(song_hotness - c0) <= abs(song_hotness - c2) THEN 0 WHEN abs(song_hotness - c1) <= abs(song_hotness - c2) THEN 1 ELSE 2 END AS cluster_id
    FROM tracks, (SELECT * FROM it_hotness WHERE i = 10) f
),
rk_hotness AS (
    SELECT cluster_id, row_number() OVER (ORDER BY avg(x), cluster_id) AS r
    FROM lab_hotness GROUP BY cluster_id
),
hotness_t AS (
    SELECT track_id, x, CAST(cluster_id AS INTEGER) AS cluster_id, ['Cool', 'Mild', 'Hot'][r] AS tier
    FROM lab_hotness JOIN rk_hotness USING (cluster_id)
)
, f_loudness AS (SELECT i.c0, i.c1, i.c2, (SELECT list(cluster_id ORDER BY r) FROM rk_loudness) AS ord FROM it_loudness i WHERE i = 10),
f_length AS (SELECT i.c0, i.c1, i.c2, (SELECT list(cluster_id ORDER BY r) FROM rk_length) AS ord FROM it_length i WHERE i = 10),
f_tempo AS (SELECT i.c0, i.c1, i.c2, (SELECT list(cluster_id ORDER BY r) FROM rk_tempo) AS ord FROM it_tempo i WHERE i = 10),
f_hotness AS (SELECT i.c0, i.c1, i.c2, (SELECT list(cluster_id ORDER BY r) FROM rk_hotness) AS ord FROM it_hotness i WHERE i = 10),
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
newest AS (
    SELECT * FROM delivered WHERE track_id <> '' AND track_id NOT IN (SELECT track_id FROM song_info)
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY produced_at DESC, batch_id DESC, line_no DESC) = 1
)
SELECT n.track_id, (SELECT (SELECT tier FROM (SELECT DISTINCT cluster_id, tier FROM loudness_t) t WHERE t.cluster_id = (CASE WHEN abs(CAST(n.loudness AS DOUBLE) - c0) <= abs(CAST(n.loudness AS DOUBLE) - c1) AND abs(CAST(n.loudness AS DOUBLE) - c0) <= abs(CAST(n.loudness AS DOUBLE) - c2) THEN 0 WHEN abs(CAST(n.loudness AS DOUBLE) - c1) <= abs(CAST(n.loudness AS DOUBLE) - c2) THEN 1 ELSE 2 END)) FROM f_loudness) AS loudness_tier,
       (SELECT (SELECT tier FROM (SELECT DISTINCT cluster_id, tier FROM length_t) t WHERE t.cluster_id = (CASE WHEN abs(CAST(n.duration AS DOUBLE) - c0) <= abs(CAST(n.duration AS DOUBLE) - c1) AND abs(CAST(n.duration AS DOUBLE) - c0) <= abs(CAST(n.duration AS DOUBLE) - c2) THEN 0 WHEN abs(CAST(n.duration AS DOUBLE) - c1) <= abs(CAST(n.duration AS DOUBLE) - c2) THEN 1 ELSE 2 END)) FROM f_length) AS length_tier,
       (SELECT (SELECT tier FROM (SELECT DISTINCT cluster_id, tier FROM tempo_t) t WHERE t.cluster_id = (CASE WHEN abs(CAST(n.tempo AS DOUBLE) - c0) <= abs(CAST(n.tempo AS DOUBLE) - c1) AND abs(CAST(n.tempo AS DOUBLE) - c0) <= abs(CAST(n.tempo AS DOUBLE) - c2) THEN 0 WHEN abs(CAST(n.tempo AS DOUBLE) - c1) <= abs(CAST(n.tempo AS DOUBLE) - c2) THEN 1 ELSE 2 END)) FROM f_tempo) AS tempo_tier,
       (SELECT (SELECT tier FROM (SELECT DISTINCT cluster_id, tier FROM hotness_t) t WHERE t.cluster_id = (CASE WHEN abs(CAST(n.song_hotness AS DOUBLE) - c0) <= abs(CAST(n.song_hotness AS DOUBLE) - c1) AND abs(CAST(n.song_hotness AS DOUBLE) - c0) <= abs(CAST(n.song_hotness AS DOUBLE) - c2) THEN 0 WHEN abs(CAST(n.song_hotness AS DOUBLE) - c1) <= abs(CAST(n.song_hotness AS DOUBLE) - c2) THEN 1 ELSE 2 END)) FROM f_hotness) AS hotness_tier
FROM newest n
