-- The ten widest gaps between neighbouring distinct values of each measure.
WITH tracks AS (
    SELECT track_id, coalesce(CASE WHEN isnan(CAST(any_value(loudness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(loudness) AS DOUBLE) END, 0) AS loudness, coalesce(CASE WHEN isnan(CAST(any_value(duration) AS DOUBLE)) THEN 0 ELSE CAST(any_value(duration) AS DOUBLE) END, 0) AS duration, coalesce(CASE WHEN isnan(CAST(any_value(tempo) AS DOUBLE)) THEN 0 ELSE CAST(any_value(tempo) AS DOUBLE) END, 0) AS tempo, coalesce(CASE WHEN isnan(CAST(any_value(song_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(song_hotness) AS DOUBLE) END, 0) AS song_hotness, coalesce(CASE WHEN isnan(CAST(any_value(artist_hotness) AS DOUBLE)) THEN 0 ELSE CAST(any_value(artist_hotness) AS DOUBLE) END, 0) AS artist_hotness
    FROM song_info GROUP BY track_id
),
v AS (SELECT DISTINCT 'loudness' AS measure, loudness AS x FROM tracks
UNION ALL SELECT DISTINCT 'duration' AS measure, duration AS x FROM tracks
UNION ALL SELECT DISTINCT 'tempo' AS measure, tempo AS x FROM tracks
UNION ALL SELECT DISTINCT 'song_hotness' AS measure, song_hotness AS x FROM tracks),
g AS (SELECT measure, lag(x) OVER (PARTITION BY measure ORDER BY x) AS lower, x AS upper FROM v),
r AS (SELECT measure, lower, upper, upper - lower AS width, row_number() OVER (PARTITION BY measure ORDER BY upper - lower DESC, lower) AS rank FROM g WHERE lower IS NOT NULL)
SELECT measure, CAST(rank AS INTEGER) AS rank, lower, upper, width FROM r WHERE rank <= 10
