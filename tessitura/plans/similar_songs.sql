WITH points AS (
  SELECT track_id,
         any_value(CASE WHEN isfinite(duration) THEN duration::DOUBLE ELSE 0 END) AS x,
         any_value(CASE WHEN isfinite(loudness) THEN loudness::DOUBLE ELSE 0 END) AS y,
         any_value(CASE WHEN isfinite(tempo) THEN tempo::DOUBLE ELSE 0 END) AS z
  FROM song_info GROUP BY track_id
),
stats AS (
  SELECT avg(x) AS mx, avg(y) AS my, avg(z) AS mz,
         nullif(stddev_samp(x), 0) AS sx, nullif(stddev_samp(y), 0) AS sy, nullif(stddev_samp(z), 0) AS sz
  FROM points
),
scaled AS (
  SELECT track_id, coalesce((x - mx) / sx, 0) AS x, coalesce((y - my) / sy, 0) AS y, coalesce((z - mz) / sz, 0) AS z
  FROM points, stats
),
pairs AS (
  SELECT a.track_id, b.track_id AS neighbour_id,
         sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)) AS distance
  FROM scaled a JOIN scaled b ON a.track_id <> b.track_id
)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY distance, neighbour_id)::INT AS rank, neighbour_id, distance
FROM pairs
QUALIFY rank <= 10
