-- Artists with more than one distinct name on their tracks, and how many remain after case and outer spaces are folded.
WITH names AS (SELECT DISTINCT artist_id, coalesce(artist_name, '') AS name FROM song_info)
SELECT artist_id, CAST(count(*) AS INTEGER) AS n_names,
       CAST(count(DISTINCT lower(regexp_replace(name, '^\s+|\s+$', '', 'g'))) AS INTEGER) AS n_folded,
       list_sort(list(name)) AS names
FROM names GROUP BY artist_id HAVING count(*) > 1
