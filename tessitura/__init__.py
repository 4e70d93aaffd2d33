"""tessitura: clustering and profiling of large music-catalogue tables on Spark.

The library sorts songs into tiers with k-means on one or two measures, builds
single-linkage hierarchies without a distance matrix, ranks artists and clusters
them by shared tags, ingests raw delivery files into the catalogue (in batch or
as a stream) and profiles every result.  All work is expressed as DataFrame
operations so that Catalyst plans it and the executors do it.

Sub-packages:

* ``sources``    -- reading the catalogue tables, parsing delivered text lines,
                    writing and reading the plain-text result files.
* ``functions``  -- column expressions shared by the operators (number parsing,
                    nearest-centroid selection, cleaning).
* ``operators``  -- table-level building blocks (k-means, single linkage,
                    artist statistics, tag clustering, profiles, catalogue merges).
* ``plans``      -- named analyses: each takes ``(spark, base_dir)`` and returns
                    the DataFrame of one report or job.
* ``streaming``  -- Structured Streaming jobs over delivered lines.
"""

__version__ = "0.1.0"
