"""Named analyses and whole jobs.

Every public function here takes ``(spark, base_dir)``, reads the catalogue
tables under ``base_dir`` and returns the DataFrame of one report or job.
"""
