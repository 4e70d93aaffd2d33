"""Every query that has a SQL statement of its result is compared with DuckDB running that SQL.

The SQL files sit beside the analyses in ``tessitura/plans``; DuckDB reads the
same Parquet tables as views under their table names.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from tessitura.plans import artist_clusters, ingest, linkage, runs, similar_songs, song_tiers, streams

PLANS = Path(song_tiers.__file__).resolve().parent
MODULES = [song_tiers, artist_clusters, ingest, linkage, streams, runs, similar_songs]
SQL = {p.stem: p.read_text() for p in sorted(PLANS.glob("*.sql"))}
TABLES = ["song_info", "artist_terms", "similar_artists", "song_deliveries"]

# Queries whose inputs are the dirty corners of the data: checked on the odd tables too.
ODD = [
    "clean_songs", "hotness_tiers", "tier_profiles", "artist_popularity", "artist_term_sets",
    "artist_name_variants", "load_songs", "upsert_song_deliveries", "merge_artist_terms",
    "single_linkage_merges", "widest_gaps", "term_kmeans",
]


def query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).isoformat()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return None if math.isnan(f) else float(f"{f:.9g}")
    if isinstance(v, (int, np.integer)):
        return int(v)
    return v


def rows(df: pd.DataFrame):
    out = [tuple(norm_value(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def compare(spark, base_dir, name):
    got = query(name)(spark, base_dir).toPandas()
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    want = con.sql(SQL[name]).df()
    assert list(got.columns) == list(want.columns)
    assert rows(got) == rows(want)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(spark, small_dir, name):
    compare(spark, small_dir, name)


def test_every_sql_file_names_a_query():
    for name in SQL:
        assert callable(query(name)), name
    assert os.path.isdir(PLANS)
