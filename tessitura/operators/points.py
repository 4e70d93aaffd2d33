"""Points: one row per distinct track with its measures ready for clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.functions.cleaning import null_nan_to_zero

# The four song measures the tier jobs cluster, in report order.
TIER_MEASURES = ["loudness", "duration", "tempo", "song_hotness"]


def song_points(
    songs: DataFrame,
    measures: Sequence[str],
    extra: Sequence[str] = (),
    id_col: str = "track_id",
) -> DataFrame:
    """One row per distinct ``id_col`` with each measure as a double (null/NaN -> 0).

    Rows sharing a track id are copies, so any one of them stands for the track.
    Projection happens before the de-duplication shuffle, so only the needed
    columns are read and moved.
    """
    cols = [F.col(id_col)] + [F.col(c) for c in extra]
    cols += [null_nan_to_zero(m).alias(m) for m in measures]
    return songs.select(*cols).dropDuplicates([id_col])
