"""Fuzzy string matching by edit distance, implemented as an equi-join.

If a string is split into k + 1 segments, any string within k edits of it contains one of the segments
unchanged, near its original position (Li et al., "Pass-Join", 2011). Joining on the segments therefore
finds every match, and distances are computed only for those candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.functions.numbers import int_div


def _segment(text_col: str, num_segments: int) -> Column:
    """Extract segment ``piece_no`` for a string of ``length`` characters, offset by ``shift``."""
    start = int_div(F.col("length") * F.col("piece_no"), num_segments)
    end = int_div(F.col("length") * (F.col("piece_no") + 1), num_segments)
    return F.substring(
        text_col, (start + F.col("shift") + 1).cast("int"), (end - start).cast("int")
    )


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    join_key: str,
    probe_col: str,
    target_col: str,
    max_distance: int,
) -> DataFrame:
    """Return distinct row pairs that match on ``join_key`` with an edit ``distance`` of at most ``max_distance``."""
    num_segments = max_distance + 1
    target_segments = (
        targets.withColumns({"length": F.length(target_col), "shift": F.lit(0)})
        .withColumn("piece_no", _explode_range(0, max_distance))
        .withColumn("piece", _segment(target_col, num_segments))
    )
    # At least one unchanged segment is preceded by no more edits than its index, which bounds the shift.
    probe_length = F.length(probe_col)
    probe_segments = (
        probes.withColumn(
            "length",
            _explode_range(probe_length - max_distance, probe_length + max_distance),
        )
        .withColumn("piece_no", _explode_range(0, max_distance))
        .withColumn("shift", _explode_range(-F.col("piece_no"), F.col("piece_no")))
        .withColumn("piece", _segment(probe_col, num_segments))
    )
    signature_cols = ["length", "piece_no", "piece"]
    return (
        probe_segments.join(target_segments, [join_key, *signature_cols])
        .drop("shift", *signature_cols)
        .withColumn("distance", F.levenshtein(probe_col, target_col))
        .where(F.col("distance") <= max_distance)
        .distinct()
    )
