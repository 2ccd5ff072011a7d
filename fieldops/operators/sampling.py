"""Deterministic, exact-size random sampling that is independent of partitioning.

Rows are ordered by a seeded hash of their key. Only the hash values at the sample boundaries are
looked up; each row's hash is then compared with these cutoffs, so the table itself is never shuffled.
Inputs are scanned several times and should be materialized.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.functions.numbers import int_div
from fieldops.operators.joins import null_safe_join
from fieldops.operators.order_statistics import values_at_ranks
from fieldops.scratch import materialize_for_join

SEED = 42
TEST_SHARE = Fraction(1, 5)
FOLDS = 3


def _random_sort_key(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Build a pseudo-random sort key, using the key columns to break ties on hash collisions.

    Each sampling step uses its own salt. Otherwise a holdout taken from a balanced sample would be
    biased toward the rows that balancing kept from the majority class.
    """
    return F.struct(
        F.xxhash64(F.lit(seed), F.lit(salt), *key_cols).alias("hash"), *key_cols
    )


def _sort_keys_at_ranks(
    df: DataFrame, by: Sequence[str], sort_key: Column, ranks: Sequence[Column]
) -> DataFrame:
    # Using about sqrt(n) blocks keeps both the block count and the block size small.
    block_bits = df.count().bit_length() // 2 + 1
    block = F.shiftright(sort_key["hash"], 64 - block_bits)
    return values_at_ranks(
        df.select(*by, sort_key.alias("value"), block.alias("block")), by, ranks
    )


def _ceil_share(row_count: Column, fraction: Fraction) -> Column:
    return int_div(
        row_count * fraction.numerator + (fraction.denominator - 1),
        fraction.denominator,
    )


def holdout_fold(
    df: DataFrame,
    key_cols: Sequence[str],
    test_fraction: Fraction = TEST_SHARE,
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> Column:
    """Return each row's cross-validation fold, or null for exactly ceil(test_fraction * n) holdout rows.

    Fold sizes differ by at most one. ``key_cols`` must uniquely identify a row of ``df``.
    """
    if not 0 < test_fraction < 1 or num_folds < 1:
        raise ValueError(
            "the test share must lie between 0 and 1, and there must be at least one fold"
        )
    sort_key = _random_sort_key(key_cols, seed, "holdout")
    test_size = _ceil_share(F.col("group_rows"), test_fraction)
    cutoff_ranks = [
        test_size
        + _ceil_share(F.col("group_rows") - test_size, Fraction(fold, num_folds))
        - 1
        for fold in range(num_folds)
    ]
    cutoffs = _sort_keys_at_ranks(df, [], sort_key, cutoff_ranks).first()

    sort_key_type = df.select(sort_key).schema[0].dataType
    fold = F.lit(None).cast("int")
    for fold_index, cutoff in enumerate(cutoffs["values"] if cutoffs else ()):
        fold = F.when(
            sort_key > F.struct(*map(F.lit, cutoff)).cast(sort_key_type), fold_index
        ).otherwise(fold)
    return fold


def class_distribution(
    df: DataFrame, label_col: str, by: Sequence[str], classes: Sequence[int] = (0, 1)
) -> DataFrame:
    """Compute ``rows_before`` and ``rows_after`` balancing, and ``size_rank``, per group and class.

    A group containing all ``classes`` is downsampled to the size of the smallest one, and any other
    class is dropped. A group missing one of them cannot be balanced and keeps all its rows.
    """
    window = Window.partitionBy(*by)
    class_size = F.when(F.col(label_col).isin(*classes), F.col("rows_before"))
    rows_after = (
        F.when(F.count(class_size).over(window) < len(classes), F.col("rows_before"))
        .when(class_size.isNotNull(), F.min(class_size).over(window))
        .otherwise(0)
    )
    size_rank = F.row_number().over(window.orderBy(F.desc("rows_before"), label_col))
    class_counts = df.groupBy(*by, label_col).agg(F.count("*").alias("rows_before"))
    return class_counts.withColumns({"rows_after": rows_after, "size_rank": size_rank})


def balance_classes(
    df: DataFrame,
    label_col: str,
    by: Sequence[str],
    key_cols: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Add each class's ``quota`` (see :func:`class_distribution`) and flag that many rows as ``selected``."""
    class_cols = [*by, label_col]
    quotas = class_distribution(df, label_col, by).select(
        *class_cols, F.col("rows_after").alias("quota")
    )
    with_quota = null_safe_join(df, materialize_for_join(quotas), class_cols)

    sort_key = _random_sort_key(key_cols, seed, "balance")
    keys_at_quota = _sort_keys_at_ranks(
        with_quota, [*class_cols, "quota"], sort_key, [F.col("quota") - 1]
    )
    cutoffs = materialize_for_join(
        keys_at_quota.select(*class_cols, F.col("values")[0].alias("_last_draw"))
    )
    selected = F.coalesce(sort_key <= F.col("_last_draw"), F.lit(False))
    return (
        null_safe_join(with_quota, cutoffs, class_cols)
        .withColumn("selected", selected)
        .drop("_last_draw")
    )
