"""Tests comparing distributed operators with brute-force implementations on skewed data."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldops.errors import MissingColumnsError, TooManyValuesError
from fieldops.operators.categories import category_codes, sorted_levels
from fieldops.operators.clipping import iterative_sigma_clip
from fieldops.operators.columns import select_required
from fieldops.operators.components import connected_components
from fieldops.operators.intervals import max_preceding_end
from fieldops.operators.lookups import deduplicate_entries, lookup
from fieldops.operators.order_statistics import exact_quantiles, add_group_medians
from fieldops.operators.outliers import filter_sigma
from fieldops.operators.period_counts import daily_counts
from fieldops.operators.sampling import balance_classes, holdout_fold
from fieldops.operators.similarity import edit_distance_join
from tests.brute_force import sigma_clip, edit_distance
from tests.support import collect_sorted_rows


def random_skewed_key(rng):
    return rng.choices(["hot", "warm", "", None], [70, 20, 5, 5])[0]


def group_rows(rows):
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    return groups


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="crew, city"):
        select_required(spark.range(1), ["crew", "id", "city"])


def test_null_items_count_as_rows_but_not_in_daily_or_monthly_distinct_counts(spark):
    jan_1 = date(2024, 1, 1)
    jan_31 = date(2024, 1, 31)
    leap_day = date(2024, 2, 29)
    rows = [
        ("a", 7, jan_1),
        ("a", 7, jan_1),
        ("a", 8, jan_1),
        ("a", 7, jan_31),
        ("a", None, jan_31),
        ("a", None, leap_day),
    ]
    df = spark.createDataFrame(
        [*rows, ("a", 9, None), (None, 9, jan_1)], "key string, item bigint, at date"
    )
    assert collect_sorted_rows(daily_counts(df, ["key"], "item", "at")) == [
        ("a", jan_1, 3, 2, 2),
        ("a", jan_31, 2, 1, 2),
        ("a", leap_day, 1, 0, 0),
    ]


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(1)
    rows = [
        (
            random_skewed_key(rng),
            rng.choice([120.0, rng.gauss(0, 50), rng.expovariate(0.001), None]),
        )
        for _ in range(4000)
    ]
    rows += [
        ("single", 7.0),
        ("pair", 1.0),
        ("pair", 2.0),
        ("zeros", 0.0),
        ("zeros", -0.0),
        ("void", None),
    ]
    quantiles = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "high": 1.0}
    result = exact_quantiles(
        spark.createDataFrame(rows, "key string, x double"), ["key"], "x", quantiles
    ).collect()
    assert {key: list(stats) for key, *stats in result} == {
        key: pytest.approx(
            [len(values), *np.quantile(values, list(quantiles.values()))], rel=1e-12
        )
        for key, values in group_rows(rows).items()
    }


def test_group_medians_are_added_to_all_rows_even_for_constant_column(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("a", None), (None, 5.0)], "key string, x double"
    )
    assert collect_sorted_rows(
        add_group_medians(df, "x", {"median": ["key"]}).drop("x")
    ) == [(None, 5.0), *[("a", 1.5)] * 3]
    constant_df = add_group_medians(
        df.withColumn("x", F.lit(3.0)), "x", {"median": ["key"]}
    )
    assert [row.median for row in constant_df.collect()] == [3.0] * 4


@pytest.mark.parametrize("rows", [0, 1, 2, 11, 5003])
def test_holdout_and_folds_have_exact_sizes(spark, rows):
    df = spark.range(rows)
    sizes = Counter(fold for (fold,) in df.select(holdout_fold(df, ["id"])).collect())
    assert sizes.pop(None, 0) == math.ceil(rows / 5)
    assert set(sizes) <= {0, 1, 2}
    assert (
        max(sizes[fold] for fold in range(3)) - min(sizes[fold] for fold in range(3))
        <= 1
    )


def test_holdout_is_unbiased_and_independent_of_partitioning(spark):
    input_df = spark.range(5000)
    shuffled_df = input_df.orderBy(F.rand(1)).repartition(7)
    first, second = (
        collect_sorted_rows(df.withColumn("fold", holdout_fold(df, ["id"])))
        for df in (input_df, shuffled_df)
    )
    assert first == second
    assert statistics.mean(key for key, fold in first if fold is None) == pytest.approx(
        2500, abs=150
    )


def test_balancing_keeps_all_minority_class_rows(spark):
    classes = (
        [("both", 1)] * 700
        + [("both", 0)] * 30
        + [("both", 2)] * 4
        + [("one", 1)] * 5
        + [("one", 2)] * 2
    )
    input_df = spark.createDataFrame(
        [(key, *row) for key, row in enumerate(classes)],
        "id long, channel string, y long",
    )
    first, second = (
        collect_sorted_rows(
            balance_classes(df, "y", ["channel"], ["id"])
            .where("selected")
            .select("id", "channel", "y")
        )
        for df in (input_df, input_df.repartition(3))
    )
    assert first == second
    assert Counter(row[1:] for row in first) == {
        ("both", 1): 30,
        ("both", 0): 30,
        ("one", 1): 5,
        ("one", 2): 2,
    }


def test_holdout_preserves_class_balance(spark):
    df = spark.range(10_000).withColumn("y", (F.col("id") >= 1000).cast("long"))
    balanced_df = balance_classes(
        df.withColumn("channel", F.lit("a")), "y", ["channel"], ["id"]
    ).where("selected")
    (positive_rate,) = (
        balanced_df.where(holdout_fold(balanced_df, ["id"]).isNull())
        .agg(F.avg("y"))
        .first()
    )
    assert positive_rate == pytest.approx(0.5, abs=0.08)


def test_max_preceding_end_propagates_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    starts = [
        (random_skewed_key(rng), rng.choice([500, rng.randint(0, 1000)]))
        for _ in range(1500)
    ]
    rows = [(key, start, start + rng.randint(1, 200)) for key, start in starts] + [
        ("hot", 1, 900)
    ]
    result = max_preceding_end(
        spark.createDataFrame(rows, "key string, a int, b int"),
        ["key"],
        "a",
        "b",
        "until",
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        (
            key,
            start,
            end,
            max(
                (b for k, a, b in rows if k == key and (a, b) < (start, end)),
                default=None,
            ),
        )
        for key, start, end in set(rows)
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1400)),
        (7000, 7001),
        (7001, 7002),
    ]
    edges += [(7002, 7000), (7001, 7000), (9000, 9000)]
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 1400), 1500], 1000
    )
    assert collect_sorted_rows(result) == sorted(
        (expected | {7001: 7000, 7002: 7000}).items()
    )


def test_edit_distance_join_finds_all_pairs_within_threshold(spark):
    rng = random.Random(4)

    def generate_rows(count):
        return {
            (
                rng.choice("xy"),
                "".join(rng.choices("abÃ\N{ROCKET}", k=rng.randint(0, 8))),
            )
            for _ in range(count)
        }

    probes = generate_rows(400)
    targets = generate_rows(150)
    result = edit_distance_join(
        spark.createDataFrame(list(probes), "list string, probe string"),
        spark.createDataFrame(list(targets), "list string, target string"),
        "list",
        "probe",
        "target",
        2,
    )
    pairs = [
        (key, a, b, edit_distance(a, b))
        for key, a in probes
        for target_key, b in targets
        if key == target_key
    ]
    assert collect_sorted_rows(result) == sorted(
        pair for pair in pairs if pair[-1] <= 2
    )


@pytest.mark.parametrize("tail_values", [100_000, 40])
def test_sigma_clipping_is_exact_regardless_of_tail_size(spark, tail_values):
    rng = random.Random(5)
    rows = [
        (random_skewed_key(rng), int(rng.lognormvariate(5, 0.9)) - 50)
        for _ in range(1500)
    ]
    rows += [
        ("single", 3),
        *[("flat", 9)] * 4,
        *[("spike", 0)] * 30,
        ("spike", 4_000_000_000),
    ]
    result = iterative_sigma_clip(
        spark.createDataFrame(rows, "key string, x long"), ["key"], "x", 3, tail_values
    )
    assert {key: tuple(stats) for key, *stats in result.collect()} == {
        key: pytest.approx(sigma_clip(values))
        for key, values in group_rows(rows).items()
    }


@pytest.mark.parametrize(
    ("values", "kept"), [([10.0] * 9 + [100.0], 9), ([0.1] * 7, 0), ([1.0], 0), ([], 0)]
)
def test_sigma_filter(spark, values, kept):
    assert (
        filter_sigma(
            spark.createDataFrame([(x,) for x in values], "x double"), "x", 2
        ).count()
        == kept
    )


def test_lookup_cardinality_for_inner_left_and_null_safe_joins(spark):
    entries = [
        ("causa", 1, "RAIO", 1),
        ("causa", 2, "RAIO", 2),
        *[("causa", row, None, 0) for row in (3, 4, 5)],
    ]
    entries_df = spark.createDataFrame(
        entries, "dimension string, sheet_row long, label string, label_id long"
    )
    causes_df = spark.createDataFrame([("RAIO",), ("OUTRA",), (None,)], "cause string")

    def lookup_ids(lookup_df, **options):
        return collect_sorted_rows(
            lookup(causes_df, lookup_df, F.lit("causa"), "cause", "cause_id", **options)
        )

    assert lookup_ids(deduplicate_entries(entries_df), how="inner") == [("RAIO", 1)]
    assert lookup_ids(deduplicate_entries(entries_df), how="left") == [
        (None, None),
        ("OUTRA", None),
        ("RAIO", 1),
    ]
    assert lookup_ids(entries_df, how="inner", null_safe=True) == [
        *[(None, 0)] * 3,
        ("RAIO", 1),
        ("RAIO", 2),
    ]


def test_category_codes_support_high_cardinality(spark):
    result = category_codes(
        spark.range(120_000).selectExpr("id", "format_string('%06d', id) AS label"),
        "label",
        "code",
    )
    assert result.where("code = id").count() == 120_000


def test_category_codes_follow_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("Á",), ("B",), ("b",), (None,)], "city string")
    assert collect_sorted_rows(category_codes(df, "city", "code")) == [
        (None, -1),
        ("B", 0),
        ("b", 1),
        ("b", 1),
        ("Á", 2),
    ]
    with pytest.raises(TooManyValuesError):
        sorted_levels(df, ["city"], limit=2)
