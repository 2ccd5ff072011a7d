"""Mix sources to target weights with proportionate-fair (Pfair) scheduling, implemented in pure Spark SQL.

Each source is shuffled and split into blocks with a fixed character count. With weight w, its block i (0-based)
has release slot floor(i / w) and deadline ceil((i + 1) / w). Each slot is assigned to the released block with
the earliest deadline, so after any t slots each source's block count differs from w * t by less than one.

Weights are integer shares of a period, after which the schedule repeats. Only one period is scheduled;
each block's slot is then derived by arithmetic and a join with that schedule. A period can be as long as the
whole mixture, so it is split into intervals that are scheduled in parallel from their exact initial states.
"""

import json
import math
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.errors import SetupError
from fieldops.llm.rows import row_key, row_struct
from fieldops.llm.tables import read_documents
from fieldops.operators.joins import null_safe_join
from fieldops.operators.ordering import add_running_total
from fieldops.operators.sampling import SEED
from fieldops.scratch import collect_bounded, materialize, materialize_for_join

BLOCK_CHARS = 8192
# Explicit weights are rounded to a precision of about 1 / RESOLUTION, unless a smaller denominator is exact.
RESOLUTION = 10_000
MAX_SOURCES = 5_000
# Number of slots per scheduling interval. Does not affect the resulting schedule.
STRETCH_SLOTS = 2_000
SCHEDULE_COLUMNS = (
    "slot",
    "block_offset",
    "block",
    "epoch",
    "release",
    "deadline",
    "target_weight",
)

# Backlog (blocks released but not yet scheduled) at each slot, from an interval's start back to the previous one's.
_BACKLOGS_SQL = """
transform(
    sequence(opening, greatest(opening - stretch + 1, 0), -1),
    slot -> aggregate(shares, -slot, (waiting, share) -> waiting + (slot * share + period - 1) div period)
)
"""

# In descending deadline order, assign each source's latest block the highest free position within the minimum backlog
# since its release. A block with no free position cannot still be pending, so it has already been scheduled.
_SERVED_BLOCKS_SQL = """
aggregate(
    sort_array(newest, false),
    named_struct('free', sequence(1, size(newest)), 'lanes', cast(array() AS array<struct<lane: int, served: bigint>>)),
    (state, head) -> transform(
        array(coalesce(array_max(filter(state.free, place -> place <= head.room)), 0)),
        place -> named_struct(
            'free', array_remove(state.free, place),
            'lanes', concat(state.lanes, array(named_struct('lane', head.lane, 'served', head.block + int(place = 0))))
        )
    )[0],
    state -> sort_array(state.lanes).served
)
"""

# Earliest-deadline-first scheduling of one interval. A source's next block is eligible from its release slot onward.
_INTERVAL_SCHEDULE_SQL = """
aggregate(
    sequence(opening, least(opening + stretch, period) - 1),
    named_struct('served', served_before, 'order', cast(array() AS array<int>)),
    (state, slot) -> transform(
        array(array_min(transform(state.served, (served, i) -> if(
            served * period div shares[i] <= slot,
            named_struct('deadline', ((served + 1) * period + shares[i] - 1) div shares[i], 'lane', i),
            NULL
        ))).lane),
        lane -> named_struct(
            'served', transform(state.served, (served, i) -> served + int(i = lane)),
            'order', concat(state.order, array(lane))
        )
    )[0],
    state -> state.order
)
"""

type Weights = Mapping[str | None, float]


class _MixtureTarget(NamedTuple):
    """Each source's integer share of a period, and the length of the mixture in blocks."""

    shares: dict[str | None, int]
    slots: int


def _to_integer_shares(weights: Weights) -> dict[str | None, int]:
    if len(weights) > MAX_SOURCES or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise SetupError(
            f"weights must be finite and not negative, for at most {MAX_SOURCES} sources"
        )
    exact_weights = {
        source: Fraction(str(weight))
        for source, weight in weights.items()
        if weight > 0
    }
    total = sum(exact_weights.values())
    period = min(
        math.lcm(*((weight / total).denominator for weight in exact_weights.values())),
        RESOLUTION,
    )
    return {
        source: max(1, round(weight / total * period))
        for source, weight in exact_weights.items()
    }


def _build_weighted_target(
    weights: Weights, block_counts: Mapping[str | None, int], epochs: int
) -> _MixtureTarget:
    """Build a target that ends when the first weighted source runs out of blocks."""
    shares = _to_integer_shares(
        {source: weight for source, weight in weights.items() if source in block_counts}
    )
    period = sum(shares.values())
    return _MixtureTarget(
        shares,
        min(
            (
                epochs * block_counts[source] * period // share
                for source, share in shares.items()
            ),
            default=0,
        ),
    )


def _build_tempered_target(block_counts: Mapping[str | None, int]) -> _MixtureTarget:
    """Downsample above-average sources to the geometric mean of their size and the mean size; use the rest in full."""
    total = sum(block_counts.values())
    shares = {
        source: min(size, math.ceil(math.sqrt(size * total / len(block_counts))))
        for source, size in block_counts.items()
    }
    return _MixtureTarget(shares, sum(shares.values()))


def _get_latest_released_blocks(intervals: DataFrame) -> DataFrame:
    """Return each source's latest block released before each interval start (``opening``).

    ``room`` is the minimum backlog since the block's release. All earlier blocks were due by the
    interval start, so only these can still be pending.
    """
    latest_blocks = (
        intervals.withColumn("backlogs", F.expr(_BACKLOGS_SQL))
        .selectExpr(
            "opening",
            "period",
            "stretch",
            "backlogs",
            "posexplode(shares) AS (lane, share)",
        )
        .withColumn("block", F.expr("(opening * share + period - 1) div period - 1"))
        .withColumn("deadline", F.expr("((block + 1) * period + share - 1) div share"))
        .withColumn(
            "age", F.expr("int(least(opening - block * period div share, stretch))")
        )
        .selectExpr(
            "opening",
            "deadline",
            "lane",
            "block",
            "array_min(slice(backlogs, 1, age)) AS room",
        )
        .withColumn(
            "room",
            F.min("room").over(Window.partitionBy("lane", "block").orderBy("opening")),
        )
    )
    return latest_blocks.groupBy("opening").agg(
        F.collect_list(F.struct("deadline", "lane", "block", "room")).alias("newest")
    )


def build_period_schedule(
    spark: SparkSession, shares: Mapping[str | None, int]
) -> DataFrame:
    """Return each ``source`` with its ``share`` and its ``slots`` in one period, breaking deadline ties by source name.

    A source has one row per interval in which it is scheduled, listing the slots of its blocks from ``first_block`` onward.
    """
    sources = sorted(shares, key=lambda source: (source is None, source))
    period = sum(shares.values())
    source_array = F.from_json(F.lit(json.dumps(sources)), "array<string>")
    share_array = F.from_json(
        F.lit(json.dumps([shares[source] for source in sources])), "array<bigint>"
    )
    parameters = {
        "shares": share_array,
        "period": F.lit(period).cast("bigint"),
        "stretch": F.lit(STRETCH_SLOTS),
    }
    num_partitions = max(
        1, min(-(-period // STRETCH_SLOTS), spark.sparkContext.defaultParallelism)
    )
    intervals = (
        spark.range(0, period, STRETCH_SLOTS, num_partitions)
        .toDF("opening")
        .withColumns(parameters)
    )
    # Repartition explicitly: these rows are expensive to process, but so few that Spark would coalesce them into one task.
    states = (
        _get_latest_released_blocks(intervals)
        .repartition(num_partitions)
        .withColumns({**parameters, "served_before": F.expr(_SERVED_BLOCKS_SQL)})
    )
    assignments = states.selectExpr(
        "opening",
        "served_before",
        f"posexplode({_INTERVAL_SCHEDULE_SQL}) AS (step, lane)",
    )
    by_interval = assignments.groupBy(
        "lane", F.expr("served_before[lane] AS first_block")
    )
    schedule = by_interval.agg(
        F.expr("sort_array(collect_list(opening + step)) AS slots")
    )
    return schedule.select(
        source_array[schedule.lane].alias("source"),
        share_array[schedule.lane].alias("share"),
        "first_block",
        "slots",
    )


def _schedule_spans(
    docs: DataFrame,
    weights: Weights | None,
    block_chars: int,
    slots: int | None,
    epochs: int,
    seed: int,
) -> DataFrame:
    """Compute the spans for :func:`schedule_blocks`, identifying documents by ``key``."""
    if block_chars < 1 or epochs < 1:
        raise SetupError("block_chars and epochs must be positive")
    char_count = F.greatest(F.length("text"), F.lit(1))
    grouped_docs = docs.select(
        row_key(), F.col("source").cast("string"), char_count.alias("chars")
    ).groupBy("key", "source")
    doc_sizes = materialize(grouped_docs.agg(F.sum("chars").alias("chars")))
    block_counts = doc_sizes.groupBy("source").agg(
        F.expr(f"(sum(chars) + {block_chars - 1}) div {block_chars} AS blocks")
    )
    block_counts = materialize_for_join(block_counts)
    if weights is None:
        target = _build_tempered_target(
            dict(collect_bounded(block_counts, MAX_SOURCES, "sources"))
        )
    else:
        weighted_sources = block_counts.where(
            F.isnull("source") | F.col("source").isin(list(weights))
        )
        target = _build_weighted_target(
            weights, dict(weighted_sources.collect()), epochs
        )

    period = sum(target.shares.values())
    schedule = materialize(build_period_schedule(docs.sparkSession, target.shares))
    shares = schedule.where("first_block = 0").select("source", "share")
    source_stats = materialize_for_join(
        null_safe_join(shares, block_counts, ["source"], "inner")
    )
    slot_lookup = schedule.selectExpr(
        "source", "first_block", "posexplode(slots) AS (step, period_slot)"
    )
    slot_lookup = materialize_for_join(
        slot_lookup.selectExpr("source", "first_block + step AS turn", "period_slot")
    )
    shuffled_docs = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "key"))
    doc_offsets = add_running_total(
        shuffled_docs, ["source"], ["draw", "key"], "chars", "before"
    )
    last_block_sql = f"(before + chars - 1) div {block_chars}"
    spans = (
        null_safe_join(doc_offsets, source_stats, ["source"], "inner")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn(
            "covered",
            F.explode(F.expr(f"sequence(before div {block_chars}, {last_block_sql})")),
        )
        .withColumn("block", F.expr("epoch * blocks + covered"))
        .withColumn("start", F.expr(f"greatest(covered * {block_chars} - before, 0)"))
        .withColumn("turn", F.expr("block % share"))
    )
    return (
        null_safe_join(spans, slot_lookup, ["source", "turn"], "inner")
        .selectExpr(
            "key",
            "source",
            "start",
            f"least((covered + 1) * {block_chars} - before, chars) - start AS length",
            f"block div share * {period} + period_slot AS slot",
            f"(before + start) % {block_chars} AS block_offset",
            "block",
            "epoch",
            f"block * {period} div share AS release",
            f"((block + 1) * {period} + share - 1) div share AS deadline",
            f"share / {period} AS target_weight",
        )
        .where(F.col("slot") < (target.slots if slots is None else slots))
    )


def schedule_blocks(
    docs: DataFrame,
    weights: Weights | None = None,
    block_chars: int = BLOCK_CHARS,
    slots: int | None = None,
    epochs: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Return the mixture as text spans: ``doc_id``, ``source``, ``start``, ``length`` and ``SCHEDULE_COLUMNS``.

    Mixture order is given by ``slot``, then ``block_offset``. A document has one span per block it overlaps,
    so every slot is filled exactly regardless of text length, except for the last block of a source.

    ``weights`` gives each ``source`` its share of characters. Sources without a positive weight are excluded,
    and weights without documents are ignored. The mixture is ``slots`` blocks long. By default it ends when
    the first source is exhausted after ``epochs`` passes; if it is longer, exhausted sources' slots stay empty.
    Without ``weights``, sources up to the mean size are used in full and larger ones are downsampled to the
    geometric mean of their size and the mean size. Exceeding ``MAX_SOURCES`` raises an error.

    Null and empty texts count as one character. Null is a valid source and a valid id. Duplicate rows
    count as one text of their combined length. Empty input produces an empty mixture. Other columns are
    ignored regardless of name.
    """
    spans = _schedule_spans(docs, weights, block_chars, slots, epochs, seed)
    return spans.select("key.doc_id", *spans.drop("key").columns)


def mix_documents(
    docs: DataFrame,
    weights: Weights | None = None,
    block_chars: int = BLOCK_CHARS,
    slots: int | None = None,
    epochs: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Return the full rows of documents that start in a slot of :func:`schedule_blocks`, in schedule order."""
    first_spans = _schedule_spans(
        docs, weights, block_chars, slots, epochs, seed
    ).where("start = 0")
    positions = materialize_for_join(
        first_spans.select("key", "source", "slot", "block_offset")
    )
    keyed_docs = docs.select(row_key(), F.col("source").cast("string"), row_struct())
    return (
        null_safe_join(keyed_docs, positions, ["key", "source"], "inner")
        .orderBy("slot", "block_offset")
        .select("row.*")
    )


def source_mixing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Interleave the sources, downsampling oversized ones, and return the text spans in each slot."""
    return schedule_blocks(read_documents(spark, input_dir))
