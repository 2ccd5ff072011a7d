"""Version history of the lookup sheet, where each delivered workbook is one version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.headers import LOOKUP_HEADERS
from fieldops.operators.lookups import deduplicate_entries, unpivot_lists
from fieldops.operators.ordering import add_row_index
from fieldops.plans.cleaning import conform_sheets
from fieldops.plans.intake import skipped_files
from fieldops.plans.labels import lookup_list_for
from fieldops.plans.staging import STAGED_LOOKUP_TABLE, stage_lookup
from fieldops.schemas import LABEL_IDS, LOOKUP_IDS
from fieldops.scratch import materialize, materialize_for_join
from fieldops.sources.deliveries import (
    LOOKUP_CHANNEL,
    mark_single_delivery,
    read_lookup_deliveries,
)
from fieldops.sources.outputs import OutputFolder
from fieldops.sources.tables import read_order_sheets
from fieldops.sources.workbooks import decode_workbooks

SKIPPED_TABLE = "skipped_lookup_workbooks"
HISTORY_TABLE = "lookup_id_history"

_DELIVERY_ORDER = ("loaded_at", "file_id")
_RUN_KEY = ["dimension", "label", "first_file_id"]


def _load_lookup_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    deliveries = mark_single_delivery(read_lookup_deliveries(spark, input_dir))
    return materialize(
        decode_workbooks(deliveries, {LOOKUP_CHANNEL: list(LOOKUP_HEADERS.values())})
    )


def _stage_lookup_versions(decoded: DataFrame) -> DataFrame:
    columns = [
        F.col("fields")[index].alias(name) for index, name in enumerate(LOOKUP_HEADERS)
    ]
    rows = decoded.where("fields IS NOT NULL").select(
        *_DELIVERY_ORDER, F.col("position").alias("sheet_row"), *columns
    )
    return stage_lookup(rows, keep=_DELIVERY_ORDER)


def ingest_lookup_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage every delivered lookup workbook and publish the latest version as the lookup sheet.

    ``input_dir`` contains the deliveries table, or is a workbook or a folder of workbooks. Labels are not
    normalized. Invalid files are skipped and reported, and a file with no rows is never selected as the latest.
    """
    output = OutputFolder(spark, output_dir)
    decoded = _load_lookup_workbooks(spark, input_dir)
    output.write_table(SKIPPED_TABLE, skipped_files(decoded).drop("channel"))
    staged = _stage_lookup_versions(decoded)
    (latest_id,) = staged.agg(F.max_by("file_id", F.struct(*_DELIVERY_ORDER))).first()
    output.publish(
        STAGED_LOOKUP_TABLE,
        staged.where(F.col("file_id") == latest_id).drop(*_DELIVERY_ORDER),
        LOOKUP_HEADERS,
    )
    return staged.drop("loaded_at")


def build_id_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per dimension, label and run of consecutive versions with the same id."""
    versions = materialize_for_join(
        add_row_index(
            staged.select(*_DELIVERY_ORDER).distinct(), _DELIVERY_ORDER, "version"
        )
    )
    unpivoted = unpivot_lists(staged, LOOKUP_IDS, keep=["file_id"])
    entries = deduplicate_entries(unpivoted, within=["file_id"]).join(
        versions, "file_id"
    )

    window = Window.partitionBy("dimension", "label").orderBy("version")
    is_consecutive = F.lag("version").over(window) == F.col("version") - 1
    is_unchanged = F.coalesce(
        is_consecutive & (F.lag("label_id").over(window) == F.col("label_id")),
        F.lit(False),
    )
    flagged = entries.withColumns(
        {"begins": (~is_unchanged).cast("int"), "next": F.lead("version").over(window)}
    )
    runs = (
        flagged.withColumn("run", F.sum("begins").over(window))
        .groupBy("dimension", "label", "run", "label_id")
        .agg(
            F.min_by("file_id", "version").alias("first_file_id"),
            F.min("loaded_at").alias("valid_from"),
            (F.max("version") + 1).alias("version"),
            F.max_by("next", "version").alias("next"),
        )
    )
    end_reason = "CASE WHEN next = version THEN 'renumbered' WHEN file_id IS NOT NULL THEN 'removed' END AS end_reason"
    with_end_version = runs.join(versions, "version", "left")
    return with_end_version.selectExpr(
        *_RUN_KEY, "label_id", "valid_from", "loaded_at AS valid_to", end_reason
    )


def lookup_id_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the id history of every label, with the number of visits loaded in each validity interval.

    An id is valid from the load time of the first workbook that contains it until the load time of the first
    that renumbers or removes the label. A label that is re-added starts a new row.
    """
    runs = materialize_for_join(
        build_id_history(
            _stage_lookup_versions(_load_lookup_workbooks(spark, input_dir))
        )
    )
    visits = conform_sheets(read_order_sheets(spark, input_dir), keep=["loaded_at"])
    labels = [
        F.struct(lookup_list_for(label).alias("dimension"), F.col(label).alias("label"))
        for label in LABEL_IDS
    ]
    visit_counts = (
        visits.select("loaded_at", F.inline(F.array(*labels)))
        .join(runs, ["dimension", "label"])
        .where("loaded_at >= valid_from AND (valid_to IS NULL OR loaded_at < valid_to)")
        .groupBy(*_RUN_KEY)
        .agg(F.count("*").alias("visits"))
    )
    history = visit_counts.join(runs, _RUN_KEY, "right").select(
        *runs.columns, F.coalesce("visits", F.lit(0)).alias("visits")
    )
    return OutputFolder(spark, output_dir).write_table(HISTORY_TABLE, history)
