"""CSV exports for spreadsheet users. Each job reads its output files back and returns the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.times import decimal_minutes
from fieldops.headers import UNIFIED_HEADERS
from fieldops.plans.cleaning import repair_timeline
from fieldops.plans.etl import UNIFIED_TABLE, unified_visits
from fieldops.plans.features import DURATIONS
from fieldops.schemas import LABEL_IDS, VISIT_KEY
from fieldops.sources.delimited import record_text
from fieldops.sources.outputs import OutputFolder

DURATIONS_EXPORT = "durations"


def export_unified_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the unified table and return each distinct exported record with its occurrence count."""
    output = OutputFolder(spark, output_dir)
    output.export(UNIFIED_TABLE, unified_visits(spark, input_dir), UNIFIED_HEADERS)
    exported = output.read_export(UNIFIED_TABLE, UNIFIED_HEADERS)
    records = exported.select(
        record_text(UNIFIED_HEADERS, free_text=LABEL_IDS).alias("record_text")
    )
    return records.groupBy("record_text").agg(F.count("*").alias("copies"))


def export_fixed_decimals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every visit's service, work and travel minutes with exactly two decimal places."""
    output = OutputFolder(spark, output_dir)
    durations = {
        name: decimal_minutes(F.col(start), F.col(end))
        for name, (start, end) in DURATIONS.items()
    }
    headers = {name: name for name in (*VISIT_KEY, *durations)}
    output.export(
        DURATIONS_EXPORT,
        repair_timeline(spark, input_dir).withColumns(durations),
        headers,
    )
    return output.read_export(DURATIONS_EXPORT, headers).withColumn(
        "row_id", F.col("row_id").cast("bigint")
    )
