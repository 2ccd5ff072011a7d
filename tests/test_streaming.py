"""Test that streaming results match batch results for any micro-batch boundaries and after a mid-batch failure."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from fieldops.channels import EMERGENCY
from fieldops.ml.training import score
from fieldops.plans.cleaning import conform_orders
from fieldops.schemas import DELIVERIES
from fieldops.sources.batch_tables import DELETED_COLUMN, KeyedTable
from fieldops.streaming.bursts import stream_emergency_bursts
from fieldops.streaming.intake import (
    LIVE_CSV_ORDERS_TABLE,
    LIVE_REJECTED_TABLE,
    stream_csv_intake,
)
from tests.brute_force import parse_time, read_csv_file
from tests.samples import make_visit, write_part, write_visits
from tests.support import load_table, collect_sorted_rows


def remove_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a failure between writing a batch and committing it."""
    last_commit = max(
        output_dir.glob("progress/*/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


def test_late_arriving_request_merges_two_bursts(spark, tmp_path):
    def event_time(minutes):
        return datetime(2024, 3, 1, 22) + timedelta(minutes=minutes)

    def ingest_requests(part, requests):
        rows = [
            make_visit(
                EMERGENCY, minute, order_ref=ref, requested_at=event_time(minute)
            )
            for minute, ref in requests.items()
        ]
        write_visits(tmp_path / "in", rows, part)
        return collect_sorted_rows(
            stream_emergency_bursts(
                spark, str(tmp_path / "in"), str(tmp_path / "out")
            ).drop("city")
        )

    initial_bursts = ingest_requests(
        0, {0: "1", 10: "2", 20: "3", 140: "3", 150: "4", 160: "5", 221: "6"}
    )
    assert initial_bursts == [
        (event_time(0), event_time(20), 3, 3),
        (event_time(140), event_time(160), 3, 3),
    ]
    assert ingest_requests(1, {80: "1"}) == [(event_time(0), event_time(160), 5, 7)]


def test_redelivered_file_is_ingested_exactly_once(spark, medium_dir, tmp_path):
    files = [
        list(row.values())
        for row in load_table(medium_dir, "order_csv_files").to_pylist()
    ]
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_part(input_dir, "order_csv_files", DELIVERIES, files[30:] + files[-3:])
    stream_csv_intake(spark, str(input_dir), str(output_dir))
    remove_last_commit(output_dir)
    write_part(input_dir, "order_csv_files", DELIVERIES, files[:45], part=1)
    totals_df = stream_csv_intake(spark, str(input_dir), str(output_dir))

    daily_counts = defaultdict(Counter)
    for _, channel, _, content, loaded_at in {file[0]: file for file in files}.values():
        status, records = read_csv_file(channel, content)
        invalid_timestamp_count = sum(
            text is not None and not parse_time(text)
            for record in records
            for text in record[-5:]
        )
        daily_counts[channel, loaded_at.date()].update(
            files=1,
            rejected=status != "ok",
            records=len(records),
            bad=invalid_timestamp_count,
        )
    assert collect_sorted_rows(totals_df) == sorted(
        (*key, *counts.values()) for key, counts in daily_counts.items()
    )
    for table, metric in (
        (LIVE_CSV_ORDERS_TABLE, "records"),
        (LIVE_REJECTED_TABLE, "rejected"),
    ):
        assert spark.read.parquet(str(output_dir / "tables" / table)).count() == sum(
            counts[metric] for counts in daily_counts.values()
        )


def test_keyed_table_upsert_keeps_latest_rows_across_snapshots(spark, tmp_path):
    schema = spark.range(0).selectExpr("id", "id AS value").schema
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], batches_per_snapshot=2)
    expected = {}
    for batch_id in range(6):
        previous_rows = sorted(expected.items())
        changes_df = spark.range(batch_id, batch_id + 3).withColumn(
            "value", F.lit(batch_id).cast("bigint")
        )
        for _ in range(2):
            table.upsert(
                changes_df.withColumn(DELETED_COLUMN, F.col("id") == 2 * batch_id),
                batch_id,
            )
        expected |= dict.fromkeys(range(batch_id, batch_id + 3), batch_id)
        expected.pop(2 * batch_id, None)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert collect_sorted_rows(table.read(before=batch_id)) == previous_rows
    assert table.last_batch() == 5
    assert {path.name for path in (tmp_path / "snapshots").iterdir()} == {
        "batch=2",
        "batch=4",
    }


def test_keyed_table_prunes_old_batches_but_preserves_files_from_other_runs(
    spark, tmp_path
):
    KeyedTable(spark, str(tmp_path), spark.range(0).schema, ["id"]).upsert(
        spark.range(1), 0
    )
    table = KeyedTable(
        spark, str(tmp_path), spark.range(0).schema, ["id"], batches_per_snapshot=2
    )
    for batch_id in range(1, 12):
        table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(table.read()) == [(key,) for key in range(12)]
    assert {path.name for path in (tmp_path / "snapshots").iterdir()} == {
        "batch=0",
        "batch=8",
        "batch=10",
    }
    assert {path.name for path in (tmp_path / "changes").iterdir()} == {
        "batch=9",
        "batch=10",
        "batch=11",
    }
