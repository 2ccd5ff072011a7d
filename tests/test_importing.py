"""Tests for reading order files of varying size and layout and for row ID generation. All files are synthetic."""

import pytest
from pyspark.sql import functions as F

from fieldops.channels import COMMERCIAL
from fieldops.errors import MissingColumnsError
from fieldops.plans import importing
from fieldops.plans.importing import read_order_files
from fieldops.sources.delimited import read_delimited
from tests.support import collect_sorted_rows
from tests.workbook_builder import build_workbook

HEADER = ";".join(COMMERCIAL.headers)


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\N{ZERO WIDTH NO-BREAK SPACE}CREW;CITY\r\ncrew1;city1\r\n"
    )
    (tmp_path / "b [2] é%.csv").write_text("CITY;OTHER;CREW\ncity2;x;crew2\n")
    (tmp_path / "c.csv").write_text('CITY;CREW\n5" pipe;"crew\n3"\n')
    expected = [("crew\n3", '5" pipe'), ("crew1", "city1"), ("crew2", "city2")]
    assert (
        collect_sorted_rows(read_delimited(spark, str(tmp_path), ["CREW", "CITY"]))
        == expected
    )

    (tmp_path / "d.csv").write_text("CITY\ncity4\n")
    with pytest.raises(MissingColumnsError, match="d.csv"):
        read_delimited(spark, str(tmp_path), ["CREW", "CITY"])


def test_large_file_is_read_in_multiple_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "20k"})
    (tmp_path / "large.csv").write_text(
        "A;B\n" + "".join(f'{i};"x;""y"\n' for i in range(10_000))
    )
    df = read_delimited(
        spark, str(tmp_path / "large.csv"), ["B", "A"], ["file_block_start"]
    )
    (summary,) = (
        df.groupBy("B")
        .agg(F.count_distinct("A"), F.count_distinct("file_block_start"))
        .collect()
    )
    assert summary[:2] == ('x;"y', 10_000) and summary[2] > 4


def test_row_ids_are_unique_and_deterministic(spark, tmp_path, configure, monkeypatch):
    records = [f"PRI01;{i % 300}" for i in range(1000)] + ["A;;", ";;A"]
    (tmp_path / "march.CSV").write_text("\n".join([HEADER, *records]))
    first_run = collect_sorted_rows(read_order_files(spark, str(tmp_path), COMMERCIAL))
    assert len({row[0] for row in first_run}) == len(records)

    configure(
        {"spark.sql.files.maxPartitionBytes": "2k", "spark.sql.shuffle.partitions": "3"}
    )
    monkeypatch.setattr(importing, "_COPIES_PER_SHARE", 2)
    (tmp_path / "april.xlsx").write_bytes(
        build_workbook([COMMERCIAL.headers, ["PRI01", 1]])
    )
    second_run = collect_sorted_rows(read_order_files(spark, str(tmp_path), COMMERCIAL))
    assert (
        set(first_run) < set(second_run)
        and len({row[0] for row in second_run}) == len(records) + 1
    )
