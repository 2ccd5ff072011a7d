"""Tests for the channel ETL, using hand-computed results, and for batch job output files."""

import csv
import io
import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from fieldops.channels import COMMERCIAL, OUTCOME_EFFECTIVE, EMERGENCY, OUTCOME_FAILED
from fieldops.errors import MissingColumnsError, MissingInputError
from fieldops.plans import etl
from fieldops.plans.exports import export_unified_csv
from fieldops.reports.kpis import order_kpis
from fieldops.reports.maps import city_map_layer
from fieldops.schemas import COUNTS, TIMES
from fieldops.sources import delimited
from fieldops.sources.outputs import OutputFolder
from tests.samples import BOUNDARIES, make_visit, write_inputs
from tests.support import read_export_parts, load_table, collect_sorted_rows


def parse_timestamps(day, times):
    return [
        None if time == "-" else datetime.fromisoformat(f"2024-03-0{day} {time}")
        for time in times.split()
    ]


def test_commercial_etl_matches_hand_computed_results(spark, tmp_path):
    rows = [
        (
            "PIR01",
            1,
            "CATALAO",
            OUTCOME_FAILED,
            parse_timestamps(1, "08:00 08:30 08:50 09:00 09:40"),
        ),
        ("PRI01", 2, "CATALAO", None, parse_timestamps(1, "09:00 - - - -")),
        (
            "PRI01",
            1,
            "CATALAO",
            OUTCOME_FAILED,
            parse_timestamps(2, "08:00 09:31:30 09:00 - 08:55"),
        ),
        (
            "CAT02",
            3,
            "GOIANIA",
            OUTCOME_EFFECTIVE,
            parse_timestamps(2, "10:00 09:58:30 10:10 10:10 10:40"),
        ),
        (
            "XXX09",
            4,
            "CATALAO",
            OUTCOME_FAILED,
            parse_timestamps(2, "11:00 11:40 12:00 12:00 12:30"),
        ),
    ]
    visits = [
        make_visit(
            COMMERCIAL,
            key,
            crew=crew,
            order_ref=order,
            city=city,
            outcome=outcome,
            **dict(zip(TIMES, times)),
        )
        for key, (crew, order, city, outcome, times) in enumerate(rows)
    ]
    result = etl.commercial_etl(spark, write_inputs(tmp_path, visits))

    # The visit with no crew lookup match is dropped, but still counts toward the 40-minute mean lag and failure counts.
    assert collect_sorted_rows(
        result.select("row_id", "crew_id", *TIMES[1:], "response_min", *COUNTS)
    ) == [
        (0, 1, *parse_timestamps(1, "08:30 08:50 09:00 09:40"), 30, 2, 2, 2, 1),
        (1, 1, *parse_timestamps(1, "09:40 10:40 10:40 11:40"), 40, 2, 2, 2, 1),
        (2, 1, *parse_timestamps(2, "09:31:30 09:31:30 09:00 09:00"), 91, 2, 1, 2, 2),
        (3, 2, *parse_timestamps(2, "09:58:30 10:10 10:10 10:40"), -1, 1, 1, 0, 0),
    ]


def test_kpis_can_be_filtered(spark, tmp_path):
    visits = [
        make_visit(COMMERCIAL, 1),
        make_visit(EMERGENCY, 1, outcome=OUTCOME_FAILED),
        make_visit(COMMERCIAL, 2, city="CATALAO"),
    ]
    kpis = order_kpis(
        etl.resolved_visits(spark, write_inputs(tmp_path, visits)),
        ["crew"],
        {"city": "GOIANIA"},
    )
    assert collect_sorted_rows(kpis) == [("PRI01", 2, 2, 1, 0.5, 30.0, 20.0, 70.0)]


def test_missing_tables_and_columns_raise(spark, awkward_dir, tmp_path):
    with pytest.raises(MissingInputError):
        etl.commercial_etl(spark, str(tmp_path))
    incomplete_table = load_table(awkward_dir, "commercial_orders").drop(
        ["prefixo", "fim_execucao"]
    )
    pq.write_table(incomplete_table, tmp_path / "commercial_orders.parquet")
    with pytest.raises(MissingColumnsError, match="prefixo, fim_execucao"):
        etl.commercial_etl(spark, str(tmp_path))


def test_union_treats_missing_channel_as_empty_but_raises_on_corrupt_data(
    spark, tmp_path
):
    output = OutputFolder(spark, str(tmp_path))
    assert etl.run_union(output).count() == 0

    (tmp_path / "tables" / "emergency").mkdir()
    (tmp_path / "tables" / "emergency" / "part-0.parquet").write_text(
        "made-up junk instead of Parquet"
    )
    with pytest.raises(Py4JJavaError):
        etl.run_union(output)


def test_read_delimited_selects_by_header_and_handles_invalid_bytes_and_null_tokens(
    spark, tmp_path
):
    # The invalid UTF-8 bytes are synthetic test data.
    (tmp_path / "sheet.csv").write_bytes(
        b'\xef\xbb\xbfA;B C;D\r\nGOI\xffAS;"x;\n""y""";1\r\nNULL; z ;2\r\n'
    )
    df = delimited.read_delimited(spark, str(tmp_path), ["B C", "A"])
    assert collect_sorted_rows(df) == [(" z ", None), ('x;\n"y"', "GOIAS")]


def test_large_export_is_split_into_part_files_with_headers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(delimited, "MAX_RECORDS_PER_FILE", 2)
    OutputFolder(spark, str(tmp_path)).export(
        "numbers", spark.range(5, numPartitions=1), {"id": "ID"}
    )
    assert read_export_parts(tmp_path, "numbers") == [
        (["ID"], "0\n1\n"),
        (["ID"], "2\n3\n"),
        (["ID"], "4\n"),
    ]


@pytest.mark.parametrize(("chosen", "codec"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_tables_use_zstd_unless_session_sets_codec(spark, tmp_path, chosen, codec):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    written_df = OutputFolder(session, str(tmp_path)).write_table(
        "numbers", session.range(3, numPartitions=1)
    )
    (part,) = (tmp_path / "tables" / "numbers").glob("*.parquet")
    assert pq.read_metadata(part).row_group(0).column(0).compression == codec
    assert collect_sorted_rows(written_df) == [(0,), (1,), (2,)]


def test_map_layer_is_valid_geojson(spark, awkward_dir, tmp_path):
    layer = {
        row.feature_id: row
        for row in city_map_layer(spark, awkward_dir, str(tmp_path)).collect()
    }
    parts = (tmp_path / "exports" / "city_map_layer").glob("part-*")
    features = {
        record["id"]: record
        for part in parts
        for record in map(json.loads, part.read_bytes().splitlines())
    }

    assert features.keys() == {feature_id for feature_id, _, _ in BOUNDARIES}
    assert features[2]["geometry"] == json.loads(layer[2].geojson)
    assert features[6]["geometry"] is None and features[7]["geometry"] is None
    for feature_id, feature in features.items():
        assert feature["properties"] == {
            name: layer[feature_id][name] for name in feature["properties"]
        }
        assert len(feature["properties"]) == 7
