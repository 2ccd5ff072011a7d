"""Tests for physical plan properties required at scale and for storage of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from fieldops.concurrency import run_concurrently
from fieldops.errors import SetupError
from fieldops.plans.etl import unified_visits
from fieldops.plans.workload import attach_order_counts, order_counts
from fieldops.reports.responses import response_outlier_audit, slowest_responses
from fieldops.scratch import (
    BROADCAST_LIMIT_SETTING,
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_scope,
    shared_folder,
    materialize_for_join,
)


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_unified_visits_uses_broadcast_joins_without_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(unified_visits(spark, awkward_dir))
    assert plan.count("BroadcastHashJoin") == 7
    for forbidden in (
        "hashpartitioning",
        "NestedLoop",
        "Cartesian",
        "Python",
        "loaded_at",
    ):
        assert forbidden not in plan


def test_skew_join_is_used_when_counts_exceed_broadcast_limit(
    spark, plan_of, configure
):
    configure(
        {
            BROADCAST_LIMIT_SETTING: "0",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    visits_df = spark.range(30_000, numPartitions=8).selectExpr(
        "'COMERCIAL' AS channel",
        "xxhash64(id) AS order_id",
        "if(id % 3 = 0, 'HOT', string(id % 1000)) AS crew",
        "string(id % 1000) AS city",
        "'EFETIVA' AS outcome",
        "timestamp_ntz'2024-03-01' + make_dt_interval(int(id % 2)) AS travel_start",
    )
    joined_df = attach_order_counts(
        visits_df, materialize_for_join(order_counts(visits_df))
    )
    workloads = {
        (row.crew_orders_month, row.crew_orders_day)
        for row in joined_df.collect()
        if row.crew == "HOT"
    }
    assert workloads == {(10_000, 5_000)}
    assert "skew=true" in plan_of(joined_df)


def test_report_prunes_unused_columns(spark, awkward_dir, plan_of):
    plan = plan_of(response_outlier_audit(spark, awkward_dir))
    for pruned_column in ("ocorrencia", "fim_deslocamento", "fim_execucao"):
        assert pruned_column not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(slowest_responses(spark, awkward_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
    assert "IsNotNull(data_abertura)" in plan


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(shared_dir in file for file in files)


def test_scratch_scope_deletes_only_its_own_files(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    existing_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert existing_file.exists() and write_scratch_file().exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
