"""Test report jobs on small sets of synthetic visits against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from fieldops.catalog import JOBS
from fieldops.channels import COMMERCIAL, EMERGENCY, OUTCOME_FAILED
from fieldops.schemas import TIMES
from tests.samples import make_visit, write_inputs
from tests.support import collect_sorted_rows

COM, EME = COMMERCIAL.name, EMERGENCY.name


def make_visit_timestamps(day, hour=8, minutes=(0, 30, 50, 60, 100), year=2024):
    """Build the five timestamps of a March visit from minute offsets relative to the given hour."""
    start = datetime(year, 3, day, hour)
    return {
        name: None if offset is None else start + timedelta(minutes=offset)
        for name, offset in zip(TIMES, minutes)
    }


def march_date(day):
    return date(2024, 3, day)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, visits, *columns):
        result_df = JOBS[job_name](spark, write_inputs(tmp_path, visits))
        rows = collect_sorted_rows(result_df.select(*columns) if columns else result_df)
        return [
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_job


def test_emergency_etl(run):
    visits = [
        make_visit(
            EMERGENCY,
            1,
            order_ref=" 7 -1",
            order_type="UNLISTED",
            outcome=OUTCOME_FAILED,
        ),
        make_visit(
            EMERGENCY, 2, order_ref="S/N", order_type=None, outcome=OUTCOME_FAILED
        ),
        make_visit(
            EMERGENCY,
            3,
            order_ref=None,
            outcome=OUTCOME_FAILED,
            **make_visit_timestamps(2),
        ),
        make_visit(
            EMERGENCY,
            4,
            order_ref="8-1",
            order_subtype="UNLISTED",
            **make_visit_timestamps(2),
        ),
    ]
    count_columns = (
        "crew_orders_month",
        "crew_orders_day",
        "city_failed_month",
        "city_failed_day",
    )
    assert run(
        "emergency_etl", visits, "row_id", "order_id", "type_id", *count_columns
    ) == [
        (1, 7, None, 3, 2, 2, 2),
        (2, 0, None, 3, 2, 2, 2),
        (3, 0, 1, 3, 2, 2, 1),
    ]


def test_kpi_cube_counts_distinct_orders_at_each_grouping_level(run):
    revisit = make_visit(
        COMMERCIAL, 2, order_ref=1, crew="CAT02", **make_visit_timestamps(2)
    )
    visits = [
        make_visit(COMMERCIAL, 1, outcome=OUTCOME_FAILED),
        revisit,
        make_visit(EMERGENCY, 1),
    ]
    expected_by_crew = [
        *[
            (None, "2024-03", 3, 2, 1, 0.5),
            (None, "2024-03-01", 2, 2, 1, 0.5),
            (None, "2024-03-02", 1, 1, 0, 0),
        ],
        *[(None, "ALL", 3, 2, 1, 0.5)],
        *[("CAT02", period, 1, 1, 0, 0) for period in ("2024-03", "2024-03-02", "ALL")],
        *[
            ("PRI01", period, 2, 2, 1, 0.5)
            for period in ("2024-03", "2024-03-01", "ALL")
        ],
    ]
    assert run("kpi_cube", visits) == [
        (city, *row, 30, 20, 70)
        for city in (None, "GOIANIA")
        for row in expected_by_crew
    ]


def test_rolling_failure_rate(run):
    visits = [
        make_visit(COMMERCIAL, 1, outcome=OUTCOME_FAILED),
        make_visit(COMMERCIAL, 2, order_ref=1, **make_visit_timestamps(7)),
        make_visit(COMMERCIAL, 3, **make_visit_timestamps(7)),
        make_visit(COMMERCIAL, 4, outcome=OUTCOME_FAILED, **make_visit_timestamps(8)),
        make_visit(COMMERCIAL, 5, order_ref=None, **make_visit_timestamps(16)),
    ]
    assert run("rolling_failure_rate", visits) == [
        ("GOIANIA", march_date(1), 1, 1, 1, None),
        ("GOIANIA", march_date(7), 2, 1, 0.5, None),
        ("GOIANIA", march_date(8), 3, 1, 0.3333, 1),
        ("GOIANIA", march_date(16), 0, 0, None, 0.3333),
    ]


def test_repeat_visit_rates(run):
    visits = [
        make_visit(COMMERCIAL, 1, outcome=OUTCOME_FAILED),
        make_visit(
            COMMERCIAL,
            2,
            order_ref=1,
            outcome=OUTCOME_FAILED,
            **make_visit_timestamps(2),
        ),
        make_visit(
            COMMERCIAL,
            3,
            order_ref=1,
            order_type="VISTORIA",
            **make_visit_timestamps(3, hour=10),
        ),
        make_visit(COMMERCIAL, 4, outcome=OUTCOME_FAILED),
        make_visit(COMMERCIAL, 5, order_ref=4),
        make_visit(COMMERCIAL, 6),
        make_visit(COMMERCIAL, 7, order_ref=0),
    ]
    assert run("repeat_visit_rates", visits) == [(COM, "CORTE", 3, 1, 2, 1, 50)]


def test_daily_backlog(run):
    visits = [
        make_visit(COMMERCIAL, 1),
        make_visit(COMMERCIAL, 2, travel_start=datetime(2024, 3, 4)),
        make_visit(COMMERCIAL, 3, order_ref=2, travel_start=datetime(2024, 3, 9)),
        make_visit(COMMERCIAL, 4, requested_at=datetime(2024, 3, 2)),
    ]
    daily_counts = [
        (march_date(1), 2, 1, 1),
        (march_date(2), 1, 1, 1),
        (march_date(4), 0, 1, 0),
    ]
    assert run("daily_backlog", visits) == [
        (COM, "GOIANIA", *row) for row in daily_counts
    ]


def test_demand_by_weekday_hour(run):
    visits = [
        make_visit(COMMERCIAL, row_id, **make_visit_timestamps(day))
        for row_id, day in ((1, 1), (2, 8), (3, 15))
    ]
    visits += [
        make_visit(COMMERCIAL, 4, **make_visit_timestamps(4, hour=23)),
        make_visit(COMMERCIAL, 5, order_ref=4, **make_visit_timestamps(5)),
    ]
    assert run("demand_by_weekday_hour", visits) == [
        (COM, "GOIANIA", 0, 23, 1, 0.25),
        (COM, "GOIANIA", 4, 8, 3, 0.75),
    ]


def test_worst_cities_by_month(run):
    city_counts = {
        "GOIANIA": (5, 2),
        "CATALAO": (10, 4),
        "RIO VERDE": (5, 1),
        "Goiânia": (4, 4),
        " ANAPOLIS ": (6, 0),
    }
    orders = [
        (city, OUTCOME_FAILED if n < failed else None)
        for city, (total, failed) in city_counts.items()
        for n in range(total)
    ]
    visits = [
        make_visit(COMMERCIAL, row_id, city=city, outcome=outcome)
        for row_id, (city, outcome) in enumerate(orders, 1)
    ]
    assert run(
        "worst_cities_by_month", visits, "city_rank", "city", "failure_rate"
    ) == [
        (1, "CATALAO - GO", 0.4),
        (1, "GOIANIA", 0.4),
        (3, "RIO VERDE - GO", 0.2),
    ]


def test_row_funnel(run):
    visits = [make_visit(COMMERCIAL, row_id) for row_id in range(8)] + [
        make_visit(COMMERCIAL, 8, crew="UNLISTED"),
        make_visit(
            COMMERCIAL, 9, **make_visit_timestamps(9, minutes=(-7201, 0, 20, 20, 30))
        ),
        make_visit(
            COMMERCIAL, 10, **make_visit_timestamps(1, minutes=(0, 0, 121, 121, 130))
        ),
        make_visit(
            COMMERCIAL, 11, **make_visit_timestamps(1, minutes=(0, 0, 120, 120, 130))
        ),
    ]
    stages = [(1, 12, 0), (2, 11, 1), (3, 10, 1), (4, 9, 1), (5, 8, 1)]
    expected = [(COM, *stage) for stage in stages] + [
        (EME, stage_no, 0, 0) for stage_no in range(1, 6)
    ]
    assert (
        run("row_funnel", visits, "channel", "stage_no", "rows_left", "rows_lost")
        == expected
    )


def test_daily_load_quality(run):
    visits = [
        make_visit(COMMERCIAL, 1, loaded_at=datetime(2024, 3, 2, 9, 40)),
        make_visit(COMMERCIAL, 2, order_ref=1, loaded_at=datetime(2024, 3, 2, 9, 41)),
        make_visit(
            COMMERCIAL, 3, loaded_at=datetime(2024, 3, 9), **dict.fromkeys(TIMES)
        ),
    ]
    assert run("daily_load_quality", visits) == [
        (COM, march_date(2), 2, 0, 1, 1),
        (COM, march_date(9), 1, 1, 0, 0),
    ]


def test_lookup_sheet_audit(run):
    audit = {name: tuple(counts) for name, *counts in run("lookup_sheet_audit", [])}
    assert audit == {
        "prefixo": (5, 2, 1, 1, 0, 0),
        "municipio": (7, 0, 0, 0, 0, 1),
        "efetividade": (3, 4, 0, 0, 0, 0),
        "tipo_servico_comercial": (3, 4, 0, 0, 1, 0),
        "subtipo_servico_comercial": (3, 4, 1, 0, 0, 0),
        "motivo_reclamacao_emergencia": (2, 5, 0, 0, 0, 1),
        "causa": (2, 5, 0, 0, 0, 1),
        **dict.fromkeys(("placa", "tipo_equipe", "perfil", "tipo"), (0, 7, 0, 0, 0, 0)),
    }


def test_timeline_repair_audit(run):
    timelines = [
        (0, 30, 20, 60, 50),
        (0, -10, None, None, None),
        (0, None, 5, 60, 100),
        (None,) * 5,
    ]
    visits = [
        make_visit(COMMERCIAL, row_id, **make_visit_timestamps(1, minutes=minutes))
        for row_id, minutes in enumerate(timelines)
    ]
    assert run("timeline_repair_audit", visits) == [
        (COM, 4, 2, 600_000_000, 1, 1, 1, 1, 2, 1, 1)
    ]


# Crew CAT02 and subtype URBANO each appear twice in their lookups, and the cause lookup has five blank rows.
JOIN_FANOUT_VISITS = [
    make_visit(COMMERCIAL, 1, crew="CAT02"),
    make_visit(COMMERCIAL, 2, order_type="UNLISTED"),
    make_visit(EMERGENCY, 3, order_type="UNLISTED"),
    make_visit(EMERGENCY, 4, order_type=None),
]


def test_null_safe_lookup_fanout(run):
    assert run("null_safe_lookup_fanout", JOIN_FANOUT_VISITS) == [
        (COM, 1, 2, 1, 1, 1, 2, 4),
        (COM, 2, 1, 1, 1, 0, 2, 0),
        (EME, 3, 1, 1, 1, 0, 1, 1),
        (EME, 4, 1, 1, 1, 5, 1, 5),
    ]


def test_unify_with_legacy_lookups(run):
    unified = run(
        "unify_with_legacy_lookups",
        JOIN_FANOUT_VISITS,
        "row_id",
        "crew_id",
        "type_id",
        "copies",
    )
    assert unified == [(1, 2, 1, 2), (1, 9, 1, 2), (3, 1, None, 1), (4, 1, 0, 5)]


def test_regression_metrics(run):
    def make_trip(row_id, year, order_type, minutes):
        return make_visit(
            COMMERCIAL,
            row_id,
            order_type=order_type,
            **make_visit_timestamps(1, 8, (0, 0, minutes, 60, 100), year),
        )

    visits = [
        make_trip(1, 2024, "CORTE", 10),
        make_trip(2, 2024, "CORTE", 20),
        make_trip(3, 2024, "VISTORIA", 60),
    ]
    # The predictions for these visits are 15 (the order type's mean) and 30 (the global mean fallback).
    visits += [
        make_trip(4, 2025, "CORTE", 16),
        make_trip(5, 2025, "LIGACAO\r\nNOVA", 23),
    ]
    assert run("regression_metrics", visits) == [
        ("response_min", 2, 0, 0, None),
        ("service_min", 2, 0, 0, None),
        ("travel_min", 2, 25, 5, -1.0408),
    ]


def test_classification_report(run):
    train_rows = [(2024, "CORTE", OUTCOME_FAILED), (2024, "VISTORIA", None)]
    test_rows = [
        (2025, "CORTE", OUTCOME_FAILED),
        (2025, "CORTE", None),
        (2025, "VISTORIA", None),
        (2025, "VISTORIA", "CANCELADA"),
    ]
    visits = [
        make_visit(
            COMMERCIAL,
            row_id,
            order_type=order_type,
            outcome=outcome,
            **make_visit_timestamps(1, year=year),
        )
        for row_id, (year, order_type, outcome) in enumerate(train_rows + test_rows)
    ]
    assert run("classification_report", visits) == [
        ("0", 0.5, 1, 0.6667, 1),
        ("1", 0.5, 0.5, 0.5, 2),
        ("2", 0, 0, 0, 1),
        ("accuracy", 0.5, 0.5, 0.5, 4),
        ("macro avg", 0.3333, 0.5, 0.3889, 4),
        ("weighted avg", 0.375, 0.5, 0.4167, 4),
    ]


def test_crew_busy_time(run):
    intervals = [(0, 60), (10, 20), (50, 90), (110, 150), (200, 200)]
    timelines = [
        make_visit_timestamps(1, 22, (0, start, None, None, end))
        for start, end in intervals
    ]
    visits = [
        make_visit(COMMERCIAL, row_id, **timestamps)
        for row_id, timestamps in enumerate(timelines)
    ]
    crew_day = (
        "PRI01",
        march_date(1),
        datetime(2024, 3, 1, 22),
        datetime(2024, 3, 2, 0, 30),
    )
    assert run("crew_busy_time", visits) == [(*crew_day, 130, 20)]


def test_crew_territories(run):
    # RIO VERDE ranks third for PRI01, with a single visit, and another crew has the most visits there.
    visit_counts = {
        ("PRI01", "GOIANIA"): 3,
        ("PRI01", "CATALAO"): 2,
        ("PRI01", "RIO VERDE"): 1,
        ("GOIANIA", "RIO VERDE"): 2,
    }
    crew_city_pairs = [
        pair for pair, count in visit_counts.items() for _ in range(count)
    ]
    visits = [
        make_visit(COMMERCIAL, row_id, crew=crew, city=city)
        for row_id, (crew, city) in enumerate(crew_city_pairs)
    ]
    assert run("crew_territories", visits) == [
        ("CATALAO - GO", "CATALAO - GO", 2, 1, 5),
        ("GOIANIA", "CATALAO - GO", 2, 1, 5),
        ("RIO VERDE - GO", "RIO VERDE - GO", 1, 1, 3),
    ]


def test_failure_hotspots_merge_only_through_high_failure_neighbours(run):
    # GOIANIA lies geographically between the two cities with failed visits.
    outcomes = {
        "CATALAO": OUTCOME_FAILED,
        "RIO VERDE": OUTCOME_FAILED,
        "GOIANIA": None,
        " ANAPOLIS ": None,
        "": None,
    }
    visits = [
        make_visit(COMMERCIAL, row_id, city=city, outcome=outcomes[city])
        for row_id, city in enumerate(outcomes, 1)
    ]
    assert run("failure_hotspots", visits) == [
        (1, "CATALAO - GO", 1, 1, 1),
        (3, "RIO VERDE - GO", 1, 3, 1),
        (6, "CATALAO - GO", 1, 6, 1),
    ]


def test_feature_drift_report(run):
    trips = [
        (2024, 10, "PRI01"),
        (2024, 20, "PRI01"),
        (2024, 30, "PRI01"),
        (2025, 20, "PRI01"),
        (2025, 40, "CAT02"),
    ]
    visits = [
        make_visit(
            COMMERCIAL,
            row_id,
            crew=crew,
            **make_visit_timestamps(1, 8, (0, 0, minutes, 60, 100), year),
        )
        for row_id, (year, minutes, crew) in enumerate(trips)
    ]
    report = {
        row[2]: row
        for row in run(
            "feature_drift_report",
            [*visits, make_visit(EMERGENCY, 1, **make_visit_timestamps(1, year=2025))],
        )
    }
    assert len(report) == 12
    assert report["travel_min"] == (
        COM,
        date(2025, 3, 1),
        "travel_min",
        "ks",
        3,
        2,
        0.5,
    )
    assert report["crew_id"][3:] == ("total_variation", 3, 2, 0.5)
    assert report["service_min"][-1] == report["city_id"][-1] == 0
