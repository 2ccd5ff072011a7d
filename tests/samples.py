"""Small input tables for the tests. All crew, city and order data is synthetic."""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldops import schemas
from fieldops.channels import CHANNELS, OUTCOME_EFFECTIVE, OUTCOME_FAILED, Channel
from fieldops.sources.tables import order_sheet_schema

# (raw ID, label) pairs per lookup list. Covers every accepted ID format, a blank entry, duplicate labels
# and labels that need quoting on export. "GOIANIA" is both a crew and a city.
LOOKUP_ENTRIES = {
    "prefixo": [
        ("1", "PRI01"),
        ("2.0", "CAT02"),
        (None, None),
        (" 3 ", "#RVD"),
        ("9", "CAT02"),
        ("4", "GOIANIA"),
    ],
    "municipio": [
        ("1", "CATALAO - GO"),
        ("2", "GOIANIA"),
        ("3.7", 'SÃO "JOSÉ"; DO SUL'),
        ("novo", " ANAPOLIS "),
        ("5e0", ""),
        ("6", "Goiânia"),
        ("7", "RIO VERDE - GO"),
    ],
    "efetividade": [
        ("0", OUTCOME_FAILED),
        ("1", OUTCOME_EFFECTIVE),
        ("2", "CANCELADA"),
    ],
    "tipo_servico_comercial": [
        ("1", "CORTE"),
        ("2", "LIGACAO\r\nNOVA"),
        ("2", "VISTORIA"),
        ("7", None),
    ],
    "subtipo_servico_comercial": [("1", "URBANO"), ("-4.5", "NA"), ("1", "URBANO")],
    "motivo_reclamacao_emergencia": [("001", "SEM LUZ"), (None, "FIO\\NO CHAO")],
    "causa": [("1", "RAIO"), ("8,0", "PIPA")],
}


def write_part(
    input_dir: Path,
    table_name: str,
    schema: StructType,
    rows: Sequence[Sequence],
    part: int = 0,
) -> None:
    """Write one Parquet part file to a table in the input directory."""
    path = input_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)),
        path / f"part-{part}.parquet",
    )


def write_visits(input_dir: Path, visits: Sequence[Mapping], part: int = 0) -> None:
    """Write visits, keyed by the shared column names, to the order table for their channel."""
    columns = ("row_id", *schemas.SHEET_COLUMNS, "loaded_at")
    for channel in CHANNELS:
        rows = [
            [visit[name] for name in columns]
            for visit in visits
            if visit["channel"] == channel.name
        ]
        write_part(input_dir, channel.table, order_sheet_schema(channel), rows, part)


def lookup_rows() -> list[list]:
    lookup_lists = [LOOKUP_ENTRIES.get(name, ()) for name in schemas.LOOKUP_LISTS]
    return [
        [row_number, *(cell for pair in pairs for cell in pair)]
        for row_number, pairs in enumerate(
            zip_longest(*lookup_lists, fillvalue=(None, None)), start=2
        )
    ]


def _square(x: float) -> list:
    return [[[x, 0], [x + 1, 0], [x + 1, 1], [x, 1], [x, 0]]]


BOUNDARIES = [
    (1, "Catalão", json.dumps({"type": "Polygon", "coordinates": _square(0)})),
    (
        2,
        "Goiânia",
        json.dumps(
            {"type": "MultiPolygon", "coordinates": [_square(1.0), _square(7)]},
            indent=1,
        ),
    ),
    (3, "Rio Verde", json.dumps({"type": "Polygon", "coordinates": _square(2)})),
    (
        4,
        'São "José"; do Sul',
        json.dumps({"type": "Polygon", "coordinates": _square(8)}),
    ),
    (
        5,
        " Anápolis ",
        json.dumps({"type": "MultiLineString", "coordinates": _square(0)}),
    ),
    (6, "Catalão", '{"type": "Polygon", "coordinates": [[[0, 0], '),
    (7, "Goiânia", None),
    (8, None, json.dumps({"type": "Polygon", "coordinates": _square(3)})),
    (9, "Anápolis", json.dumps({"type": "Polygon", "coordinates": _square(4)})),
    (10, "", json.dumps({"type": "Polygon", "coordinates": _square(1)})),
]


def write_inputs(input_dir: Path, visits: Sequence[Mapping]) -> str:
    """Write the given visits, the lookup sheet and the city boundaries, and return the input directory path."""
    write_visits(input_dir, visits)
    write_part(input_dir, "lookup_sheet", schemas.LOOKUP_SHEET, lookup_rows())
    write_part(input_dir, "city_boundaries", schemas.CITY_BOUNDARIES, BOUNDARIES)
    return str(input_dir)


def make_visit(channel: Channel, row_id: int, **overrides: object) -> dict:
    """Build a valid visit record dated 1 March 2024, then apply ``overrides``."""
    timestamps = [
        datetime(2024, 3, 1, 8) + timedelta(minutes=minutes)
        for minutes in (0, 30, 50, 60, 100)
    ]
    defaults = {
        "channel": channel.name,
        "row_id": row_id,
        "crew": "PRI01",
        "order_ref": f"{row_id}-1" if channel.compound_reference else row_id,
        "city": "GOIANIA",
        "order_type": "RAIO" if channel.compound_reference else "CORTE",
        "order_subtype": "SEM LUZ" if channel.compound_reference else "URBANO",
        "outcome": OUTCOME_EFFECTIVE,
        **dict(zip(schemas.TIMES, timestamps, strict=True)),
        "loaded_at": datetime(2024, 3, 2),
    }
    return defaults | overrides


# Dates around a leap day, a DST transition in the test session's time zone, a year end and a quarter end.
_DAYS = [
    datetime(*day)
    for day in (
        (2023, 11, 30),
        (2024, 3, 9),
        (2024, 12, 30),
        (2025, 1, 4),
        (2025, 3, 31),
    )
]
_EDGE_CASE_REFERENCES = [
    None,
    "S/N",
    "-5",
    "",
    " 7 -1",
    "\t8-2",
    "9.9-1",
    "1e1",
    "OC3-1",
    "4\N{EN DASH}1",
    "9" * 30,
]


def _make_edge_case_visit(rng: random.Random, channel: Channel, row_id: int) -> dict:
    def sample_label(column: str, *unmatched_labels: str) -> str | None:
        valid_labels = [
            label
            for _, label in LOOKUP_ENTRIES[channel.lists[column]]
            if label is not None
        ]
        return rng.choice(
            [None, "", *unmatched_labels] if rng.random() < 0.08 else valid_labels
        )

    order_number = rng.randint(1, 60)
    if channel.compound_reference:
        order_ref = (
            rng.choice(_EDGE_CASE_REFERENCES)
            if rng.random() < 0.15
            else f"{order_number}-{rng.randint(1, 2)}"
        )
    else:
        order_ref = rng.choice([None, 0, -3]) if rng.random() < 0.1 else order_number

    # Coarse-grained timestamps make ties, back-to-back visits and gaps of exactly one hour common.
    requested = rng.choice(_DAYS) + timedelta(minutes=30 * rng.randint(40, 56))
    start = requested + timedelta(
        minutes=rng.choice([-1.5, 0, 30, 30, 60, 90, 1440, 1441, 7200, 7200.99, 7201])
    )
    arrival = start + timedelta(
        minutes=rng.choice([-10, 0, 2.5, 3.5, 10.005, 10.015, 20, 30, 120, 120.01])
    )
    work_start = arrival + timedelta(microseconds=rng.choice([0, 0, 1, 250_000]))
    end = work_start + timedelta(minutes=rng.choice([-31.5, 0, 10, 30, 30, 60, 300]))
    timestamps = [
        None if rng.random() < 0.08 else ts
        for ts in (requested, start, arrival, work_start, end)
    ]
    return make_visit(
        channel,
        row_id,
        crew=sample_label("crew", "PIR01", "pir01", "APIR1", "CAT2"),
        order_ref=order_ref,
        city=sample_label(
            "city",
            "CATALAO",
            "RIO VERDE",
            "Catalao",
            "CATALAO ",
            "GOIANIA\N{NO-BREAK SPACE}",
        ),
        order_type=sample_label("order_type", "corte", "OUTRA"),
        order_subtype=sample_label("order_subtype", "URBAN0"),
        outcome=sample_label(
            "outcome", "NAO EFETIVA", "NA\N{COMBINING TILDE}O EFETIVA"
        ),
        loaded_at=rng.choice(
            [
                end,
                end + timedelta(hours=24),
                end + timedelta(days=3),
                datetime(2025, 6, 1),
            ]
        ),
        **dict(zip(schemas.TIMES, timestamps, strict=True)),
    )


def generate_edge_case_visits(
    visits_per_channel: int = 400, seed: int = 7
) -> list[dict]:
    """Generate visits with many nulls, ties, duplicate rows, boundary values and malformed labels and numbers."""
    rng = random.Random(seed)
    visits = []
    for channel in CHANNELS:
        channel_visits = [
            _make_edge_case_visit(rng, channel, row_id)
            for row_id in range(visits_per_channel)
        ]
        visits += channel_visits + [
            rng.choice(channel_visits) | {"row_id": row_id} for row_id in range(-20, 0)
        ]
    rng.shuffle(visits)
    return visits


def generate_spreadsheet_visits() -> list[dict]:
    """Generate spreadsheet-compatible edge-case visits: timestamps truncated to seconds, '' and 'NA' set to null."""

    def to_cell_value(value: object) -> object:
        if isinstance(value, datetime):
            return value.replace(microsecond=0)
        return None if value in ("", "NA") else value

    return [
        {name: to_cell_value(value) for name, value in visit.items()}
        for visit in generate_edge_case_visits()
    ]
