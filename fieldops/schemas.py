"""Column groups and explicit schemas for job input tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()

ROW_KEY = ("row_id",)
VISIT_KEY = ("channel", "row_id")
ORDER_KEY = ("channel", "order_id")
TIMES = ("requested_at", "travel_start", "travel_end", "work_start", "work_end")
# The eleven order sheet columns, before and after order_ref is parsed into a numeric order_id.
SHEET_COLUMNS = (
    "crew",
    "order_ref",
    "city",
    "order_type",
    "order_subtype",
    "outcome",
    *TIMES,
)
VISIT_COLUMNS = (
    "crew",
    "order_id",
    "city",
    "order_type",
    "order_subtype",
    "outcome",
    *TIMES,
)
LABEL_IDS = {
    "crew": "crew_id",
    "city": "city_id",
    "outcome": "outcome_id",
    "order_type": "type_id",
    "order_subtype": "subtype_id",
}
COUNTS = (
    "crew_orders_month",
    "crew_orders_day",
    "city_failed_month",
    "city_failed_day",
)
CHANNEL_COLUMNS = (*VISIT_COLUMNS, *LABEL_IDS.values(), *COUNTS, "response_min")
UNIFIED_COLUMNS = (*CHANNEL_COLUMNS, "channel", "channel_id")

# The lookup sheet stores these lists side by side, each as an ID column and a label column.
LOOKUP_LISTS = (
    "prefixo",
    "municipio",
    "efetividade",
    "tipo_servico_comercial",
    "subtipo_servico_comercial",
    "motivo_reclamacao_emergencia",
    "causa",
    "placa",
    "tipo_equipe",
    "perfil",
    "tipo",
)
LOOKUP_IDS = {name: f"id_{name}" for name in LOOKUP_LISTS}
LOOKUP_COLUMNS = tuple(
    column for name in LOOKUP_LISTS for column in (LOOKUP_IDS[name], name)
)

_COLUMN_TYPES: dict[str, DataType] = {
    **dict.fromkeys(
        ("row_id", "file_id", "sheet_row", "record_no", "feature_id"), LONG
    ),
    **dict.fromkeys(("order_id", "channel_id", "response_min"), LONG),
    **dict.fromkeys((*LABEL_IDS.values(), *LOOKUP_IDS.values(), *COUNTS), LONG),
    **dict.fromkeys((*LABEL_IDS, *LOOKUP_LISTS, "order_ref", "channel"), TEXT),
    **dict.fromkeys(("file_name", "city_name", "geojson"), TEXT),
    **dict.fromkeys((*TIMES, "loaded_at"), TIME),
    "file_bytes": BinaryType(),
}


def schema_of(columns: Iterable[str], **overrides: DataType) -> StructType:
    """Build a schema of nullable ``columns``, using each column's default type unless overridden."""
    column_types = _COLUMN_TYPES | overrides
    return StructType([StructField(name, column_types[name]) for name in columns])


LOOKUP_SHEET = schema_of(
    ("sheet_row", *LOOKUP_COLUMNS), **dict.fromkeys(LOOKUP_IDS.values(), TEXT)
)
DELIVERIES = schema_of(("file_id", "channel", "file_name", "file_bytes", "loaded_at"))
LOOKUP_DELIVERIES = schema_of(("file_id", "file_name", "file_bytes", "loaded_at"))
CITY_BOUNDARIES = schema_of(("feature_id", "city_name", "geojson"))

STAGED_ORDERS = schema_of((*VISIT_KEY, *SHEET_COLUMNS))
STAGED_LOOKUP = schema_of(("sheet_row", *LOOKUP_COLUMNS))
CONFORMED_ORDERS = schema_of((*VISIT_KEY, *VISIT_COLUMNS))
UNIFIED_ORDERS = schema_of(("row_id", *UNIFIED_COLUMNS))
