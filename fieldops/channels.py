"""Configuration for the two order channels, and business constants used in cleaning and filtering."""

from dataclasses import dataclass

from fieldops.schemas import LABEL_IDS, SHEET_COLUMNS

OUTCOME_EFFECTIVE = "EFETIVA"
OUTCOME_FAILED = "NÃO EFETIVA"

# Lookup sheet ids for the two outcomes.
OUTCOME_FAILED_ID = 0
OUTCOME_EFFECTIVE_ID = 1

# Cities that have the state suffix in the lookup sheet but often lack it in order sheets.
STATE_SUFFIX = " - GO"
SUFFIXED_CITIES = (
    "CALDAS NOVAS",
    "CATALAO",
    "ITUMBIARA",
    "MORRINHOS",
    "RIO VERDE",
    "PIRES DO RIO",
)

# A common typo in the depot prefix of crew codes, and its correction.
MISTYPED_DEPOT = "PIR"
CORRECT_DEPOT = "PRI"


@dataclass(frozen=True)
class Channel:
    """Channel-specific configuration that lets both channels share one ETL pipeline."""

    name: str
    slug: str
    channel_id: int
    response_cap_min: int
    # Source sheet headers, in SHEET_COLUMNS order.
    headers: tuple[str, ...]
    # Whether order references are "<number>-<suffix>" strings rather than plain numbers.
    compound_reference: bool
    # Lookup list names for order_type and order_subtype.
    type_list: str
    subtype_list: str
    # Label columns that may be null or missing from the lookup without the visit being dropped.
    optional_labels: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"{self.slug}_orders"

    @property
    def sheet_headers(self) -> dict[str, str]:
        """Mapping from canonical column name to source sheet header."""
        return dict(zip(SHEET_COLUMNS, self.headers, strict=True))

    @property
    def lists(self) -> dict[str, str]:
        """Mapping from label column to lookup list name."""
        list_names = (
            "prefixo",
            "municipio",
            "efetividade",
            self.type_list,
            self.subtype_list,
        )
        return dict(zip(LABEL_IDS, list_names, strict=True))


COMMERCIAL = Channel(
    name="COMERCIAL",
    slug="commercial",
    channel_id=1001,
    response_cap_min=7200,
    headers=(
        "PREFIXO",
        "SS_NUMERO",
        "MUNICIPIO",
        "TIPO_SERVICO",
        "SUBTIPO_SERVICO",
        "EFETIVIDADE_VISITA",
        "DATA_SOLICITACAO",
        "INICIO_DESLOCAMENTO",
        "FIM_DESLOCAMENTO",
        "INICIO_EXECUCAO",
        "FIM_EXECUCAO",
    ),
    compound_reference=False,
    type_list="tipo_servico_comercial",
    subtype_list="subtipo_servico_comercial",
)

EMERGENCY = Channel(
    name="EMERGENCIAL",
    slug="emergency",
    channel_id=1002,
    response_cap_min=1440,
    headers=(
        "PREFIXO",
        "OCORRENCIA",
        "MUNICIPIO",
        "CAUSA",
        "MOTIVO_RECLAMACAO",
        "EFETIVIDADE",
        "DATA_ABERTURA",
        "INICIO_DESLOCAMENTO",
        "FIM_DESLOCAMENTO",
        "INICIO_EXECUCAO",
        "FIM_EXECUCAO",
    ),
    compound_reference=True,
    type_list="causa",
    subtype_list="motivo_reclamacao_emergencia",
    optional_labels=("order_type",),
)

CHANNELS = (COMMERCIAL, EMERGENCY)
CHANNEL_IDS = {channel.name: channel.channel_id for channel in CHANNELS}
CHANNEL_HEADERS = {channel.name: channel.headers for channel in CHANNELS}
RESPONSE_CAPS = {channel.name: channel.response_cap_min for channel in CHANNELS}
