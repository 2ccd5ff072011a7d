"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "group",
        "size",
        "count",
        "rank",
        "start",
        "serial",
        "content",
        "node",
        "block",
        "slot",
    ),
    *(
        "label",
        "draw",
        "verdict",
        "score",
        "predicted",
        "kept",
        "keep_id",
        "n_tokens",
        "secrets",
        "part",
        "id",
    ),
)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema_ddl: str = "doc_id bigint, text string",
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(None if name == "id" else "extra").cast("string")
            for name in CONFLICTING_COLUMNS
        }
    )


def random_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeinorstldmu", k=rng.randint(2, 7)))
        for _ in range(num_words)
    ]


def random_prose(seed: int, num_words: int) -> str:
    words = random_words(seed, num_words)
    return " ".join(
        f"{' '.join(words[start : start + 9]).capitalize()}."
        for start in range(0, num_words, 9)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ΟΔΟΣ İstanbul é ́x J̌ 日本語 \U0001f600  \x1c\x85 end\x00",
    "it's <|endoftext|>x<|ENDOFTEXT|> 12,345 ?!'s",
    random_prose(1, 40_000),
    "ab" * 5_000,
]
