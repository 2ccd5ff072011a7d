"""Feature preprocessing, with statistics and category levels fitted on training data only.

All fitted state is stored in built-in Spark ML stages, so a saved model includes its own
preprocessing and can be loaded without this package.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple, Self

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    Interaction,
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.operators.categories import sorted_levels
from fieldops.operators.outliers import Moments, column_moments

FEATURES_COL = "features"
# Tree models reject nulls. This value is below every count, weekday and month, so a split can isolate it.
MISSING_SENTINEL = -1

type SlotKind = Literal["indicators", "pairs"]


class Preparation(NamedTuple):
    """Stages that build the ``features`` vector from ``inputs``. ``slots`` names the feature at each vector index."""

    stages: list[Transformer]
    inputs: list[str]
    slots: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return PipelineModel(self.stages).transform(df)

    def followed_by(self, model: Transformer) -> PipelineModel:
        return PipelineModel([*self.stages, model])


def _encoded_width(num_indicators: int, kind: str) -> int:
    return math.ceil(num_indicators / 2) if kind == "pairs" else num_indicators


def _get_assembler_inputs(stages: Sequence[Transformer]) -> list[tuple[str, int]]:
    """Return the feature name and slot count of each VectorAssembler input."""
    encoders = [stage for stage in stages if isinstance(stage, OneHotEncoderModel)]
    widths = {
        column.rsplit("_", 1)[0]: size - 1
        for encoder in encoders
        for column, size in zip(
            encoder.getOutputCols(), encoder.categorySizes, strict=True
        )
    }
    (assembler,) = (stage for stage in stages if isinstance(stage, VectorAssembler))
    parts = (column.rsplit("_", 1) for column in assembler.getInputCols())
    return [(name, 1 if kind == "input" else widths[name]) for name, kind in parts]


def get_feature_slots(stages: Sequence[Transformer]) -> list[str]:
    """Return the feature name for each vector slot, given the stages of a fitted or reloaded model."""
    return [name for name, width in _get_assembler_inputs(stages) for _ in range(width)]


def build_sql_transformer(expressions: Mapping[str, str]) -> SQLTransformer:
    """Build a stage that adds each named SQL expression as a column."""
    projections = "".join(f", {sql} AS {name}" for name, sql in expressions.items())
    return SQLTransformer(statement=f"SELECT *{projections} FROM __THIS__")


def _build_scaling_expr(column: str, moments: Moments, fill_value: float | None) -> str:
    if moments.mean is None:
        return "double(NULL)"
    stddev = math.sqrt(moments.squared_deviations / moments.rows) or 1.0
    imputed = f"coalesce(double({column}), {moments.mean if fill_value is None else fill_value!r}D)"
    return f"({imputed} - ({moments.mean!r}D)) / {stddev!r}D"


def fit_standardization(
    train_df: DataFrame, columns: Sequence[str], fill_value: float | None = None
) -> dict[str, str]:
    """Return SQL expressions that impute and standardize each column, fitted in one pass.

    Nulls are imputed with the training mean, or ``fill_value`` if given. Values are then centered on the
    mean and divided by the population standard deviation of the imputed training values, or by 1 if those
    are constant. A column with no non-null training values evaluates to null for every row.
    """
    moments = column_moments(train_df, columns)
    return {
        column: _build_scaling_expr(column, moments[column], fill_value)
        for column in columns
    }


def standardize(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``z_<column>`` for each column, using :func:`fit_standardization` on ``train_df``."""
    return df.withColumns(
        {
            f"z_{name}": F.expr(sql)
            for name, sql in fit_standardization(train_df, columns).items()
        }
    )


def build_fill_missing_exprs(columns: Sequence[str]) -> dict[str, str]:
    """Build SQL expressions that replace nulls with ``MISSING_SENTINEL``, without scaling."""
    return {column: f"coalesce({column}, {MISSING_SENTINEL})" for column in columns}


def _build_indexer_stages(
    levels: Mapping[str, Sequence[str]], suffix: str
) -> list[Transformer]:
    """Build stages that add ``<column>_<suffix>``: the value's level index, or the level count if unknown.

    Values are prefixed with their column name because Spark ML rejects an empty string as a level.
    """
    if not levels:
        return []
    tag_exprs = {
        f"{column}_{suffix}_tag": f"concat('{column}=', {column})" for column in levels
    }
    indexers = [
        StringIndexerModel.from_labels(
            [f"{column}={level}" for level in values],
            tag_col,
            f"{column}_{suffix}",
            handleInvalid="keep",
        )
        for tag_col, (column, values) in zip(tag_exprs, levels.items(), strict=True)
    ]
    return [build_sql_transformer(tag_exprs), *indexers]


def _build_pair_encoding_stages(
    spark: SparkSession, indicators: Mapping[str, Sequence[str]]
) -> list[Transformer]:
    """Build stages that encode each ``<column>_index`` as the vector ``<column>_pairs``."""
    pair_exprs, unknown_slots = {}, {}
    for column, values in indicators.items():
        unknown_slot = unknown_slots[f"{column}_slot"] = _encoded_width(
            len(values), "pairs"
        )
        pair_exprs[f"{column}_slot"] = (
            f"if({column}_index < {len(values)}, floor({column}_index / 2), {unknown_slot})"
        )
        pair_exprs[f"{column}_sign"] = f"{column}_index % 2 * 2 - 1"
    encoder = OneHotEncoder(
        inputCols=list(unknown_slots),
        outputCols=[f"{column}_unit" for column in indicators],
    )
    # Fitting only needs the highest slot index, which is reserved for unknown values and dropped by the encoder.
    max_slots_df = spark.range(1).select(
        *(F.lit(slot).alias(name) for name, slot in unknown_slots.items())
    )
    sign_stages = [
        Interaction(inputCols=[f"{c}_sign", f"{c}_unit"], outputCol=f"{c}_pairs")
        for c in indicators
    ]
    return [build_sql_transformer(pair_exprs), encoder.fit(max_slots_df), *sign_stages]


@dataclass(frozen=True)
class OneHotEncoding:
    """One-hot encoding that drops the first sorted level. Null and unseen values encode as all zeros.

    A row sets at most one indicator per column, so with ``kind`` 'pairs', two indicators share a slot as -1
    and +1. Trees get the same two splits as with separate indicators, with half as many slots to evaluate.
    Linear models need one slot per indicator. ``slotted`` holds the levels that are assigned a slot.
    """

    levels: Mapping[str, Sequence[str]]
    slotted: Mapping[str, Sequence[str]]
    stages: Sequence[Transformer]
    kind: SlotKind = "indicators"

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> Self:
        levels = sorted_levels(train_df, columns)
        indicators = {
            column: values[1:] for column, values in levels.items() if values[1:]
        }
        stages = _build_indexer_stages(indicators, "index")
        if stages:
            # The last index is reserved for unknown values; dropping it encodes them as all zeros.
            encoder = OneHotEncoder(
                inputCols=[f"{column}_index" for column in indicators],
                outputCols=[f"{column}_indicators" for column in indicators],
                dropLast=True,
            )
            stages.append(encoder.fit(PipelineModel(stages).transform(train_df)))
        return cls(levels, indicators, stages)

    @classmethod
    def fit_pairs(
        cls, df: DataFrame, splittable_levels: Mapping[str, Sequence[str]]
    ) -> Self:
        """Fit a pair encoding for trees. All levels are indexed, but only pairs with a splittable level get a slot.

        The remaining levels are not re-paired, as that would change the rounding of sums and thus split tie-breaking.
        """
        levels = sorted_levels(df, list(splittable_levels))
        indexed, slotted = {}, {}
        for column, values in levels.items():
            indicators, splittable = values[1:], set(splittable_levels[column])
            pairs = (
                pair
                for pair in itertools.batched(indicators, 2)
                if not splittable.isdisjoint(pair)
            )
            if selected_levels := [level for pair in pairs for level in pair]:
                slotted[column] = selected_levels
            if indicators:
                indexed[column] = selected_levels + sorted(
                    set(indicators).difference(selected_levels)
                )
        pair_stages = (
            _build_pair_encoding_stages(df.sparkSession, slotted) if slotted else []
        )
        return cls(
            levels,
            slotted,
            [*_build_indexer_stages(indexed, "index"), *pair_stages],
            "pairs",
        )

    @property
    def slots(self) -> list[str]:
        """The source column of each vector slot."""
        return [
            column
            for column, values in self.slotted.items()
            for _ in range(_encoded_width(len(values), self.kind))
        ]

    def position(self, column: str) -> Column:
        """Return the global index of the indicator set by ``column``, or null. Apply the stages first."""
        source_cols = [name for name, values in self.slotted.items() for _ in values]
        if column not in source_cols:
            return F.lit(None).cast("int")
        index = F.col(f"{column}_index").cast("int")
        return F.when(
            index < source_cols.count(column), index + source_cols.index(column)
        )


NO_CATEGORIES = OneHotEncoding({}, {}, ())


def build_preparation(
    numeric_exprs: Mapping[str, str],
    one_hot: OneHotEncoding = NO_CATEGORIES,
    coded: Sequence[str] = (),
) -> Preparation:
    """Build stages that assemble numeric features, ordinal codes and indicators, in that order.

    Numeric features that are still null become 0. Each ``coded`` column of ``one_hot`` is also included as
    ``<column>_code``: its index in the sorted levels, or -1 if null or unseen.
    """
    coded_levels = {column: one_hot.levels[column] for column in coded}
    code_exprs = {
        f"{column}_code": f"if({column}_rank < {len(levels)}, {column}_rank, {MISSING_SENTINEL})"
        for column, levels in coded_levels.items()
    }
    inputs = {
        f"{name}_input": f"double(coalesce({sql}, 0))"
        for name, sql in {**numeric_exprs, **code_exprs}.items()
    }
    indicators = [f"{column}_{one_hot.kind}" for column in dict.fromkeys(one_hot.slots)]
    stages = [
        *one_hot.stages,
        *_build_indexer_stages(coded_levels, "rank"),
        build_sql_transformer(inputs),
        VectorAssembler(inputCols=[*inputs, *indicators], outputCol=FEATURES_COL),
    ]
    return Preparation(
        stages,
        [*numeric_exprs, *one_hot.levels],
        [*numeric_exprs, *code_exprs, *one_hot.slots],
    )
