"""A robust multiplicative model: a baseline times one learned factor per level, such as route or hour.

Each level's factors are the median residual ratios after applying the previous levels, which makes them
robust to outliers. The model is a table, trained by aggregation and applied by joins, so it scales with
the number of routes without having to fit in a single process's memory.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit

from kerbside.scale.frames import union_all
from kerbside.scale.grouped import SkewAwareGroups, median
from kerbside.scale.scratch import materialise
from kerbside.sources.files import Storage, replacing_folder

# Shrinkage towards 1: a factor fitted on n rows is raised to the power n / (n + _PRIOR_ROWS).
_PRIOR_ROWS = 1


@dataclass(frozen=True)
class FactorModel:
    """Multiplicative factor model. ``baseline`` is the exact target median, or ``None`` without training values."""

    baseline: float | None
    floor: float
    levels: list[list[str]]
    factors: list[DataFrame]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target_col: str,
        levels: Sequence[Sequence[str]],
        floor: float,
    ) -> FactorModel:
        """Fit factors for ``target_col`` one level at a time. Values below ``floor`` are clipped to it."""
        baseline_row = (
            SkewAwareGroups.as_one(train_df)
            .aggregate(baseline=median(target_col))
            .first()
        )
        model = cls(baseline_row.baseline if baseline_row else None, floor, [], [])
        for level in levels:
            predictions = model.predict(train_df, "expected")
            ratios = predictions.select(
                *level,
                (greatest(target_col, lit(floor)) / col("expected")).alias("ratio"),
            )
            medians = SkewAwareGroups.by(ratios, level, sized_like=train_df).aggregate(
                n="count(*)", ratio=median("ratio")
            )
            factors = materialise(
                medians.select(
                    _level_key(level),
                    expr(f"pow(ratio, n / (n + {_PRIOR_ROWS})) AS factor"),
                )
            )
            model = replace(
                model,
                levels=[*model.levels, list(level)],
                factors=[*model.factors, factors],
            )
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a positive prediction as ``output_col``. Unseen keys get factor 1; an untrained model returns no rows."""
        df = df.withColumn(
            output_col, lit(max(self.baseline or 0.0, self.floor))
        ).where(lit(self.baseline is not None))
        for level, factors in zip(self.levels, self.factors):
            joined = df.select("*", _level_key(level)).join(
                factors, "level_key", "left"
            )
            df = joined.withColumn(
                output_col, expr(f"{output_col} * coalesce(factor, 1D)")
            ).drop("level_key", "factor")
        return df

    def baseline_as(self, output_col: str) -> Column:
        """Return the baseline as a literal column, for comparison with predictions."""
        return lit(self.baseline).cast("double").alias(output_col)

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, overwriting any existing model."""
        spark = self.factors[0].sparkSession
        all_factors = union_all(
            factors.withColumn("level", lit(index))
            for index, factors in enumerate(self.factors)
        )
        metadata = {
            "baseline": self.baseline,
            "floor": self.floor,
            "levels": self.levels,
        }
        with replacing_folder(spark, folder) as path:
            all_factors.write.parquet(f"{path}/factors")
            Storage(spark, path).write_text(f"{path}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FactorModel:
        """Load a saved model."""
        metadata = json.loads(Storage(spark, folder).read_text(f"{folder}/model.json"))
        all_factors = spark.read.schema(
            "level_key ARRAY<STRING>, factor DOUBLE, level INT"
        ).parquet(f"{folder}/factors")
        factors = [
            all_factors.where(col("level") == index).drop("level")
            for index in range(len(metadata["levels"]))
        ]
        return cls(**metadata, factors=factors)


def _level_key(level: Sequence[str]) -> Column:
    return expr(
        f"array({', '.join(f'string({column})' for column in level)}) AS level_key"
    )
