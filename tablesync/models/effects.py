"""Additive models over categorical factors, fitted by aggregation.

Factors such as table or job have a cardinality that grows with the data, so their effects are
stored in a DataFrame and joined rather than collected into a coefficient vector.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log, struct, zeroifnull

from tablesync.operators.skew import lookup
from tablesync.sources.scratch import materialize


@dataclass(frozen=True)
class LinkFunction:
    """A link function and its inverse, mapping between means and the additive score scale."""

    to_score: Callable[[Column], Column]
    to_mean: Callable[[Column], Column]


IDENTITY = LinkFunction(lambda mean: mean, lambda score: score)
LOG_ODDS = LinkFunction(
    lambda mean: log(mean / (1 - mean)), lambda score: 1 / (1 + exp(-score))
)


def exact_sum(value: Column | str) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result is independent of row order."""
    column = col(value) if isinstance(value, str) else value
    return F.sum(column.cast("decimal(28,12)")).cast("double")


@dataclass(frozen=True)
class FactorEffects:
    """The additive effect of each factor level on ``score``. Unseen levels have zero effect."""

    factor: Sequence[str]
    levels: DataFrame

    def apply(self, df: DataFrame, like: DataFrame) -> DataFrame:
        level = struct(*self.factor).alias("level")
        joined_df = lookup(
            df.select("*", level), self.levels, ["level"], like=like.select(level)
        )
        scored_df = joined_df.withColumn("score", col("score") + zeroifnull("effect"))
        return scored_df.drop("level", "effect")


def fit_effects(
    train_df: DataFrame,
    factors: Sequence[Sequence[str]],
    link: LinkFunction,
    prior_rows: float,
) -> list[FactorEffects]:
    """Fit each factor in turn to the residual of ``target`` after ``score`` and earlier factors.

    Each level's mean is smoothed with ``prior_rows`` pseudo-observations at the expected value,
    which shrinks the effects of rare levels towards zero. The training data is scanned once.
    """
    factor_cols = sorted({name for factor in factors for name in factor})
    aggregated_df = materialize(
        train_df.groupBy(*factor_cols).agg(
            count("*").alias("rows"),
            exact_sum("target").alias("observed"),
            (exact_sum("score") / count("*")).alias("score"),
        )
    )
    row_count = F.sum("rows")
    expected = exact_sum(col("rows") * link.to_mean(col("score"))) / row_count
    observed = (exact_sum("observed") + prior_rows * expected) / (
        row_count + prior_rows
    )
    effect = (link.to_score(observed) - link.to_score(expected)).alias("effect")

    fitted_effects = []
    for factor in factors:
        levels_df = (
            apply_effects(aggregated_df, fitted_effects)
            .groupBy(struct(*factor).alias("level"))
            .agg(effect)
        )
        fitted_effects.append(FactorEffects(factor, materialize(levels_df)))
    return fitted_effects


def apply_effects(df: DataFrame, fitted_effects: Sequence[FactorEffects]) -> DataFrame:
    """Add all fitted effects to the ``score`` column."""
    scored_df = df
    for effects in fitted_effects:
        scored_df = effects.apply(scored_df, like=df)
    return scored_df
