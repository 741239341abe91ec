"""Estimate each manufacturer's price premium relative to other manufacturers of the same drugs.

Log price is decomposed into a market level (per drug and year) and a manufacturer effect. The two are fitted
alternately, so a manufacturer does not look cheap just because its competitors are expensive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.numbers import count_non_null, sum_non_null
from spendloom.operators.groups import (
    SkewAwareGroups,
    with_broadcast_aggregates,
    with_window_aggregates,
)
from spendloom.operators.joins import JoinSide
from spendloom.operators.reshape import for_each_year, yearly_column_names
from spendloom.plans.prices import read_price_histories
from spendloom.schema import DRUG, PRODUCT, YEARS
from spendloom.workspace import cached, checkpoint

DEFAULT_ITERATIONS = 10


def _refit_effects(
    products: DataFrame,
    partitioned_df: DataFrame,
    drug_groups: SkewAwareGroups,
    effects: JoinSide | None,
) -> DataFrame:
    """Run one iteration: fit market levels given the current ``effects``, then refit the manufacturer effects."""

    def with_effect(df: DataFrame) -> DataFrame:
        return (
            effects.lookup(df, ["manufacturer_name"])
            if effects
            else df.withColumn("effect", F.lit(0.0))
        )

    market_levels = {
        f"level_{year}": F.expr(f"avg(log_price_{year} - effect)") for year in YEARS
    }
    levels_df = drug_groups.route(
        products,
        ordinary=lambda _: with_window_aggregates(
            with_effect(partitioned_df), DRUG, market_levels
        ),
        hot=lambda hot_df: with_broadcast_aggregates(
            with_effect(hot_df), DRUG, market_levels
        ),
    )
    residual = sum_non_null(
        [F.expr(f"log_price_{year} - level_{year}") for year in YEARS]
    )
    # Regularisation: dividing by n + 1 shrinks the effect toward zero for manufacturers with few prices.
    effect = F.sum(residual) / (F.sum("prices") + 1)
    return levels_df.groupBy("manufacturer_name").agg(
        F.sum("prices").alias("row_count"), effect.alias("effect")
    )


def estimate_price_premiums(
    prices: DataFrame, passes: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Return each manufacturer's price count and ``premium`` from price histories; 1.1 means 10% above the rest.

    Products of non-skewed drugs are partitioned by drug once. As long as the effects are small enough to broadcast,
    they are the only data shuffled in each iteration.
    """
    price_count = count_non_null(yearly_column_names("price")).alias("prices")
    products = checkpoint(
        prices.select(
            *PRODUCT, price_count, *for_each_year(log_price="ln(price_{year})")
        )
    )
    drug_groups = SkewAwareGroups.of(products, DRUG)
    effects = None
    with cached(drug_groups.lay_out_ordinary(products)) as partitioned_df:
        for _ in range(passes):
            effects = JoinSide.of(
                _refit_effects(products, partitioned_df, drug_groups, effects)
            )
    return effects.rows.select(
        "manufacturer_name", "row_count", F.exp("effect").alias("premium")
    )


def manufacturer_price_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each manufacturer's price premium for the same drugs, controlling for its competitors."""
    return estimate_price_premiums(read_price_histories(spark, tables_dir))
