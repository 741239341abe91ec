"""Warehouse job: build staging tables, a star schema and analytics marts, then validate and publish atomically."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.jobs.star import STAR_KEYS, StarSchema, write_star_schema
from spendloom.operators.reshape import wide_to_long
from spendloom.plans.figures import (
    claim_histories,
    drug_histories,
    manufacturer_rows,
    price_histories,
    filter_finite_spending,
)
from spendloom.plans.markets import concentration
from spendloom.plans.prices import price_index, spending_bridge, substitution_savings
from spendloom.plans.quality import reconcile_totals
from spendloom.plans.spending import (
    top_drugs_by_spending,
    dashboard_totals,
    spending_trends,
)
from spendloom.schema import DRUG
from spendloom.sources.reports import output_folder
from spendloom.sources.storage import resolve_path
from spendloom.sources.tables import read_table, store
from spendloom.sources.versioned import Version, VersionedTable
from spendloom.workspace import run_concurrently, unique_name

BUILD_REPORT_SCHEMA = "model string, layer string, key_columns string, row_count bigint"


class StagedHistories(NamedTuple):
    """Deduplicated histories shared by all models, so the published table is only scanned during staging."""

    spending_with_totals: DataFrame
    prices: DataFrame

    @property
    def products(self) -> DataFrame:
        return manufacturer_rows(self.spending_with_totals)

    @property
    def drugs(self) -> DataFrame:
        return drug_histories(self.products)


class Mart(NamedTuple):
    """A mart definition: the function that builds it from the staged histories, and its unique key columns."""

    build: Callable[[StagedHistories], DataFrame]
    key: Sequence[str]


MARTS = {
    "dashboard_totals": Mart(
        lambda staged: dashboard_totals(staged.products),
        ["grain", "manufacturer_name", "year"],
    ),
    "drug_trends": Mart(lambda staged: spending_trends(staged.drugs), [*DRUG, "year"]),
    "top_drugs": Mart(
        lambda staged: top_drugs_by_spending(staged.drugs), ["year", "spending_rank"]
    ),
    "market_concentration": Mart(
        lambda staged: concentration(staged.products), ["generic_name", "year"]
    ),
    "spending_bridge": Mart(
        lambda staged: spending_bridge(staged.prices), ["manufacturer_name", "year"]
    ),
    "price_index": Mart(lambda staged: price_index(staged.prices), ["segment", "year"]),
    "substitution_savings": Mart(
        lambda staged: substitution_savings(staged.prices), ["generic_name", "year"]
    ),
    "total_reconciliation": Mart(
        lambda staged: reconcile_totals(staged.spending_with_totals), [*DRUG, "year"]
    ),
}


class ModelCheckError(RuntimeError):
    """Raised when a model fails validation. The build is not published."""


def warehouse_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the warehouse table, with one version per build.

    A version's rows describe the models, and its notes hold the path to them.
    """
    return VersionedTable(spark, root, BUILD_REPORT_SCHEMA)


def read_model(warehouse: VersionedTable, name: str) -> DataFrame:
    """Read a model from the latest published build."""
    return warehouse.spark.read.parquet(
        f"{resolve_path(warehouse.root, warehouse.latest().notes['models'])}/{name}"
    )


def build_warehouse(
    published_df: DataFrame,
    warehouse: VersionedTable,
    marts: Mapping[str, Mart] = MARTS,
) -> Version:
    """Build all models in a new directory and publish them atomically if validation passes."""
    spark = warehouse.spark
    base_version = warehouse.latest()
    relative_path = f"models/{unique_name('build')}"
    build_dir = resolve_path(warehouse.root, relative_path)
    staged = _stage_histories(published_df, build_dir)

    def make_mart_task(name: str) -> Callable[[], DataFrame]:
        return lambda: store(marts[name].build(staged), f"{build_dir}/{name}")

    star, *mart_dfs = run_concurrently(
        spark,
        lambda: write_star_schema(staged.products, build_dir),
        *map(make_mart_task, marts),
    )
    models = star._asdict() | dict(zip(marts, mart_dfs))
    keys = STAR_KEYS | {name: mart.key for name, mart in marts.items()}
    row_counts, _ = run_concurrently(
        spark,
        lambda: _check_unique_keys(models, keys),
        lambda: _check_star_integrity(star, staged),
    )

    report = [
        (
            name,
            "mart" if name in marts else "star",
            ", ".join(keys[name]),
            row_counts[name],
        )
        for name in models
    ]
    return warehouse.replace(
        spark.createDataFrame(report, BUILD_REPORT_SCHEMA).repartition(1),
        base_version,
        models=relative_path,
    )


def _stage_histories(published_df: DataFrame, build_dir: str) -> StagedHistories:
    spending_df, prices_df = run_concurrently(
        published_df.sparkSession,
        lambda: store(
            claim_histories(filter_finite_spending(published_df)),
            f"{build_dir}/staged_spending",
        ),
        lambda: store(
            price_histories(manufacturer_rows(published_df)),
            f"{build_dir}/staged_prices",
        ),
    )
    return StagedHistories(spending_df, prices_df)


def _check_unique_keys(
    models: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> dict[str, int]:
    """Return each model's row count, or raise ``ModelCheckError`` if any model has duplicate keys."""

    def count_keys(name: str) -> DataFrame:
        key_counts_df = models[name].groupBy(*keys[name]).count()
        return key_counts_df.selectExpr(
            "count(*) AS keys", "count_if(count > 1) AS repeated"
        ).withColumn("model", F.lit(name))

    key_stats = reduce(DataFrame.union, map(count_keys, models)).collect()
    if models_with_duplicates := sorted(
        row["model"] for row in key_stats if row["repeated"]
    ):
        raise ModelCheckError(f"repeated keys in {', '.join(models_with_duplicates)}")
    return {row["model"]: row["keys"] for row in key_stats}


def _check_star_integrity(star: StarSchema, staged: StagedHistories) -> None:
    """Check referential integrity against both dimensions, and reconcile fact control totals with staging."""

    def compute_control_totals(df: DataFrame, column: str) -> tuple[int, float]:
        return tuple(
            df.select(F.count(column), F.zeroifnull(F.sum(F.abs(column)))).first()
        )

    if not star.dangling_ids().isEmpty():
        raise ModelCheckError("some facts have an id that their dimension lacks")
    actual = compute_control_totals(star.spending_facts, "total_spending")
    expected = compute_control_totals(
        wide_to_long(staged.products, [], ["spending"]), "spending"
    )
    if actual[0] != expected[0] or not math.isclose(actual[1], expected[1]):
        raise ModelCheckError(
            f"the star has (rows, spending) {actual}, but the staged figures have {expected}"
        )


def warehouse_models_build(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Build, validate and publish the downstream analytics models, and return a report with one row per model."""
    warehouse = warehouse_table(spark, output_folder(spark, out, "warehouse"))
    return warehouse.read(
        build_warehouse(read_table(spark, tables_dir, "published_spending"), warehouse)
    )
