"""Star schema: a yearly spending fact table with drug and manufacturer dimensions."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators.joins import lookup
from spendloom.operators.reshape import wide_to_long
from spendloom.operators.surrogate_keys import with_surrogate_key
from spendloom.plans.figures import read_manufacturer_rows, spending_histories
from spendloom.schema import DRUG, PRODUCT_YEAR
from spendloom.sources.reports import run_folder
from spendloom.sources.tables import store
from spendloom.workspace import checkpoint, run_concurrently

_IDS = ("drug_id", "manufacturer_id")
STAR_KEYS = {
    "drugs": ["drug_id"],
    "manufacturers": ["manufacturer_id"],
    "spending_facts": [*_IDS, "year"],
}


class StarSchema(NamedTuple):
    """The drug and manufacturer dimension tables and the spending fact table."""

    drugs: DataFrame
    manufacturers: DataFrame
    spending_facts: DataFrame

    def named_facts(self) -> DataFrame:
        """Join the fact table to both dimensions to add drug and manufacturer names."""
        joined = lookup(
            lookup(self.spending_facts, self.manufacturers, ["manufacturer_id"]),
            self.drugs,
            ["drug_id"],
        )
        return joined.select(*_IDS, *PRODUCT_YEAR, "total_spending")

    def dangling_ids(self) -> DataFrame:
        """Return foreign keys in the fact table that have no matching dimension row."""
        orphan_drug_ids, orphan_manufacturer_ids = (
            self.spending_facts.select(id_column)
            .distinct()
            .join(dimension, id_column, "left_anti")
            for id_column, dimension in zip(_IDS, (self.drugs, self.manufacturers))
        )
        return orphan_drug_ids.unionByName(
            orphan_manufacturer_ids, allowMissingColumns=True
        )


def write_star_schema(histories: DataFrame, folder: str) -> StarSchema:
    """Write spending histories as a fact table and two dimension tables linked by surrogate keys.

    ``histories`` is read several times, so it should be materialized as a table or checkpoint first.
    """
    histories, drugs = with_surrogate_key(histories, DRUG, "drug_id")
    histories, manufacturers = with_surrogate_key(
        histories, ["manufacturer_name"], "manufacturer_id"
    )
    facts = wide_to_long(histories, _IDS, ["spending"]).filter("spending IS NOT NULL")
    star = StarSchema(
        drugs,
        manufacturers,
        facts.selectExpr(*_IDS, "year", "spending AS total_spending"),
    )
    write_tasks = [
        partial(store, table, f"{folder}/{name}")
        for name, table in star._asdict().items()
    ]
    return StarSchema(*run_concurrently(histories.sparkSession, *write_tasks))


def spending_star_schema(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Load the deduplicated spending into a fact table with drug and manufacturer dimensions, and read it back."""
    histories = checkpoint(
        spending_histories(read_manufacturer_rows(spark, tables_dir))
    )
    return write_star_schema(histories, run_folder(spark, out, "star")).named_facts()
