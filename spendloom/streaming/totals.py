"""Running spending totals per manufacturer and year, where a restated value replaces the previous one.

A streaming aggregation emits a key's new maximum but not the previous one, which must be retracted from the total.
The values are therefore kept in custom keyed state that emits both, and the totals are stored as a log of the resulting
deltas. Each micro-batch accesses only the state of its own products and writes only its own deltas.
"""

import math
from collections.abc import Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spendloom.functions.numbers import magnitude_band
from spendloom.plans.figures import manufacturer_rows, filter_finite_spending
from spendloom.schema import PRODUCT, PRODUCT_YEAR
from spendloom.sources.reports import output_folder
from spendloom.sources.storage import Folder
from spendloom.sources.tables import read_table
from spendloom.sources.versioned import Version, VersionedTable
from spendloom.streaming.running import (
    MAX_LOG_PARTS,
    replay_table,
    start_versioned_sink,
)

TOTALS_SCHEMA = "manufacturer_name string, year string, band int, product_count bigint, spending double"

# The Python function is called once per state entry, so each entry holds the values of a few hundred products.
FIGURES_PER_ENTRY = 1000

_INPUT_COLUMNS = (*PRODUCT_YEAR, "total_spending")
_STATE_SCHEMA = "keys array<string>, figures array<float>"
_INCREASES_SCHEMA = (
    "manufacturer_name string, year string, figure float, replaced float"
)


def _preaggregate_max(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the map-side maximum per key to reduce hot-key skew. Custom stateful operators do no partial aggregation."""
    for batch in batches:
        *key_cols, value_col = batch.schema.names
        max_by_key = (
            pa.table(batch)
            .group_by(key_cols, use_threads=False)
            .aggregate([(value_col, "max")])
        )
        yield from max_by_key.select([*key_cols, f"{value_col}_max"]).rename_columns(
            batch.schema.names
        ).to_batches()


def _update_max_state(
    _: tuple, offers: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the maximum per key and emit each first or higher ``figure`` with the value it ``replaced``."""
    max_by_key = dict(zip(*state.get)) if state.exists else {}
    for batch in offers:
        batch_max = batch.sort_values("figure").drop_duplicates("key", keep="last")
        batch_max = batch_max.assign(
            replaced=batch_max["key"].map(max_by_key.get).astype("float32")
        )
        increases = batch_max[~(batch_max["figure"] <= batch_max["replaced"])]
        max_by_key.update(zip(increases["key"], increases["figure"].tolist()))
        yield increases[["manufacturer_name", "year", "figure", "replaced"]]
    state.update((list(max_by_key), list(max_by_key.values())))


def _to_deltas(increases_df: DataFrame) -> DataFrame:
    """Convert increases to ``TOTALS_SCHEMA`` deltas that add each new value and retract the one it replaced."""
    signed_df = increases_df.selectExpr(
        "*", "stack(2, 1L, figure, -1L, replaced) AS (product_count, amount)"
    )
    amount = F.col("amount").cast("double")
    delta_cols = {
        "band": magnitude_band(amount),
        "spending": F.col("product_count") * amount,
    }
    return (
        signed_df.where(amount.isNotNull())
        .withColumns(delta_cols)
        .drop("figure", "replaced", "amount")
    )


def _sum_totals(df: DataFrame, *extra_keys: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("product_count", "spending")]
    return df.groupBy("manufacturer_name", "year", *extra_keys).agg(*sums)


def _totals_by_band(deltas_df: DataFrame) -> DataFrame:
    """Sum the deltas per ``magnitude_band``. Empty bands are dropped, along with their accumulated rounding error."""
    return _sum_totals(deltas_df, "band").where("product_count > 0")


def start_manufacturer_totals(
    rows: DataFrame,
    totals: VersionedTable,
    every: str | None = None,
    most_log_parts: int = MAX_LOG_PARTS,
    expected_figures: int = 10**9,
) -> StreamingQuery:
    """Update ``totals`` after each micro-batch of published rows. Use ``current_totals`` to read the result.

    ``expected_figures``, roughly products times years, sets the number of state buckets when the stream first starts.
    """

    def commit_deltas(
        increases_df: DataFrame, current_version: Version, **metadata: Any
    ) -> None:
        if len(current_version.parts) < most_log_parts:
            totals.append(
                _sum_totals(_to_deltas(increases_df), "band"),
                current_version,
                **metadata,
            )
        else:
            totals.replace(
                _totals_by_band(
                    _to_deltas(increases_df).unionByName(totals.read(current_version))
                ),
                current_version,
                **metadata,
            )

    settings_folder = Folder(f"{totals.root}/stream/settings", totals.spark)
    bucket_count = settings_folder.noted_once(
        "entries", lambda: max(math.ceil(expected_figures / FIGURES_PER_ENTRY), 1)
    )
    candidates_df = filter_finite_spending(manufacturer_rows(rows)).select(
        F.pmod(F.xxhash64(*PRODUCT), F.lit(bucket_count)).alias("entry"),
        F.base64(F.unhex(F.sha2(F.to_json(F.array(*PRODUCT_YEAR)), 224))).alias("key"),
        "manufacturer_name",
        "year",
        F.col("total_spending").alias("figure"),
    )
    increases_df = (
        candidates_df.mapInArrow(_preaggregate_max, candidates_df.schema.toNullable())
        .groupBy("entry")
        .applyInPandasWithState(
            _update_max_state,
            _INCREASES_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return start_versioned_sink(increases_df, totals, commit_deltas, every=every)


def current_totals(totals: VersionedTable) -> DataFrame:
    """Return the current totals, with one row per manufacturer and year."""
    return _sum_totals(_totals_by_band(totals.read()))


def stream_manufacturer_totals(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the published table into running totals per manufacturer and year, and return the final totals."""
    totals = VersionedTable(spark, output_folder(spark, out, "totals"), TOTALS_SCHEMA)
    spending_df = replay_table(
        spark, tables_dir, "published_spending", totals.root, _INPUT_COLUMNS
    )
    row_count = read_table(spark, tables_dir, "published_spending").count()
    start_manufacturer_totals(
        spending_df, totals, expected_figures=row_count
    ).awaitTermination()
    return current_totals(totals)
