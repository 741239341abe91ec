"""The published snapshot, deduplicated to the highest-spending row per product and year.

The table is merge-on-read: a base, hash-bucketed by product with one directory per bucket, plus a few deltas. A small
batch is deduplicated and written as a delta. Readers deduplicate only the products found in deltas and pass the rest
through. Similarly sized deltas are merged to keep their count logarithmic, and are compacted into the base once large.
"""

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.operators.dedup import changed_rows, keep_max_by_key
from spendloom.operators.groups import KEY_HASH
from spendloom.operators.joins import key_hashes, lookup, split_by_hashes
from spendloom.schema import PRODUCT, PRODUCT_YEAR, PUBLISHED_SCHEMA
from spendloom.sources.storage import Folder
from spendloom.sources.tables import write_and_measure
from spendloom.sources.versioned import Version, VersionedTable, read_parts

SPENDING_ORDER = ("total_spending",)
ROWS_PER_BUCKET = 50_000_000
# A batch larger than this fraction of the snapshot affects enough of it to justify a full rewrite.
SMALL_BATCH_SHARE = 0.5
# Deltas are compacted into the base once they reach this fraction of its row count.
DELTA_SHARE = 0.1


def best_rows(df: DataFrame) -> DataFrame:
    """Return the highest-spending row for each product and year."""
    return keep_max_by_key(df, PRODUCT_YEAR, SPENDING_ORDER)


def is_deduplicated(version: Version) -> bool:
    """Return False for a version created by ``adopt`` or ``append``, which may contain duplicate keys."""
    return not version.parts or "buckets" in version.notes


def _base_and_deltas(version: Version) -> tuple[Sequence[str], Sequence[str]]:
    num_base_parts = len(version.parts) - len(version.notes.get("delta_rows", ()))
    return version.parts[:num_base_parts], version.parts[num_base_parts:]


def _bucket(key_hash: Column, buckets: int) -> Column:
    return F.pmod(key_hash, F.lit(buckets)).alias("bucket")


def _parse_bucket_id(part: str) -> int:
    return int(part.rpartition("/bucket=")[2])


class Snapshot(VersionedTable):
    """A versioned table of published rows.

    A deduplicated version's metadata holds ``buckets`` and ``rows`` for the base, and ``delta_rows`` for the trailing
    delta parts.
    """

    def __init__(
        self, spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET
    ):
        super().__init__(spark, root, PUBLISHED_SCHEMA)
        self.rows_per_bucket = rows_per_bucket

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version (the latest by default) with its deltas applied."""
        version = version or self.latest()
        raw_df, (base, deltas) = super().read(version), _base_and_deltas(version)
        if not deltas:
            return raw_df
        matched_df, unmatched_df = split_by_hashes(
            self._rows(base), key_hashes(self._rows(deltas), PRODUCT), PRODUCT
        )
        return unmatched_df.unionByName(
            best_rows(matched_df.unionByName(self._rows(deltas)))
        )

    def merge(
        self, batch: DataFrame, batch_size: int, parent: Version, **metadata: Any
    ) -> Version:
        """Upsert a batch of ``batch_size`` typed rows into ``parent`` and commit. The batch may be read twice."""
        use_delta = batch_size + sum(
            parent.notes.get("delta_rows", ())
        ) < DELTA_SHARE * parent.notes.get("rows", 0)
        parts, layout = (self._add_delta if use_delta else self._fold)(
            parent, batch, batch_size
        )
        return self.commit(parts, parent, **layout, **metadata)

    def compact(self) -> Version:
        """Commit a version with one row per key and no deltas. No-op if the snapshot is already compacted."""
        current = self.latest()
        if is_deduplicated(current) and not current.notes.get("delta_rows"):
            return current
        parts, layout = self._fold(current, self._rows([]), 0)
        return self.commit(parts, current, **layout)

    def restate(self, keys_df: DataFrame, df: DataFrame, parent: Version) -> Version:
        """Commit ``parent`` with its rows for the distinct ``keys_df`` replaced by ``df``, even if spending drops."""
        current_df = (
            self.read(parent)
            if is_deduplicated(parent)
            else best_rows(self.read(parent))
        )
        matched_df, unmatched_df = split_by_hashes(
            current_df, key_hashes(keys_df, PRODUCT), PRODUCT
        )
        flagged_df = lookup(
            matched_df,
            keys_df.select(*PRODUCT_YEAR, F.lit(True).alias("goes")),
            PRODUCT_YEAR,
        )
        buckets = parent.notes.get("buckets", 1)
        parts, count = self._write(
            buckets,
            flagged_df.filter("goes IS NULL").drop("goes").unionByName(df),
            unmatched_df,
        )
        return self.commit(parts, parent, buckets=buckets, rows=count)

    def changes(self, old_version: Version, new_version: Version) -> DataFrame:
        """Return the rows 'inserted' or 'updated' between two versions, with their ``previous_spending``.

        If the versions share parts, only the products found in the new parts are compared.
        """
        old_df, new_df = super().read(old_version), super().read(new_version)
        if set(old_version.parts) & set(new_version.parts):
            hashes = key_hashes(
                self._rows(sorted(set(new_version.parts) - set(old_version.parts))),
                PRODUCT,
            )
            old_df, new_df = (
                split_by_hashes(df, hashes, PRODUCT)[0] for df in (old_df, new_df)
            )
        return changed_rows(old_df, new_df, PRODUCT_YEAR, SPENDING_ORDER).selectExpr(
            "* EXCEPT (previous)",
            "if(previous IS NULL, 'inserted', 'updated') AS change",
            "previous.total_spending AS previous_spending",
        )

    def _rows(self, parts: Sequence[str]) -> DataFrame:
        return read_parts(self.spark, self.schema, parts)

    def _add_delta(
        self, parent: Version, batch: DataFrame, batch_size: int
    ) -> tuple[list[str], dict[str, Any]]:
        """Write the batch as a delta, merging in trailing deltas smaller than twice its accumulated size."""
        parts = list(parent.parts)
        delta_sizes = list(parent.notes.get("delta_rows", ()))
        while delta_sizes and delta_sizes[-1] < 2 * batch_size:
            batch = batch.unionByName(self._rows([parts.pop()]))
            batch_size = batch_size + delta_sizes.pop()
        if batch_size:
            delta_parts, row_count = self._write(1, best_rows(batch))
            parts = parts + delta_parts
            delta_sizes = [*delta_sizes, row_count]
        return parts, {
            "buckets": parent.notes["buckets"],
            "rows": parent.notes["rows"],
            "delta_rows": delta_sizes,
        }

    def _fold(
        self, parent: Version, batch: DataFrame, batch_size: int
    ) -> tuple[list[str], dict[str, Any]]:
        """Compact the deltas and the batch into the base."""
        base, deltas = _base_and_deltas(parent)
        batch = self._rows(deltas).unionByName(batch)
        batch_size = batch_size + sum(parent.notes.get("delta_rows", ()))
        base_size = parent.notes.get("rows") or (
            self._rows(base).count() if base else 0
        )
        target_buckets = max(
            math.ceil((base_size + batch_size) / self.rows_per_bucket), 1
        )
        buckets = parent.notes.get("buckets", 0)
        if batch_size > SMALL_BATCH_SHARE * base_size or target_buckets > 2 * buckets:
            buckets = target_buckets
            parts, row_count = self._write(
                buckets, best_rows(self._rows(base).unionByName(batch))
            )
        else:
            parts, row_count = self._patch(base, buckets, base_size, batch)
        return parts, {"buckets": buckets, "rows": row_count}

    def _patch(
        self, base: Sequence[str], buckets: int, base_size: int, batch: DataFrame
    ) -> tuple[list[str], int]:
        """Rewrite only the buckets affected by the batch, copying their other products' rows without a shuffle."""
        affected_parts = base
        hashes = key_hashes(batch, PRODUCT)
        if buckets > 1:
            ids = {
                row["bucket"]
                for row in hashes.rows.select(_bucket(F.col(KEY_HASH), buckets))
                .distinct()
                .collect()
            }
            affected_parts = [part for part in base if _parse_bucket_id(part) in ids]
        reused_parts = sorted(set(base) - set(affected_parts))

        existing_df = self._rows(affected_parts)
        matched_df, unmatched_df = split_by_hashes(existing_df, hashes, PRODUCT)
        parts, row_count = self._write(
            buckets, best_rows(matched_df.unionByName(batch)), unmatched_df
        )
        return reused_parts + parts, row_count + (
            base_size - existing_df.count() if reused_parts else 0
        )

    def _write(
        self, buckets: int, merged_df: DataFrame, copied_df: DataFrame | None = None
    ) -> tuple[list[str], int]:
        """Write one directory per non-empty bucket and return the paths and total row count."""
        part = self.new_part()
        copied_df = merged_df.limit(0) if copied_df is None else copied_df
        if buckets == 1:
            metrics = write_and_measure(merged_df.unionByName(copied_df), part)
            parts = [part]
        else:
            bucket = _bucket(F.xxhash64(*PRODUCT), buckets)
            df = (
                merged_df.select("*", bucket)
                .hint("rebalance", "bucket")
                .unionByName(copied_df.select("*", bucket))
            )
            metrics = write_and_measure(df, part, "bucket")
            parts = [
                f"{part}/{name}"
                for name in Folder(part, self.spark).subfolders("bucket=")
            ]
        self._written.update(parts)
        return parts, metrics["row_count"]
