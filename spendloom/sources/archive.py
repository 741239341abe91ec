"""Landed objects compacted into a Parquet table, one row per object, to avoid scanning millions of small files."""

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.operators.joins import JoinSide

LISTING_SCHEMA = "object_key string, landed_at timestamp_ntz, size_bytes bigint"
LISTING_COLUMNS = ("object_key", "landed_at", "size_bytes")

_MAX_RANGES = 32


@dataclass(frozen=True)
class Archive:
    """A table with the ``LISTING_COLUMNS`` and the ``body`` of each object."""

    objects: DataFrame

    def listing(self) -> DataFrame:
        """Return object metadata without reading the bodies."""
        return self.objects.select(*LISTING_COLUMNS)

    def read(self, files: DataFrame) -> DataFrame:
        """Read the objects for the given ``listing`` rows.

        A few narrow key ranges are pushed down to the scan, so Parquet skips the row groups outside them. The bodies
        are not shuffled as long as either the requested keys (in a daily load) or the excluded keys (in a rebuild)
        are few enough to broadcast.
        """
        requested = JoinSide.of(files.select("object_key", "landed_at"))
        objects = self.objects.filter(_key_range_predicate(requested.rows))
        if requested.is_small:
            return objects.join(requested.hinted(), "object_key", "left_semi")
        excluded = JoinSide.of(
            objects.select("object_key").join(
                requested.hinted(), "object_key", "left_anti"
            )
        )
        return objects.join(excluded.hinted(), "object_key", "left_anti")


def _key_range_predicate(files: DataFrame) -> Column:
    """Build a predicate of at most ``_MAX_RANGES`` key ranges covering ``files``.

    Starts with one range per landing date and key length, then merges ranges across the smallest date gaps.
    Offsets in file names are not zero-padded, so only keys of equal length sort in page order.
    """
    key = F.col("object_key")
    daily_ranges = sorted(
        files.groupBy(F.to_date("landed_at"), F.length(key))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    if not daily_ranges:
        return F.lit(False)
    dates, _, min_keys, max_keys = zip(*daily_ranges)
    split_indices = sorted(
        range(1, len(daily_ranges)), key=lambda i: dates[i - 1] - dates[i]
    )[: _MAX_RANGES - 1]
    spans = starmap(slice, pairwise([0, *sorted(split_indices), len(daily_ranges)]))
    return reduce(
        operator.or_,
        (key.between(min(min_keys[span]), max(max_keys[span])) for span in spans),
    )
