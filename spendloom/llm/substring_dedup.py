"""Exact deduplication of long substrings across a corpus, using suffix arrays.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). A single suffix array for the whole
corpus would run in one task, so windows are sharded such that identical windows are always co-located:

1. Each window gets a fingerprint based only on its bytes. A window with a unique fingerprint cannot be a duplicate.
2. The text segments covering the remaining windows are sharded by fingerprint, keeping related segments together.
3. Each shard's suffixes are sorted by external induced sorting; adjacent ones with a long common prefix are duplicates.

A hot fingerprint with more text than fits in a shard, such as that of a licence, is split instead: its segments are
searched recursively as a separate corpus, with exact copies deduplicated and finer fingerprints. Fingerprints are used
only for partitioning; matches are determined by comparing bytes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.once import with_pushdown_barrier
from spendloom.llm.anchors import SECTION_SIZE, SEGMENTS_SCHEMA, segments
from spendloom.llm.arrays import flat_bytes, find_runs
from spendloom.llm.frames import (
    digest,
    map_chunks,
    temp_column_name,
    stored,
    utf8,
    with_fields,
)
from spendloom.llm.induced_sort import MAX_LIMIT, sort_suffixes
from spendloom.llm.scratch import MEMORY_ITEMS, ScratchSpace
from spendloom.operators.joins import lookup
from spendloom.session import fixed_partition_count
from spendloom.workspace import checkpoint_and_measure, shared_folder

# Fingerprints with up to this many segments are binned by their minimum section hash, so near-duplicates reach a
# shard as contiguous segments.
_MAX_FOLLOWERS = 256
_SPANS_PER_BATCH = 10_000
_SPANS_SCHEMA = pa.schema(
    [("key", pa.binary()), ("start", pa.int32()), ("end", pa.int32())]
)

# Shard alphabet: 0 terminates the shard, 1 terminates a segment, and byte values start at 2.
_END, _SEPARATOR, _FIRST_BYTE = range(3)


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 400,
    *,
    shard_bytes: int = 4 * 2**20,
    memory_items: int = MEMORY_ITEMS,
    spill_folder: str | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once, within or across texts.

    Adds ``removed``, the maximal ``[start, end)`` spans of removed UTF-8 bytes, and ``kept``, the remaining bytes,
    which may not be valid UTF-8. Existing columns with these names are replaced. All occurrences are removed, including
    overlapping ones, and matches never cross text boundaries. Null texts are treated as empty, texts shorter than
    ``length`` are unchanged, and duplicate rows match each other. Ids are ignored. Empty input returns no rows.

    Shards hold about ``shard_bytes``, which may far exceed ``memory_items``, the maximum in-memory array length.
    Longer arrays spill to ``spill_folder``, which defaults to the shared folder. If the shared folder is not on a
    mounted filesystem, shards stay in memory unless ``spill_folder`` is set.
    """
    if not 1 <= length <= MAX_LIMIT:
        raise ValueError(f"length must be from 1 to {MAX_LIMIT}")
    gram_sizes = [-(-length // 2), length - length // 16, length, length]
    shared_uri = urlsplit(shared_folder(docs.sparkSession))
    scratch = ScratchSpace(
        spill_folder or (shared_uri.path if shared_uri.scheme == "file" else None),
        memory_items,
    )
    spans = _RepeatFinder(length, shard_bytes, scratch).repeats(
        docs.select(utf8(text_col).alias("text")), gram_sizes
    )

    key_col = temp_column_name()
    spans_col = temp_column_name()
    bytes_col = temp_column_name()
    docs = lookup(
        docs.withColumn(key_col, digest(utf8(text_col))),
        _merge_spans(spans).toDF(key_col, spans_col),
        [key_col],
    )
    docs = docs.withColumn(bytes_col, with_pushdown_barrier(utf8(text_col)))
    removed = F.coalesce(spans_col, F.array())
    gaps = F.zip_with(
        F.array_prepend(removed["end"], 0),
        F.array_append(removed["start"], F.length(bytes_col)),
        lambda start, end: F.substr(bytes_col, start + 1, end - start).cast("string"),
    )
    return docs.withColumns(
        {"removed": removed, "kept": F.concat_ws("", gaps).cast("binary")}
    ).drop(key_col, spans_col, bytes_col)


@dataclass(frozen=True)
class _RepeatFinder:
    length: int
    shard_bytes: int
    scratch: ScratchSpace

    def repeats(self, texts: DataFrame, gram_sizes: Sequence[int]) -> DataFrame:
        """Return possibly overlapping spans covering the repeated windows of each binary ``text``, keyed by digest."""
        length, (gram_size, *remaining_gram_sizes) = self.length, gram_sizes
        texts = texts.filter(F.length("text") >= length).withColumn(
            "key", digest(F.col("text"))
        )
        segmented = map_chunks(
            F.col("text"),
            SEGMENTS_SCHEMA,
            lambda: lambda chunk: [segments(chunk, length, gram_size)],
        )
        distinct_texts = stored(
            with_fields(texts, segmented)
            .groupBy("key", F.length("text").alias("size"))
            .agg(F.count("*").alias("copies"), F.first("segments").alias("segments"))
            .withColumn("id", F.monotonically_increasing_id())
        )
        spans = distinct_texts.filter("copies > 1").selectExpr(
            "key", "0 AS start", "size AS end"
        )

        routes, route_metrics = checkpoint_and_measure(
            self._routes(distinct_texts, may_split=bool(remaining_gram_sizes)),
            hot=F.bool_or("is_hot"),
            cold=F.bool_or(~F.col("is_hot")),
        )
        if not any(route_metrics.values()):
            return spans
        segments_df = stored(
            _extract_segments(texts, routes, distinct_texts.select("id", "key"))
        )
        span_dfs = []
        if route_metrics["cold"]:
            span_dfs.append(self._sort_in_shards(segments_df.filter("NOT is_hot")))
        if route_metrics["hot"]:
            span_dfs.append(
                self.repeats(
                    segments_df.filter("is_hot").select("text"), remaining_gram_sizes
                )
            )
        spans_by_segment = _merge_spans(reduce(DataFrame.union, span_dfs)).toDF(
            "piece", "spans"
        )
        joined = lookup(
            segments_df.selectExpr("piece", "key", "start AS base"),
            spans_by_segment,
            ["piece"],
        )
        return spans.union(
            joined.selectExpr("*", "inline(spans)").selectExpr(
                "key", "base + start", "base + end"
            )
        )

    def _routes(self, distinct_texts: DataFrame, may_split: bool) -> DataFrame:
        """Assign candidate segments to bins. Windows with the same fingerprint share a ``bin`` or are all hot."""
        segments_df = distinct_texts.selectExpr("id", "inline(segments)").withColumn(
            "section", F.expr(f"start DIV {SECTION_SIZE}")
        )
        is_hot = F.lit(may_split) & (
            F.sum(F.col("windows") + (self.length - 1)) > self.shard_bytes
        )
        bin_by_section = ~is_hot & (F.count("*") <= _MAX_FOLLOWERS)
        fingerprints = segments_df.groupBy("fingerprint").agg(
            F.sum("anchors").alias("places"),
            is_hot.alias("is_hot"),
            F.when(bin_by_section, F.min(F.xxhash64("id", "section")))
            .otherwise(F.col("fingerprint"))
            .alias("bin"),
        )
        routed = lookup(
            segments_df,
            fingerprints.filter("places > 1").drop("places"),
            ["fingerprint"],
        ).dropna(subset="bin")
        # Gaps and islands: contiguous segments have the same number of skipped windows before them.
        prior_windows = F.sum("windows").over(
            Window.partitionBy("id", "section", "bin").orderBy("start")
        ) - F.col("windows")
        return (
            routed.withColumn("skipped", F.col("start") - prior_windows)
            .groupBy("id", "section", "bin", "is_hot", "skipped")
            .agg(
                F.min("start").alias("start"),
                (F.sum("windows") + (self.length - 1)).cast("int").alias("size"),
            )
            .drop("section", "skipped")
        )

    def _sort_in_shards(self, segments_df: DataFrame) -> DataFrame:
        """Find repeated spans among segments, deduplicating identical segments before sharding.

        A large corpus has far more shards than a shuffle can have partitions, so each task searches several in turn.
        """
        deduped = stored(
            segments_df.groupBy("bin", "piece", "text").agg(
                (F.count("*") > 1).alias("has_copies")
            )
        )
        spark = deduped.sparkSession
        total_bytes = deduped.agg(F.sum(F.length("text"))).first()[0]
        n_shards = math.ceil(total_bytes / self.shard_bytes)
        # Use smaller shards for a small corpus, down to an eighth of the target size, to avoid idle cores.
        n_cores = min(
            spark.sparkContext.defaultParallelism, 8 * total_bytes // self.shard_bytes
        )
        n_tasks = max(min(n_shards, fixed_partition_count(spark)), n_cores)
        shard_id = F.pmod(F.xxhash64("bin"), F.lit(math.ceil(n_shards / n_tasks)))
        sharded = (
            deduped.repartition(n_tasks, "bin")
            .withColumn("shard", shard_id)
            .sortWithinPartitions("shard")
        )
        return sharded.mapInArrow(self._search_shards, "key binary, start int, end int")

    def _search_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(*run)
            for batch in batches
            for run in zip(*find_runs(batch["shard"].to_numpy()))
        )
        for _, shard_batches in groupby(
            chunks, lambda chunk: chunk["shard"][0].as_py()
        ):
            yield from self._search_shard(shard_batches)

    def _search_shard(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find a shard's repeated spans, streaming text to scratch space and keeping only metadata in memory."""
        metadata_batches = []

        def iter_symbols() -> Iterator[np.ndarray]:
            for batch in batches:
                data, offsets = flat_bytes(batch["text"])
                metadata = batch.select(["piece", "has_copies"]).append_column(
                    "size", pa.array(np.diff(offsets))
                )
                # Copy the metadata, since a batch's columns share one buffer with its text.
                metadata_batches.append(metadata.take(np.arange(len(metadata))))
                yield np.insert(data + np.int16(_FIRST_BYTE), offsets[1:], _SEPARATOR)
            yield np.array([_SEPARATOR, _END])

        def iter_spans(is_repeated: np.ndarray) -> Iterator[tuple[bytes, int, int]]:
            for key, has_copies, size in (
                row.values()
                for metadata in metadata_batches
                for row in metadata.to_pylist()
            ):
                window_mask = is_repeated[: size - self.length + 1] | has_copies
                is_repeated = is_repeated[size + 1 :]
                for start, count in zip(*find_runs(window_mask)):
                    if window_mask[start]:
                        yield key, start, start + count + self.length - 1

        shard = self.scratch.concatenate(iter_symbols(), np.int16)
        for rows in batched(iter_spans(self._starts_repeat(shard)), _SPANS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=_SPANS_SCHEMA)

    def _starts_repeat(self, shard: np.ndarray) -> np.ndarray:
        suffix_array, lcp_array = sort_suffixes(
            shard, _FIRST_BYTE + 256, self.length, self.scratch
        )
        is_repeated = self.scratch.zeros(len(shard), bool)
        for chunk in self.scratch.slices(len(shard)):
            is_match = lcp_array[chunk.start : chunk.stop + 1] == self.length
            is_repeated[suffix_array[chunk][is_match[:-1] | is_match[1:]]] = True
        return is_repeated


def _extract_segments(
    texts: DataFrame, routes: DataFrame, keys: DataFrame
) -> DataFrame:
    """Extract the bytes of each routed segment once per distinct text, with the segment's digest as ``piece``."""
    routes_by_text = routes.groupBy("id").agg(
        F.collect_list(F.struct("bin", "is_hot", "start", "size")).alias("routes")
    )
    return (
        lookup(texts, routes_by_text.join(keys, "id").drop("id"), ["key"])
        .selectExpr(
            "key",
            "inline(transform(routes, way -> (way, substr(text, way.start + 1, way.size) AS text)))",
        )
        .select("key", "way.bin", "way.is_hot", "way.start", "text")
        .distinct()
        .withColumn("piece", digest(F.col("text")))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return them as a sorted ``spans`` array for each ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("follows_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("follows_gap").over(window))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
