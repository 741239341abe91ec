"""Word shingle sets ordered by exact corpus-wide document frequency, rarest first.

One row per document and shingle would be several times the size of the corpus. Instead, each block of documents sends
its distinct shingles once, in packed form, to the hash buckets that count them, and receives counts only for shingles
found in at least two documents. This avoids hot keys and bounds the size of both blocks and buckets.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    binary_array,
    bounded_slices,
    flat_bytes,
    hash_words,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    find_runs,
    mix64,
    is_run_start,
)
from spendloom.llm.frames import WHITE_SPACE

# Target bytes of input text per document block and per shingle bucket.
BLOCK_BYTES = 4 * 2**20

_MOST_DOCS_IN_BLOCK = 2**16
_IS_WORD = ~np.isin(np.arange(256), list(WHITE_SPACE))
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# A shingle hash, the block-local index of a document containing it, and the number of documents containing it.
_ENTRY = np.dtype([("shingle", "<u8"), ("holder", "<u2"), ("count", "<u4")])
_DOCS = pa.list_(
    pa.struct([("doc_id", pa.int64()), ("size", pa.int64()), ("digest", pa.binary())])
)
# Each block emits one metadata message (non-null ``docs``), which passes through the counting stage unchanged.
_MESSAGE = "bucket int, block bigint, entries binary, docs array<struct<doc_id: bigint, size: bigint, digest: binary>>"
_RANKED = "doc_id bigint, size bigint, digest binary, shared array<bigint>"


def build_ranked_shingle_sets(
    texts: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return the ``size`` and ``digest`` of the shingle hash set for each row of ``doc_id`` and binary ``text``.

    ``shared`` lists the shingles that also occur in another document, rarest first. It is empty if they make up less
    than ``min_percent`` of the set, since the document then cannot reach the similarity threshold with any other.
    """
    buckets = math.ceil(
        (texts.agg(F.sum(F.length("text"))).first()[0] or 1) / BLOCK_BYTES
    )
    return (
        # Sort so that a retried task produces the same blocks, consistent with any output already consumed.
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_emit_count_requests, width=width, buckets=buckets), _MESSAGE
        )
        .groupBy("bucket")
        .applyInArrow(_count, _MESSAGE)
        .groupBy("block")
        .applyInArrow(lambda messages: _rank_shingles(messages, min_percent), _RANKED)
    )


def hashed_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and source row index of every shingle, including duplicates.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    data, offsets = flat_bytes(texts)
    word_hashes, offsets = hash_words(_LOWER_CASE.take(data), offsets, _IS_WORD)
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes
    hashes = np.zeros(starts[-1], np.uint64)
    for position, factor in enumerate(
        mix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        hashes += padded[position : position - width] * factor
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return hashes[concat_ranges(starts[:-1], counts)], lengths_to_row_indices(counts)


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        costs = np.diff(flat_bytes(batch["text"])[1]) + math.ceil(
            BLOCK_BYTES / _MOST_DOCS_IN_BLOCK
        )
        for block_slice in bounded_slices(costs, BLOCK_BYTES):
            yield from _build_block_messages(
                next(block_ids), batch[block_slice], width, buckets
            )


def _build_block_messages(
    block: int, docs: pa.RecordBatch, width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield count requests with each shingle's first document, then a metadata message with its other documents."""
    shingles, doc_indices = hashed_shingles(docs["text"], width)
    order = np.argsort(shingles)
    shingles = shingles[order]
    pair_keys = np.sort(
        np.cumsum(is_run_start(shingles)) * _MOST_DOCS_IN_BLOCK + doc_indices[order]
    )
    is_new_pair = is_run_start(pair_keys)
    shingles = shingles[is_new_pair]
    doc_indices = pair_keys[is_new_pair] & (_MOST_DOCS_IN_BLOCK - 1)

    run_starts, counts = find_runs(shingles)
    bucket_ids = (shingles[run_starts] >> np.uint64(32)) * np.uint64(
        buckets
    ) >> np.uint64(32)
    starts, _ = find_runs(bucket_ids)
    yield _build_message_batch(
        bucket_ids[starts],
        block,
        _pack_entries(shingles[run_starts], doc_indices[run_starts], counts, starts),
    )

    digests = np.zeros((2, len(docs)), np.uint64)
    np.add.at(digests[0], doc_indices, mix64(shingles))
    np.add.at(digests[1], doc_indices, mix64(~shingles))
    digests = binary_array(
        digests.T.copy().view(np.uint8).ravel(), 16 * np.arange(len(docs) + 1)
    )
    metadata = [docs["doc_id"], np.bincount(doc_indices, minlength=len(docs)), digests]
    metadata = list_array(
        pa.StructArray.from_arrays(metadata, type=_DOCS.value_type),
        np.array([0, len(docs)]),
    )
    is_deferred = ~is_run_start(shingles)
    metadata_bucket = mix64(np.array([block], np.uint64)) % np.uint64(buckets)
    yield _build_message_batch(
        metadata_bucket,
        block,
        _pack_entries(shingles[is_deferred], doc_indices[is_deferred], 0, [0]),
        metadata,
    )


def _count(messages: pa.Table) -> pa.Table:
    """Return to each block the document frequencies of its shingles that occur in at least two documents."""
    metadata = messages.filter(messages["docs"].is_valid())
    requests = messages.filter(messages["docs"].is_null())
    entries, request_indices = _unpack_entries(requests["entries"])
    order = np.argsort(entries["shingle"])
    run_starts, lengths = find_runs(entries["shingle"][order])
    totals = np.empty(len(order), np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(entries["count"][order], run_starts, dtype=np.int64), lengths
    )
    shared = np.flatnonzero(totals > 1)
    starts, _ = find_runs(request_indices[shared])
    counts = np.minimum(totals[shared], np.iinfo(_ENTRY["count"]).max)
    packed = _pack_entries(
        entries["shingle"][shared], entries["holder"][shared], counts, starts
    )
    responses = _build_message_batch(
        0, requests["block"].to_numpy()[request_indices[shared[starts]]], packed
    )
    return pa.concat_tables([metadata.cast(responses.schema), pa.table(responses)])


def _rank_shingles(messages: pa.Table, min_percent: int) -> pa.Table:
    metadata = messages.filter(messages["docs"].is_valid())
    docs = pa.Table.from_struct_array(metadata["docs"][0].values)
    counted, _ = _unpack_entries(messages["entries"].filter(messages["docs"].is_null()))
    counted = counted[np.argsort(counted["shingle"])]
    deferred, _ = _unpack_entries(metadata["entries"])
    deferred["count"] = counted["count"][
        np.searchsorted(counted["shingle"], deferred["shingle"])
    ]

    entries = np.concatenate([counted, deferred])
    lengths = np.bincount(entries["holder"], minlength=len(docs))
    is_candidate = 100 * lengths >= min_percent * docs["size"].to_numpy()
    entries = entries[is_candidate[entries["holder"]]]
    ranked = entries["shingle"][
        np.lexsort((entries["shingle"], entries["count"], entries["holder"]))
    ]
    return docs.append_column(
        "shared",
        list_array(ranked.view(np.int64), lengths_to_offsets(lengths * is_candidate)),
    )


def _build_message_batch(
    buckets: np.ndarray | int,
    blocks: np.ndarray | int,
    entries: pa.Array,
    docs: pa.Array | None = None,
) -> pa.RecordBatch:
    keys = {
        "bucket": np.full(len(entries), buckets, np.int32),
        "block": np.full(len(entries), blocks, np.int64),
    }
    return pa.record_batch(
        keys | {"entries": entries, "docs": docs or pa.nulls(len(entries), _DOCS)}
    )


def _pack_entries(
    shingles: np.ndarray,
    doc_indices: np.ndarray,
    counts: np.ndarray | int,
    starts: np.ndarray | list,
) -> pa.Array:
    """Pack entries into one payload per start offset, using a byte-plane layout to improve shuffle compression."""
    entries = np.empty(len(shingles), _ENTRY)
    entries["shingle"], entries["holder"], entries["count"] = (
        shingles,
        doc_indices,
        counts,
    )
    offsets = np.append(starts, len(entries))
    data = np.empty(entries.nbytes, np.uint8)
    for plane, indices in _byte_planes(entries, np.diff(offsets)):
        data[indices] = plane
    return binary_array(data, _ENTRY.itemsize * offsets)


def _unpack_entries(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked entries and the index of each entry's source message."""
    data, offsets = flat_bytes(packed.combine_chunks())
    lengths = np.diff(offsets) // _ENTRY.itemsize
    entries = np.empty(lengths.sum(), _ENTRY)
    for plane, indices in _byte_planes(entries, lengths):
        plane[:] = data.take(indices)
    return entries, lengths_to_row_indices(lengths)


def _byte_planes(
    entries: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a view of each byte plane of ``entries`` and its indices in packed messages of the given ``lengths``.

    Vectorised across messages, since a large corpus has so many buckets that most messages hold a single entry.
    """
    indices = concat_ranges(_ENTRY.itemsize * lengths_to_offsets(lengths)[:-1], lengths)
    strides = np.repeat(lengths, lengths)
    for plane in entries.view(np.uint8).reshape(-1, _ENTRY.itemsize).T:
        yield plane, indices
        indices += strides
