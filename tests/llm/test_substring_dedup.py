import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendloom.llm.anchors import segments
from spendloom.llm.induced_sort import sort_suffixes
from spendloom.llm.scratch import ScratchSpace
from spendloom.llm.substring_dedup import remove_repeated_substrings
from tests.conftest import session_settings
from tests.llm.corpora import documents, numbered_documents, random_text


def brute_force_dedup(texts, length):
    """Yield each text's removed spans and retained bytes after dropping repeats of at least ``length`` bytes."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        retained = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        yield tuple(match.span() for match in re.finditer(b"x+", mask)), retained


def assert_matches_brute_force(spark, rows, length, **options):
    actual = remove_repeated_substrings(
        documents(spark, rows), length, **options
    ).collect()
    expected = brute_force_dedup([text for _, text in rows], length)
    assert Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ) == Counter((*row, *result) for row, result in zip(rows, expected))
    assert all(row.key == row.start == "clash" for row in actual)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("scratch"))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=40),
    st.integers(1, 3),
    st.sampled_from([1, 3, 200]),
    st.sampled_from([5, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    folder, symbols, repeats, max_lcp, memory_items
):
    text = symbols * repeats + [0]
    suffix_array, lcp_array = sort_suffixes(
        np.array(text), 4, max_lcp, ScratchSpace(folder, memory_items)
    )
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[i:], text[j:]]))
        for i, j in zip(expected_order, expected_order[1:])
    ]
    assert suffix_array.tolist() == expected_order
    assert lcp_array.tolist() == [
        0,
        *(min(length, max_lcp) for length in expected_lcp),
        0,
    ]


def test_shard_exceeding_memory_limit_spills_to_disk(folder):
    text = np.append(np.random.default_rng(0).integers(1, 5, 300_000), 0).astype(
        np.int16
    )
    in_memory = sort_suffixes(text, 5, 400, ScratchSpace())
    tracemalloc.start()
    on_disk = sort_suffixes(text, 5, 400, ScratchSpace(folder, memory_items=2048))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert all(map(np.array_equal, on_disk, in_memory))
    assert peak < text.nbytes and os.listdir(folder) == []


@pytest.mark.parametrize("gram", [1, 7, 20, 40])
def test_duplicate_windows_share_a_fingerprint_with_multiple_anchors(gram):
    rng = random.Random(gram)
    passage = random_text(rng, 30)
    texts = [
        random_text(rng, 7000) + passage,
        passage + passage,
        "ab" * 3000,
        passage[:40],
        random_text(rng, 20),
    ]
    fingerprints = defaultdict(set)
    window_counts = Counter()
    anchor_counts = Counter()
    for text, runs in zip(
        texts, segments(pa.array(texts, pa.binary()), 40, gram).to_pylist()
    ):
        starts = [
            (run["start"] + offset, run["fingerprint"])
            for run in runs
            for offset in range(run["windows"])
        ]
        assert [start for start, _ in starts] == list(range(len(text) - 39))
        for start, fingerprint in starts:
            fingerprints[text[start : start + 40]].add(fingerprint)
            window_counts[text[start : start + 40]] += 1
        for run in runs:
            anchor_counts[run["fingerprint"]] += run["anchors"]
    assert all(
        len(window_fingerprints) == 1 for window_fingerprints in fingerprints.values()
    )
    assert all(
        anchor_counts[min(fingerprints[window])] > 1
        for window, count in window_counts.items()
        if count > 1
    )


def test_edge_case_texts_match_brute_force(spark):
    rng = random.Random(1)
    duplicate, passage, self_repeat, too_short, fragmented = (
        random_text(rng, 200) for _ in range(5)
    )
    multibyte = random_text(rng, 70, "äöüßé")
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        duplicate,
        duplicate[:500] + "#" + duplicate[501:],
        f"<{passage[:400]}>",
        random_text(rng, 20_000) + f"[{passage[:400]}]",
        f"<{too_short[:399]}>",
        f"[{too_short[:399]}]",
        f"{self_repeat[:450]} and again {self_repeat[:450]}!",
        "z" * 400,
        "y" * 401,
        "na" * 30_000,
        # The match begins and ends inside a multi-byte UTF-8 character.
        f"ä{multibyte}ö",
        f"Ĥ{multibyte}ü",
        fragmented[:900],
        random_text(rng, 50) + fragmented[:300],
        fragmented[300:600] + random_text(rng, 50),
    ]
    assert_matches_brute_force(
        spark,
        [*enumerate(texts), (4, duplicate), (None, self_repeat), (0, too_short[::-1])],
        400,
    )


def test_splitting_hot_keys_matches_brute_force(spark, as_if_huge):
    rng = random.Random(2)
    licence = random_text(rng, 15, "ab")
    phrase = random_text(rng, 9)[:25]
    texts = [
        random_text(rng, 6, "cd")
        + rng.choice([licence, phrase])
        + random_text(rng, 6, "cd")
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), 32, shard_bytes=600, memory_items=256
    )


def test_multiple_shards_per_task_match_brute_force(spark):
    rng = random.Random(3)
    passages = [random_text(rng, 10) for _ in range(200)]
    texts = [
        f"{random_text(rng, 8)} {passage} {random_text(rng, 8)}"
        for passage in passages * 2
    ]
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "many shards")
    # Use three-row Arrow batches so shard boundaries fall both within and between batches.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_matches_brute_force(spark, list(enumerate(texts)), 32, shard_bytes=400)
    sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("many shards"))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) < sum(map(len, passages)) / 400


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(numbered_documents(spark, [])).collect() == []
