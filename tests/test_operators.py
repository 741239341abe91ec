"""Compare operators with brute-force results, using many tasks so that groups span multiple partitions."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendloom.operators import split_window
from spendloom.operators.components import connected_components
from spendloom.operators.dedup import (
    deduplicate_stream,
    keep_max_by_key,
    keep_max_by_key_and_year,
)
from spendloom.operators.frequent import frequent_words
from spendloom.operators.groups import with_group_aggregates
from spendloom.operators.joins import JoinSide, lookup
from spendloom.operators.median import with_group_median
from spendloom.operators.ranges import consecutive_runs, compute_coverage, cut
from spendloom.operators.reshape import long_to_wide, wide_to_long
from spendloom.operators.similarity import one_edit_links, overlapping_sets, token
from spendloom.operators.surrogate_keys import name_hash, with_surrogate_key
from spendloom.schema import YEARS
from tests.comparing import assert_same_rows, collect_sorted
from tests.conftest import session_settings
from tests.samples import INF, NAN, frame

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def pick():
    return random.Random(11)


def reference_connected_components(edges):
    """Map each node to the smallest node in its component by propagating labels until convergence."""
    labels = {node: node for edge in edges for node in edge}
    while pending_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def test_unpivot_keeps_all_null_years(spark):
    wide_df = frame(
        spark,
        "id int, a_1 string, b_1 int, a_2 string, b_2 int",
        [(7, "x", 1, None, None)],
    )
    assert_same_rows(
        wide_to_long(wide_df, ["id"], ["a", "b"], ["1", "2"]),
        [(7, "x", 1, "1"), (7, None, None, "2")],
    )


def test_pivot_raises_on_unexpected_year(spark):
    long_df = frame(spark, "key int, year string", [(1, "2018"), (1, "2031")])
    with pytest.raises(Exception, match="and found 2031"):
        long_to_wide(long_df, ["key"], rows="count(*)").collect()


def test_keep_max_ranks_nan_highest_and_null_lowest(spark):
    rows = [
        ("a", INF),
        ("a", NAN),
        (None, None),
        (None, -INF),
        ("", None),
        ("", None),
        ("A", 1.0),
    ]
    deduped_df = keep_max_by_key(
        frame(spark, "key string, value float", rows),
        ["key"],
        ["value"],
        count_as="rows",
    )
    assert_same_rows(
        deduped_df, [("a", NAN, 2), (None, -INF, 2), ("", None, 2), ("A", 1.0, 1)]
    )


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [
        ("a", 1.0, 1, None),
        ("a", 1.0, None, 9.0),
        ("b", 0.0, 1, -0.0),
        ("b", -0.0, 1, 0.0),
        ("b", 0.0, 1, 0.0),
    ]

    def deduplicate(input_rows):
        df = frame(
            spark, "key string, value float, claims int, other float", input_rows
        ).coalesce(1)
        return [
            repr(row) for row in collect_sorted(keep_max_by_key(df, ["key"], ["value"]))
        ]

    assert deduplicate(rows) == deduplicate(rows[::-1])
    assert set(deduplicate(rows)) <= set(map(repr, rows))


def test_keep_max_by_key_and_year_matches_composite_key_dedup(spark, pick):
    rows = [
        (
            pick.choice([None, *range(30)]),
            pick.choice(YEARS),
            pick.choice([None, NAN, 1.0, 2.0]),
            pick.random(),
        )
        for _ in range(300)
    ]
    df = frame(spark, "key int, year string, value float, other double", rows)
    deduped_df = keep_max_by_key_and_year(df, ["key"], ["value"], count_as="rows")
    assert_same_rows(
        deduped_df, keep_max_by_key(df, ["key", "year"], ["value"], count_as="rows")
    )


def test_removes_duplicates_within_and_across_partitions(spark):
    df = (
        spark.range(50_000)
        .selectExpr("if(id % 3 = 0, id % 12, NULL) AS key")
        .selectExpr("key", "key * 2 AS other")
    )
    assert_same_rows(
        deduplicate_stream(df, "key"), [(None, None), (0, 0), (3, 6), (6, 12), (9, 18)]
    )


SKEWED_KEYS = [("hot", None)] * 300 + [
    (None, "hot"),
    (None, None),
    ("", ""),
    ("unknown", ""),
] * 5


def skewed_rows(spark):
    return frame(
        spark,
        "id int, a string, b string",
        [(row_id, *key) for row_id, key in enumerate(SKEWED_KEYS)],
    )


def max_partition_row_count(df):
    return max(
        Counter(
            row["task"]
            for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def test_lookup_left_joins_and_spreads_hot_keys_across_partitions(spark, either_size):
    entries = {
        key: (count, repr(key))
        for key, count in Counter(SKEWED_KEYS).items()
        if key[0] != "unknown"
    }
    dim_df = frame(
        spark,
        "a string, b string, rows int, label string",
        [key + entry for key, entry in entries.items()],
    )
    joined_df = lookup(skewed_rows(spark), dim_df, ["a", "b"])

    expected = [
        (row_id, *key, *entries.get(key, (None, None)))
        for row_id, key in enumerate(SKEWED_KEYS)
    ]
    assert_same_rows(joined_df, expected)
    assert max_partition_row_count(joined_df) < 120


def test_group_aggregates_match_window_without_partition_skew(spark, as_if_huge):
    df = skewed_rows(spark)
    window = Window.partitionBy("a", "b")
    result_df = with_group_aggregates(
        df, ["a", "b"], size=F.count("*"), lowest=F.min("id")
    )
    assert_same_rows(
        result_df, df.select("*", F.count("*").over(window), F.min("id").over(window))
    )
    assert max_partition_row_count(result_df) < 120


def test_join_side_size_depends_on_row_content(spark):
    def make_join_side(length):
        return JoinSide.of(
            spark.range(100).selectExpr(f"repeat('x', {length}) AS name")
        )

    assert make_join_side(10).is_small and not make_join_side(10**6).is_small


@pytest.mark.parametrize("keys", [["key"], []])
def test_split_window_matches_native_window(spark, pick, keys):
    key_values = ["hot"] * 20 + [None, "a", "z"]
    rows = [
        (pick.choice(key_values), position, pick.choice([None, -3, 1, 8]))
        for position in range(400)
    ]
    df = frame(spark, "key string, place int, value int", rows)
    value_col = F.col("value")
    window = split_window.SplitWindow(keys, ["place"])
    sliced_df = window.slice(df)
    result_df = window.measure(
        sliced_df,
        before=split_window.sum_before(value_col),
        highest=split_window.max_before(value_col),
        following=split_window.next_value(F.col("place")),
        whole=split_window.group_sum(value_col),
    )

    ordered_window = Window.partitionBy(*keys).orderBy("place")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = sliced_df.select(
        "*",
        F.zeroifnull(F.sum(value_col).over(preceding_window)),
        F.max(value_col).over(preceding_window),
        F.lead("place").over(ordered_window),
        F.sum(value_col).over(Window.partitionBy(*keys)),
    )
    assert_same_rows(result_df, expected_df)
    assert (
        sliced_df.filter("key = 'hot'").select(sliced_df.columns[-1]).distinct().count()
        == 4
    )


def test_coverage_counts_ranges_containing_each_offset(spark, pick):
    ranges = [
        (start, start + pick.randint(-2, 9))
        for start in (pick.randint(3, 200) for _ in range(60))
    ]
    coverage = Counter(offset for start, end in ranges for offset in range(start, end))
    runs = [
        (list(offsets), count)
        for count, offsets in groupby(range(max(coverage) + 1), coverage.__getitem__)
    ]
    expected = [(offsets[0], offsets[-1] + 1, count) for offsets, count in runs]
    assert_same_rows(
        compute_coverage(
            frame(spark, "start_offset bigint, end_offset bigint", ranges)
        ),
        expected,
    )


def test_consecutive_offsets_are_chunked_from_range_start(spark):
    offsets_df = (
        spark.range(5, 30_010)
        .union(spark.range(10**17, 10**17 + 1))
        .union(spark.range(2))
        .toDF("row_offset")
    )
    expected = [
        (0, 2),
        (10**17, 10**17 + 1),
        *((start, min(start + 3, 30_010)) for start in range(5, 30_010, 3)),
    ]
    assert_same_rows(cut(consecutive_runs(offsets_df), 3), expected)


def test_medians_are_exact(spark, pick, either_size):
    sizes = [1, 2, 3, 4, 6, 501, 800]
    groups = {
        key: [float(pick.randint(0, size)) for _ in range(size)]
        for key, size in enumerate(sizes)
    }
    groups |= {None: [1.0, 1.0, 3.0, 3.0], -1: [2.0] * 400 + [9.0]}
    rows = [
        (key, value, row_id)
        for key, values in groups.items()
        for row_id, value in enumerate(values)
    ]
    expected = [
        (*row, len(groups[row[0]]), statistics.median(groups[row[0]])) for row in rows
    ]
    df = frame(spark, "key int, value double, number int", rows)
    assert_same_rows(with_group_median(df, ["key"], "value", row_id="number"), expected)


@pytest.mark.parametrize("edges_per_batch", ["1", "10000"])
def test_connected_components_handles_long_chains_and_hubs(
    spark, pick, edges_per_batch
):
    nodes = [
        f"{pick.choice('aé\uffee\U0001f48a')}{number}"
        for number in pick.sample(range(10**6), 700)
    ]
    edges = [*pairwise(nodes[:300]), *((nodes[300], node) for node in nodes[300:500])]
    edges += [(pick.choice(nodes[500:]), pick.choice(nodes[500:])) for _ in range(120)]
    expected = [
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        assert_same_rows(
            connected_components(frame(spark, "a string, b string", edges * 2)),
            expected,
        )


def test_one_edit_links_yield_same_components_as_brute_force(spark, pick):
    def is_one_edit_apart(left, right):
        if len(left) == len(right):
            return sum(a != b for a, b in zip(left, right)) == 1
        shorter, longer = sorted((left, right), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    suffixes = {
        "".join(pick.choices("ab\U0001f48aé", k=pick.randint(3, 6))) for _ in range(150)
    }
    texts = [prefix + suffix for suffix in suffixes for prefix in ("", "x" * 60)]
    df = frame(spark, "text string", [(text,) for text in texts])
    tokens = dict(df.select("text", token(F.col("text"))).collect())
    expected = [
        (tokens[left], tokens[right])
        for left, right in combinations(texts, 2)
        if is_one_edit_apart(left, right)
    ]
    assert reference_connected_components(
        collect_sorted(one_edit_links(df))
    ) == reference_connected_components(expected)


@pytest.mark.parametrize("least_shared", [1, 3])
def test_overlapping_sets_match_pairwise_comparison(
    spark, pick, either_size, least_shared
):
    items = defaultdict(set)
    for owner in range(60):
        items[owner] = {
            0,
            *(int(pick.paretovariate(0.7)) for _ in range(pick.choice([0, 2, 5, 40]))),
        }
    members_df = frame(
        spark,
        "owner int, item bigint",
        [(owner, item) for owner in items for item in items[owner]] * 2,
    )
    pairs = [
        (a, b, len(items[a]), len(items[b]), len(items[a] & items[b]))
        for a, b in combinations(items, 2)
    ]
    overlaps_df = overlapping_sets(members_df, least_shared, owners_per_block=7)
    assert_same_rows(overlaps_df, [pair for pair in pairs if pair[-1] >= least_shared])


@pytest.mark.parametrize("hash_of", [name_hash, lambda names: name_hash(names) % 20])
def test_surrogate_keys_are_unique_and_deterministic_despite_hash_collisions(
    spark, hash_of
):
    natural_keys = [(None, "a"), ("a", None), (None, None), ("", "a"), ("a", "")]
    natural_keys += [(str(i), "x") for i in range(15)]

    def assign_surrogate_keys(rows):
        return with_surrogate_key(
            frame(spark, "a string, b string", rows), ["a", "b"], "id", hash_of
        )

    keyed_df, dim_df = assign_surrogate_keys(natural_keys * 3)
    ids = {(row["a"], row["b"]): row["id"] for row in dim_df.collect()}
    assert len(set(ids.values()) - {None}) == len(natural_keys)
    assert_same_rows(keyed_df, [(*key, ids[key]) for key in natural_keys * 3])
    assert_same_rows(assign_surrogate_keys(natural_keys[::-1] * 3)[1], dim_df)


def test_frequent_word_estimates_are_within_error_bound(spark, pick):
    texts = [
        " ".join(str(int(pick.paretovariate(0.4))) for _ in range(40))
        for _ in range(500)
    ] + [None, "", " " * 900]
    counts = Counter(
        word for text in texts if text is not None for word in text.split(" ")
    )
    total = counts.total()
    actual = frequent_words(
        frame(spark, "text string", [(text,) for text in texts]), 0.02, counters=100
    ).collect()

    assert {word for word, count in counts.items() if count >= 0.02 * total} <= {
        row["word"] for row in actual
    }
    for word, estimate, total_words in actual:
        assert total_words == total
        assert 0.01 * total <= estimate <= counts[word] <= estimate + total / 101
