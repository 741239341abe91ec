"""Exact similarity joins that avoid all-pairs comparison."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.operators.groups import with_group_aggregates
from spendloom.operators.joins import JoinSide, lookup
from spendloom.workspace import checkpoint

_MAX_UNHASHED_TOKEN_LENGTH = 64
# Approximate block size for the self-join of an item's owners. Each pair of blocks gets its own join key.
OWNERS_PER_BLOCK = 256


def token(text: Column) -> Column:
    """Return a bounded-length key: short text as is, otherwise its SHA-256, prefixed so the two cannot collide."""
    return F.when(F.length(text) <= _MAX_UNHASHED_TOKEN_LENGTH, text).otherwise(
        F.concat(F.lit("#"), F.sha2(text, 256))
    )


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges between ``token`` values that connect distinct texts exactly when a chain of single edits does.

    Each text is keyed by its deletion variants, formed by removing one code point at a time. Texts with the same
    variant at the same position differ by one substitution, and are linked to their minimum token instead of
    pairwise. A variant that matches another input text indicates a deletion.
    """
    texts = texts.toDF("text").withColumn("node", token(F.col("text")))
    positions = texts.filter("text != ''").selectExpr(
        "*", "explode(sequence(1, length(text))) AS position"
    )
    variant = token(F.expr("overlay(text, '', position, 1)"))
    variants = checkpoint(positions.select("node", "position", variant.alias("rest")))
    substitutions = with_group_aggregates(
        variants, ["rest", "position"], lowest=F.min("node")
    ).filter("node > lowest")
    deletions = variants.join(
        texts.select(F.col("node").alias("rest")), "rest", "left_semi"
    )
    return substitutions.select("node", "lowest").union(
        deletions.select("node", "rest")
    )


def overlapping_sets(
    members: DataFrame, min_overlap: int, owners_per_block: int = OWNERS_PER_BLOCK
) -> DataFrame:
    """Find all owner pairs that share at least ``min_overlap`` items, given non-null (owner, item) rows.

    Returns ``owner_a`` < ``owner_b``, their set sizes ``size_a`` and ``size_b``, and the overlap count ``shared``.

    Uses prefix filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006). Each owner's
    ``min_overlap - 1`` most frequent items form its suffix and are excluded from candidate generation. A qualifying
    pair must still share a prefix item, so a near-universal item generates no candidates by itself. Suffix items
    are looked up only for candidate pairs.
    """
    members = checkpoint(members.toDF("owner", "item").distinct())
    members = JoinSide.of(with_group_aggregates(members, ["item"], owners=F.count("*")))
    owners = JoinSide.of(_owner_summaries(members.rows, min_overlap))

    prefixes = lookup(
        members.rows.filter("owners > 1"),
        owners.rows.select("owner", "prefix_end"),
        ["owner"],
    )
    prefixes = prefixes.filter(F.struct("owners", "item") <= F.col("prefix_end")).drop(
        "prefix_end"
    )
    candidates = _count_prefix_overlaps(checkpoint(prefixes), owners_per_block)
    for side in "ab":
        renamed = owners.rows.toDF(*(f"{name}_{side}" for name in owners.rows.columns))
        candidates = _join_to_pairs(
            candidates, replace(owners, rows=renamed), [f"owner_{side}"]
        )

    # The prefix overlap counts all shared items up to the smaller prefix_end. Any others are in that owner's suffix.
    pair_columns = ["owner_a", "owner_b", "size_a", "size_b"]
    probes = candidates.selectExpr(
        *pair_columns,
        "meetings",
        "if(prefix_end_a <= prefix_end_b, owner_b, owner_a) AS owner",
        "posexplode_outer(if(prefix_end_a <= prefix_end_b, held_back_a, held_back_b)) AS (probe, item)",
    )
    # An unmatched probe is only needed to retain a pair that qualifies on its prefix overlap alone.
    probed = _join_to_pairs(probes, members, ["owner", "item"])
    relevant = probed.filter(
        f"owners IS NOT NULL OR (zeroifnull(probe) = 0 AND meetings >= {min_overlap})"
    )
    overlaps = relevant.groupBy(*pair_columns).agg(
        (F.max("meetings") + F.count("owners")).alias("shared")
    )
    return overlaps.filter(F.col("shared") >= min_overlap)


def _join_to_pairs(pairs: DataFrame, side: JoinSide, keys: Sequence[str]) -> DataFrame:
    """Join ``side`` to ``pairs``. Large owners create hot keys that take extra passes to find, hence the checkpoint."""
    return side.lookup(pairs if side.is_small else checkpoint(pairs), keys)


def _owner_summaries(members: DataFrame, min_overlap: int) -> DataFrame:
    """Return ``size``, suffix items (``held_back``) and ``prefix_end`` for each owner with enough items."""
    # Spark applies the rank limit within each task before the shuffle, so a very large owner does not cause skew.
    frequency_window = Window.partitionBy("owner").orderBy(
        F.desc("owners"), F.desc("item")
    )
    rank = F.col("rank")
    top_items = members.withColumn(
        "rank", F.row_number().over(frequency_window)
    ).filter(rank <= min_overlap)
    prefix_bounds = top_items.groupBy("owner").agg(
        F.collect_list(F.when(rank < min_overlap, F.col("item"))).alias("held_back"),
        F.max(F.when(rank == min_overlap, F.struct("owners", "item"))).alias(
            "prefix_end"
        ),
    )
    sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    return sizes.filter(F.col("size") >= min_overlap).join(prefix_bounds, "owner")


def _count_prefix_overlaps(prefixes: DataFrame, owners_per_block: int) -> DataFrame:
    """Count shared prefix items for each pair of owners that has at least one."""
    num_blocks = F.ceil(F.col("owners") / owners_per_block)
    blocked = prefixes.withColumns(
        {"blocks": num_blocks, "block": F.pmod(F.xxhash64("owner"), num_blocks)}
    )
    left = blocked.selectExpr(
        "owner AS one",
        "item",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
    )
    right = blocked.selectExpr(
        "owner AS other", "item", "explode(sequence(0, block)) AS low", "block AS high"
    )
    pairs = left.join(right.hint("merge"), ["item", "low", "high"]).filter(
        "low < high OR one < other"
    )
    grouped = pairs.groupBy(
        F.least("one", "other").alias("owner_a"),
        F.greatest("one", "other").alias("owner_b"),
    )
    return grouped.agg(F.count("*").alias("meetings"))
