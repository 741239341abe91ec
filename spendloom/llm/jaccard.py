"""An exact Jaccard similarity self-join on documents' word shingles, using prefix filtering.

When every set is sorted by ascending shingle frequency, two similar sets must share a shingle in their prefixes.
Candidate pairs are generated by joining on prefix shingles only, pruned by the length, positional and suffix filters,
and then verified once each. See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).

Text is split on ASCII whitespace, and only A to Z are lowercased. Each document becomes a set of 64-bit shingle hashes.
A document with fewer words than the shingle width has a single shingle of all its words; null or blank text gives an
empty set. Identical sets are deduplicated before the join. The threshold is inclusive. Only the id and text columns are
read, and empty input gives empty output.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import flat_values
from spendloom.llm.frames import temp_column_name, stored, utf8
from spendloom.llm.shingles import build_ranked_shingle_sets
from spendloom.operators.components import connected_components
from spendloom.operators.groups import with_group_aggregates
from spendloom.operators.joins import lookup
from spendloom.workspace import checkpoint_and_measure

# Approximate targets for a shingle's postings per join bucket, and for the shingles verified per task.
POSTINGS_PER_PART = 1024
SHINGLES_PER_TILE = 2**20


@dataclass(frozen=True)
class JaccardJoin:
    """A self-join that matches documents whose Jaccard similarity is at least ``min_percent`` percent.

    ``members`` has one row per document. ``sets`` has one row per distinct shingle set that could match another.
    """

    members: DataFrame
    sets: DataFrame
    min_percent: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        *,
        width: int = 5,
        min_percent: int = 75,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> Self:
        """Build shingle sets from the full text of each document.

        Ids must be integers. Each row counts as a separate document, even if its id is null or duplicated.
        """
        if width < 1 or not 0 < min_percent <= 100:
            raise ValueError("width must be at least 1, and min_percent from 1 to 100")
        texts = docs.select(
            F.col(id_col).cast("bigint").alias("doc_id"), utf8(text_col).alias("text")
        )
        members = stored(build_ranked_shingle_sets(texts, width, min_percent))
        sets = (
            members.filter(F.size("shared") > 0)
            .drop("doc_id")
            .dropDuplicates(["digest"])
        )
        return cls(
            members.drop("shared"),
            stored(sets.withColumn("id", F.monotonically_increasing_id())),
            min_percent,
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

        ``component_id`` is the minimum id in the document's connected component. A document with an empty set forms
        its own component. A first pass connects most sets in a large cluster (``family``) with a single comparison
        against a leader. The full join then covers only pairs that are not yet connected, so the components are exact
        without an all-pairs comparison within each cluster.
        """
        postings = self._postings()
        leader_pairs = self._verified(self._pairs_with_leaders(postings))
        clusters = _find_components(leader_pairs).toDF("id", "family")
        postings = stored(
            postings.join(clusters, "id", "left").withColumn(
                "family", F.coalesce("family", "id")
            )
        )
        candidates = self._pairs_across_families(postings).join(
            leader_pairs, ["left", "right"], "left_anti"
        )
        roots = _find_components(leader_pairs.union(self._verified(candidates))).toDF(
            "id", "root"
        )

        set_roots = self.sets.join(roots, "id", "left").selectExpr(
            "digest", "nvl(root, id) AS root"
        )
        representatives = stored(self._lowest_ids().join(set_roots, "digest"))
        component_ids = representatives.groupBy("root").agg(
            F.min("first_id").alias("lowest")
        )
        components = lookup(representatives, component_ids, ["root"]).select(
            "digest", "lowest"
        )
        return lookup(self.members, components, ["digest"]).selectExpr(
            "doc_id", "size AS n_shingles", "nvl(lowest, doc_id) AS component_id"
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets as ``left_id``, ``right_id`` and ``jaccard``.

        Each set is identified by its representative id; see ``representatives``.
        """
        verified = self._verified(
            self._pairs_across_families(
                self._postings().withColumn("family", F.col("id"))
            )
        )
        ids = (
            self.sets.select("id", "digest")
            .join(self._lowest_ids(), "digest")
            .drop("digest")
        )
        return (
            verified.dropna(subset="jaccard")
            .join(ids.toDF("left", "one"), "left")
            .join(ids.toDF("right", "other"), "right")
            .selectExpr("sort_array(array(one, other)) AS ids", "jaccard")
            .selectExpr("ids[0] AS left_id", "ids[1] AS right_id", "jaccard")
        )

    def representatives(self) -> DataFrame:
        """Map each ``doc_id`` to the ``representative_id`` used in ``pairs``: the minimum id with an identical set."""
        return lookup(self.members, self._lowest_ids(), ["digest"]).selectExpr(
            "doc_id", "nvl(first_id, doc_id) AS representative_id"
        )

    def _lowest_ids(self) -> DataFrame:
        return (
            self.members.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"))
        )

    def _postings(self) -> DataFrame:
        """Build an inverted index of the shared shingles in each set's prefix.

        ``rest`` is the length of the set's suffix starting at that shingle.
        """
        prefix_expr = f"slice(shared, 1, size(shared) - int(({self.min_percent} * size + 99) DIV 100) + 1)"
        prefixes = self.sets.selectExpr(
            "id", "size", "size(shared) AS rest", f"{prefix_expr} AS prefix"
        )
        prefixes = prefixes.selectExpr(
            "id", "size", "rest", "posexplode(prefix) AS (place, shingle)"
        )
        return prefixes.selectExpr("shingle", "id", "size", "rest - place AS rest")

    def _may_link(self) -> Column:
        """Build the length and positional filters for postings ``one`` and ``other`` of a first common shingle."""
        percent = self.min_percent
        return F.expr(
            f"""
            100 * least(one.size, other.size) >= {percent} * greatest(one.size, other.size)
            AND {100 + percent}L * least(one.rest, other.rest) >= {percent} * (one.size + other.size)"""
        )

    def _pairs_with_leaders(self, postings: DataFrame) -> DataFrame:
        """Pair each set with the most frequent leader among its prefix shingles.

        A shingle's leader is the set in which it has the earliest position.
        """
        posting = F.struct("id", "size", "rest")
        with_leaders = with_group_aggregates(
            postings, ["shingle"], other=F.min_by(posting, F.expr("(size - rest, id)"))
        )
        votes = (
            with_leaders.select(posting.alias("one"), "other")
            .filter(self._may_link() & F.expr("one.id != other.id"))
            .groupBy(F.col("one.id").alias("id"), F.col("other.id").alias("leader"))
            .agg(
                F.count("*").alias("votes"),
                F.max("one.size").alias("size"),
                F.max("other.size").alias("leader_size"),
            )
        )
        top_leaders = votes.groupBy("id", "size").agg(
            F.max(F.struct("votes", "leader", "leader_size")).alias("best")
        )
        # Compare the full sets, because the pair's first common shingle may have a different leader.
        exprs = [
            "(id, size, size AS rest)",
            "(best.leader AS id, best.leader_size AS size, best.leader_size AS rest)",
        ]
        return _distinct_pairs(top_leaders.selectExpr(*exprs).toDF("one", "other"))

    def _pairs_across_families(self, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs from different clusters that share a prefix shingle and pass the filters.

        Each shingle's largest cluster appears on only one side of the join, so it is never joined with itself.
        """
        cluster_sizes = postings.groupBy("shingle", "family").count()
        cross_cluster_shingles = (
            cluster_sizes.groupBy("shingle")
            .agg(
                F.max(F.struct("count", "family")).alias("largest"),
                F.sum("count").alias("total"),
            )
            .filter("total > largest.count")
            .selectExpr(
                "shingle",
                "largest.family AS largest",
                f"int(ceil(total / {POSTINGS_PER_PART})) AS rows",
                f"int(ceil((total - largest.count) / {POSTINGS_PER_PART})) AS columns",
            )
        )
        candidate_postings = stored(
            lookup(postings, cross_cluster_shingles, ["shingle"]).dropna(
                subset="largest"
            )
        )
        all_postings = candidate_postings.selectExpr(
            "shingle",
            "pmod(hash(id), rows) AS row",
            "explode(sequence(0, columns - 1)) AS column",
            "(id, size, rest) AS one",
            "if(family = largest, -1, family) AS turn",
        )
        small_cluster_postings = candidate_postings.filter(
            "family != largest"
        ).selectExpr(
            "shingle",
            "explode(sequence(0, rows - 1)) AS row",
            "pmod(hash(id), columns) AS column",
            "(id, size, rest) AS other",
            "family",
        )
        candidates = all_postings.join(
            small_cluster_postings.hint("merge"), ["shingle", "row", "column"]
        )
        return _distinct_pairs(
            candidates.filter(F.expr("turn < family") & self._may_link())
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Compute ``jaccard`` for each candidate pair, or null if it is below the threshold.

        Each set is shuffled once to every tile that needs it.
        """
        pairs, metrics = checkpoint_and_measure(pairs, shingles=F.sum("sizes"))
        n_tiles = math.ceil((metrics["shingles"] or 1) / SHINGLES_PER_TILE)
        min_percent = self.min_percent
        pairs = pairs.withColumn(
            "tile", F.pmod(F.xxhash64("left", "right"), F.lit(n_tiles))
        )
        tile_set_ids = pairs.selectExpr(
            "tile AS needed_in", "explode(array(left, right)) AS id"
        ).distinct()
        sets = self.sets.select("id", "shared").hint("merge").join(tile_set_ids, "id")
        cogrouped = pairs.groupBy("tile").cogroup(sets.groupBy("needed_in"))
        schema = "left bigint, right bigint, jaccard double"
        return stored(
            cogrouped.applyInArrow(
                lambda pairs, sets: _verify_tile(pairs, sets, min_percent), schema
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    min_percent: int = 75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum id (nulls last) in each ``JaccardJoin`` component.

    Rows whose text contains no words are always kept.
    """
    key_col = temp_column_name()
    keep_col = temp_column_name()
    keyed = docs.withColumn(key_col, F.xxhash64(id_col, text_col))
    components = JaccardJoin.of(
        keyed, width=width, min_percent=min_percent, id_col=key_col, text_col=text_col
    ).classes()
    members = (
        components.filter("n_shingles > 0")
        .groupBy(F.col("doc_id").alias("key"), "component_id")
        .count()
    )
    members = stored(
        members.join(keyed.select(key_col, id_col).toDF("key", "id").distinct(), "key")
    )
    canonical_keys = members.groupBy("component_id").agg(
        F.expr("min_by(key, (id IS NULL, id, key)) AS keeper")
    )
    members = lookup(members, canonical_keys, ["component_id"])
    flags = (
        members.filter("key != keeper OR count > 1")
        .selectExpr("key", "id", "key = keeper")
        .toDF(key_col, id_col, keep_col)
    )
    flagged = lookup(keyed, flags, [key_col, id_col])
    return (
        flagged.filter(F.col(keep_col).isNull())
        .union(flagged.filter(F.col(keep_col)).dropDuplicates([key_col]))
        .drop(key_col, keep_col)
    )


def _find_components(verified: DataFrame) -> DataFrame:
    return connected_components(
        verified.dropna(subset="jaccard").select("left", "right")
    )


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    """Deduplicate candidate pairs, keeping each set's suffix length from the pair's first matching shingle."""
    ordered = candidates.selectExpr(
        "least(one, other) AS low", "greatest(one, other) AS high"
    )
    return ordered.groupBy(
        F.col("low.id").alias("left"), F.col("high.id").alias("right")
    ).agg(
        F.max(F.expr("low.size + high.size")).alias("sizes"),
        F.max("low.rest").alias("left_rest"),
        F.max("high.rest").alias("right_rest"),
    )


def _verify_tile(pairs: pa.Table, sets: pa.Table, min_percent: int) -> pa.Table:
    shingles, offsets = flat_values(sets["shared"])

    def get_suffixes(side: str) -> list[np.ndarray]:
        rows = pc.index_in(pairs[side], sets["id"].combine_chunks()).to_numpy()
        starts = np.maximum(
            offsets[rows], offsets[rows + 1] - pairs[f"{side}_rest"].to_numpy()
        )
        return [shingles[start:end] for start, end in zip(starts, offsets[rows + 1])]

    def compute_jaccard(
        left: np.ndarray, right: np.ndarray, total_size: int
    ) -> float | None:
        min_overlap = -(-min_percent * total_size // (100 + min_percent))
        if _suffix_overlap_bound(left, right) < min_overlap:
            return None
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap / (total_size - overlap) if overlap >= min_overlap else None

    scores = map(
        compute_jaccard,
        get_suffixes("left"),
        get_suffixes("right"),
        pairs["sizes"].to_pylist(),
    )
    return pairs.select(["left", "right"]).append_column(
        "jaccard", pa.array(scores, pa.float64())
    )


def _suffix_overlap_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the overlap of two suffixes, for the suffix filter.

    Both suffixes are bucketed the same way, so the overlap in each bucket is at most the smaller of its two counts.
    """
    n_buckets = 1 << len(left).bit_length()
    return np.minimum(
        *(
            np.bincount(suffix & (n_buckets - 1), minlength=n_buckets)
            for suffix in (left, right)
        )
    ).sum()
