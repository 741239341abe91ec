"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, randomly reordered every epoch. A document's virtual finish time is the cumulative
size of its queue, itself included, divided by the source's target. Scheduling documents by finish time keeps every
prefix of the mix close to the target proportions, and the mix ends when the budget is exhausted. See Demers, Keshav and
Shenker, "Analysis and Simulation of a Fair Queueing Algorithm" (1989).

Both running totals are computed over range partitions, so large sources are spread across many tasks and the number of
sources is unbounded. The plan carries no text; ``MixPlan.documents`` joins it back in.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.frames import temp_column_name, stored
from spendloom.operators.joins import JoinSide
from spendloom.operators.split_window import SplitWindow, group_sum, sum_before
from spendloom.workspace import checkpoint, checkpoint_and_measure

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = SplitWindow([], [F.asc_nulls_last("source")]).apply(
            sources, number=sum_before(F.lit(1))
        )
        index = (F.col("number") % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), index)
        ).drop("number")

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``schedule`` has one row per scheduled document copy, with its ``epoch`` and ``mix_position``."""

    docs: DataFrame
    identity: Column
    sized: DataFrame
    schedule: DataFrame

    def shares(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, source size and ``target``, and scheduled size ``taken``."""
        copy_counts = self.schedule.groupBy("row").agg(F.count("*").alias("copies"))
        return self.sized.join(copy_counts, "row", "left").selectExpr(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            "size * zeroifnull(copies) AS taken",
            "source",
            "zeroifnull(copies) AS copies",
        )

    def documents(self) -> DataFrame:
        """Return the input rows in mix order, once per scheduled copy, with ``epoch`` and ``mix_position``."""
        key_col = temp_column_name()
        slot_col = temp_column_name()
        # Join on a string key: struct keys would be implicitly cast, causing a second shuffle of the texts.
        schedule = self.schedule.selectExpr(
            f"string(identity) AS {key_col}", f"(epoch, mix_position) AS {slot_col}"
        )
        distinct_docs = self.docs.withColumn(
            key_col, self.identity.cast("string")
        ).dropDuplicates([key_col])
        mixed_docs = distinct_docs.join(schedule.hint("merge"), key_col)
        mixed_docs = mixed_docs.withColumns(
            {name: F.col(slot_col)[name] for name in ("epoch", "mix_position")}
        )
        return mixed_docs.drop(key_col, slot_col).orderBy("mix_position")


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    size: Column,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> MixPlan:
    """Plan a mix of whole documents totalling at most ``budget_share`` of the total input ``size``.

    The budget is split across sources by weight. Each target is capped at ``max_epochs`` times the source's size, and
    the excess is redistributed by weight. Null is treated as a regular source, and null or negative weights and sizes
    count as 0. Documents of size 0 are never scheduled. Duplicate rows are queued separately, and null ids are allowed.
    The plan depends only on the rows and the seed; ties in finish time are broken by source order. Documents are never
    truncated, so a source can fall short of its target by the size of its next document. Empty input gives an empty
    mix, and other columns are ignored.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share cannot be negative, and max_epochs must be at least 1"
        )
    identity = F.struct(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(source_col, F.lit(0), text_col).alias("content"),
    )
    rows = stored(
        docs.select(
            identity.alias("identity"),
            F.col(source_col).alias("source"),
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    sources, metrics = checkpoint_and_measure(
        rows.groupBy("source").agg(F.sum("size").alias("source_size")),
        total=F.zeroifnull(F.sum("source_size")),
    )
    budget = budget_share * metrics["total"]
    doc_sizes = JoinSide.of(
        _allocate_budget(checkpoint(weight_fn(sources)), budget, max_epochs)
    ).lookup(rows, ["source"])
    return MixPlan(
        docs,
        identity,
        doc_sizes,
        _schedule_within_budget(
            _build_fair_queues(doc_sizes, max_epochs, seed), budget
        ),
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate targets by water-filling: each is ``min(cap, weight * level)``, at the level that uses up the budget.

    Sources reach their caps in order of ``cap / weight``. Assuming that exactly a given prefix of them is capped never
    overestimates the level, and one such assumption is correct, so the level is the maximum over all prefixes.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    totals = SplitWindow([], [cap / weight, "source"]).apply(
        sources.filter(weight > 0),
        capped=sum_before(cap),
        spent=sum_before(weight),
        weights=group_sum(weight),
    )
    level = totals.agg(
        F.max(
            (budget - F.col("capped")) / F.greatest(F.expr("weights - spent"), weight)
        )
    ).first()[0]
    return sources.select(
        "source",
        "source_size",
        F.least(cap.cast("double"), weight * (level or 0.0)).alias("target"),
    )


def _build_fair_queues(doc_sizes: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Return one row per eligible document and epoch, with its virtual ``finish`` time."""
    entries = (
        doc_sizes.filter("size > 0 AND target > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "identity"))
    )
    queued = SplitWindow(["source"], ["epoch", "draw", "identity", "row"]).apply(
        entries, ahead=sum_before(F.col("size"))
    )
    return stored(
        queued.selectExpr(
            "identity",
            "row",
            "source",
            "size",
            "epoch",
            "(ahead + size) / target AS finish",
        )
    )


def _schedule_within_budget(queues: DataFrame, budget: float) -> DataFrame:
    schedule = SplitWindow([], ["finish", "source"]).apply(
        queues, mix_position=sum_before(F.lit(1)), served=sum_before(F.col("size"))
    )
    return schedule.filter(F.col("served") + F.col("size") <= budget).drop("served")
