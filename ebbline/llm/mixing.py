"""Mixing sources to target weights by weighted fair queueing, with built-in functions only.

Every source is a queue of its shuffled documents, which starts again, shuffled anew, for each
further epoch. A document's virtual finish time is the size of its queue up to and including it,
divided by the source's target. In order of finish time, every stretch of the mix has the target
proportions to within a document per source. Running sums are taken over sorted ranges, so a source
of any size is spread over all tasks, and the sources themselves are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ebbline.errors import InvalidInputError
from ebbline.llm.texts import word_count
from ebbline.operators.joins import lookup_join
from ebbline.operators.ranking import with_running_sum, with_row_number
from ebbline.session import materialize, spool


@dataclass(frozen=True)
class MixRecipe:
    """What a mix should hold.

    ``weights`` has the columns source and weight. Null is a source like any other; one without a
    positive, finite weight is left out, and repeated rows add up. The sources share ``budget``
    times the size of all documents by weight. No target exceeds ``epochs`` times its source's
    size; the excess is shared among the others.

    The mix ends at the total budget, so the others fill the room of a huge document that finishes
    just too late. With ``stop_at_targets`` that room stays empty instead: no document is taken
    that lies more than half beyond its source's target.
    """

    weights: DataFrame
    budget: float = 1.5
    epochs: int = 2
    seed: int = 0
    stop_at_targets: bool = False

    def __post_init__(self) -> None:
        if self.epochs < 1 or not self.budget >= 0:
            raise InvalidInputError(
                "A mix needs at least one epoch and a budget of 0 or more"
            )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Weights from ``pattern``, over and over, for the sources by code point with null last."""
    ranked = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    place = pmod(col("position") - 1, len(pattern)).cast("int")
    return ranked.select("source", lit(list(pattern))[place].alias("weight"))


def mix(docs: DataFrame, recipe: MixRecipe, size: Column | None = None) -> DataFrame:
    """The documents of the mix in its order, with their columns unchanged; some come repeatedly.

    ``size`` is a document's number of words unless given, for example as a column of token counts.
    The mix is the longest start of the queue that stays within the budget; no text is ever cut,
    however long. Equal finish times go by source, null first and then by code point.
    Documents of size 0 or null, such as null and empty texts, are left out. Repeated rows and rows
    with a null id are documents like any other. An empty table stays empty. Reruns agree.
    """
    items = spool(_prepare_items(docs, size, struct("*")))
    draws = _sample_items(items.drop("row"), _compute_targets(items, recipe), recipe)
    return items.join(draws, "item").orderBy("position").select("row.*")


def mix_report(
    docs: DataFrame, recipe: MixRecipe, size: Column | None = None
) -> DataFrame:
    """What `mix` takes of every row: doc_id, size, source_size, target, taken and positions.

    ``target`` is that of the row's source, ``taken`` counts repeats, and ``positions`` lists the
    row's places in the mix from 0. No text is shuffled for this.
    """
    items = spool(_prepare_items(docs, size, struct("doc_id")))
    targets = _compute_targets(items, recipe)
    places = sort_array(collect_list(col("position") - 1)).alias("positions")
    drawn = (
        _sample_items(items.drop("row"), targets, recipe).groupBy("item").agg(places)
    )
    positions = coalesce("positions", array())
    return lookup_join(items.join(drawn, "item", "left"), targets, ["queue"]).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * F.size(positions)).alias("taken"),
        positions.alias("positions"),
    )


def _source_key() -> Column:
    """The source as a key under which null equals null."""
    return array(col("source").cast("string")).alias("queue")


def _prepare_items(docs: DataFrame, size: Column | None, row: Column) -> DataFrame:
    """``content`` decides the shuffling; ``item`` only tells identical rows apart."""
    size = word_count() if size is None else greatest(size.cast("long"), lit(0))
    return docs.select(
        row.alias("row"),
        _source_key(),
        size.alias("size"),
        xxhash64("doc_id", "text").alias("content"),
        monotonically_increasing_id().alias("item"),
    )


def _compute_targets(items: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Each queue's ``source_size`` and ``target``.

    The size per unit of weight rises until the sources that aren't exhausted use up the budget.
    """
    weight = col("weight").cast("double")
    usable = recipe.weights.filter((weight > 0) & (weight < float("inf")))
    weights = usable.groupBy(_source_key()).agg(F.sum(weight).alias("weight"))
    sizes = items.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = materialize(sizes.join(weights, "queue", "left").fillna({"weight": 0.0}))

    most = recipe.epochs * col("source_size")
    level = 0.0
    while True:
        is_exhausted = most <= level * weight
        total, spent, open_weight = sources.select(
            F.sum("source_size"),
            F.sum(when(is_exhausted, most).otherwise(0)),
            F.sum(when(~is_exhausted, weight)),
        ).first()
        raised = (recipe.budget * total - spent) / open_weight if open_weight else level
        if raised <= level:
            target = least(most.cast("double"), level * weight).alias("target")
            return sources.select("queue", "source_size", target)
        level = raised


def _sample_items(items: DataFrame, targets: DataFrame, recipe: MixRecipe) -> DataFrame:
    """The ``item`` at each ``position`` of the mix, from 1."""
    budget = targets.select(recipe.budget * zeroifnull(F.sum("source_size"))).first()[0]
    wanted = lookup_join(
        items.filter("size > 0"), targets.filter("target > 0"), ["queue"], "inner"
    )
    # An epoch that starts beyond the whole budget cannot be reached.
    last_epoch = least(lit(recipe.epochs), ceil(budget / col("source_size"))).cast(
        "int"
    )
    queued = wanted.withColumn("epoch", explode(sequence(lit(1), last_epoch)))
    queued = queued.withColumn(
        "shuffled", xxhash64("content", "epoch", lit(recipe.seed))
    )
    order = ["epoch", "shuffled", "size", "item"]
    served = with_running_sum(materialize(queued), order, "size", "served", ["queue"])
    if recipe.stop_at_targets:
        served = served.filter(col("served") - col("size") / 2 <= col("target"))

    timed = served.select(
        *order, "queue", (col("served") / col("target")).alias("finish")
    )
    mixed = with_running_sum(
        materialize(timed), ["finish", "queue", *order], "size", "spent"
    )
    return mixed.filter(col("spent") <= budget).select("item", "position")
