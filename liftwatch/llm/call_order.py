"""Topological ordering of the tool calls within each turn, using built-in Spark functions.

A *link* is a dependency edge: call ``call_id`` in a conversation depends on call ``needed`` in the same turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from liftwatch.llm.tables import materialize
from liftwatch.operators.joins import join_lookup_table, salted_join
from liftwatch.sources.storage import releases_work_tables

CALL_KEY = ["conv_id", "call_id"]
# Sentinel depth for a call that is part of a cycle or depends on one.
INFINITE_DEPTH = 2**62

_TURN_KEY = ["conv_id", "call_place"]


def compute_call_depths(links: DataFrame, max_links_per_row: int) -> DataFrame:
    """Compute each dependent call's ``depth``, the number of links in its longest dependency chain.

    Sorting by depth gives a topological order. Turns with up to ``max_links_per_row`` links are processed
    within a single row, and larger turns are distributed across the cluster.
    """
    large_turns = materialize(
        links.groupBy(*_TURN_KEY).count().filter(col("count") > max_links_per_row)
    )
    if large_turns.isEmpty():
        return _compute_depths_in_row(links)
    small_turn_links, large_turn_links = (
        join_lookup_table(links, large_turns, _TURN_KEY, how)
        for how in ("left_anti", "inner")
    )
    return _compute_depths_in_row(small_turn_links).unionByName(
        _compute_depths_distributed(materialize(large_turn_links))
    )


def _compute_depths_in_row(links: DataFrame) -> DataFrame:
    """Run Kahn's algorithm on arrays. Each step removes the links to resolved calls, unblocking the next level."""

    def resolve_next_level(state: Column, _: Column) -> Column:
        unresolved = F.filter(
            state.waiting,
            lambda link: array_contains(state.waiting.call_id, link.needed),
        )
        levels = array_append(
            state.levels, array_except(state.waiting.call_id, unresolved.call_id)
        )
        made_progress = size(element_at(state.levels, -1)) > 0
        return when(
            made_progress, struct(unresolved.alias("waiting"), levels.alias("levels"))
        ).otherwise(state)

    turns = links.groupBy(*_TURN_KEY).agg(
        collect_list(struct("call_id", "needed")).alias("waiting")
    )
    initial_levels = array(array_except("waiting.needed", "waiting.call_id")).alias(
        "levels"
    )
    ordered = turns.withColumn(
        "end",
        aggregate("waiting", struct("waiting", initial_levels), resolve_next_level),
    )
    levels = ordered.select(
        "*",
        posexplode(array_append("end.levels", array_distinct("end.waiting.call_id"))),
    )
    depth = when(col("pos") < size("end.levels"), col("pos")).otherwise(INFINITE_DEPTH)
    return levels.filter("pos > 0").select(
        "conv_id", explode("col").alias("call_id"), depth.alias("depth")
    )


@releases_work_tables
def _compute_depths_distributed(links: DataFrame) -> DataFrame:
    """Compute depths by policy iteration: each call follows one link, switching to the deepest until convergence."""
    selected_links = links.groupBy(*CALL_KEY, "count").agg(
        F.max("needed").alias("needed")
    )
    while True:
        depths = _compute_chain_lengths(selected_links)
        candidates = salted_join(
            links,
            depths.toDF("conv_id", "needed", "below"),
            ["conv_id", "needed"],
            "left",
        )
        deepest = F.max(struct(zeroifnull("below").alias("below"), "needed")).alias(
            "deepest"
        )
        selected_links = materialize(
            candidates.groupBy(*CALL_KEY, "count")
            .agg(deepest)
            .select(*CALL_KEY, "count", "deepest.*")
        )
        if (
            selected_links.join(depths.filter(col("depth") < INFINITE_DEPTH), CALL_KEY)
            .filter("below >= depth")
            .isEmpty()
        ):
            return depths


@releases_work_tables
def _compute_chain_lengths(followed: DataFrame) -> DataFrame:
    """Compute chain lengths by pointer doubling. A chain longer than its turn's link ``count`` contains a cycle."""
    chains = materialize(
        followed.select(
            *CALL_KEY, "count", "needed", lit(1).cast("long").alias("depth")
        )
    )
    is_finite = col("depth") <= col("count")
    is_active = col("needed").isNotNull() & is_finite
    while not chains.filter(is_active).isEmpty():
        next_hops = chains.drop("count").toDF("conv_id", "needed", "further", "more")
        joined = salted_join(
            chains.filter(is_active), next_hops, ["conv_id", "needed"], "left"
        )
        extended = joined.select(
            *CALL_KEY, "count", "further", col("depth") + zeroifnull("more")
        )
        chains = materialize(chains.filter(~is_active).union(extended))
    return chains.select(
        *CALL_KEY,
        when(is_finite, col("depth")).otherwise(INFINITE_DEPTH).alias("depth"),
    )
