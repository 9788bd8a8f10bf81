"""Distributed Sainte-Laguë apportionment for any number of elections, parties and seats."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from liftwatch.llm.tables import materialize
from liftwatch.operators.timeline import Timeline
from liftwatch.sources.storage import releases_work_tables

# Multiples of the rounding slack to try for the upper bound. The first is enough unless parties hit their limits.
_DISTANCE_THRESHOLDS = {f"n_within_{power}": 16.0**power for power in range(12)}
_SEATS_PER_CHUNK = 65_536


@releases_work_tables
def sainte_lague(parties: DataFrame) -> DataFrame:
    """Add a ``won`` column with the number of seats allocated to each party.

    ``parties`` must be materialized, with ``election``, its total ``seats``, ``party``, ``votes`` and ``limit``.

    Each seat goes in turn to the party with the highest ``votes / (2 * seats so far + 1)`` that is below
    its limit, with ties going to the smallest ``party`` key. Rounding a party's share is off by at most half
    a seat, so rounding its share of a slightly smaller total gives a lower bound, and of a slightly larger total
    an upper bound. Only the quotients between the bounds are ranked: a few per party, regardless of the seat count.
    """
    votes = col("votes")
    seats = col("seats")
    key_cols = ["election", "party"]

    def round_share(slack_factor: Column | float) -> Column:
        share = (
            votes
            / col("all_votes")
            * (seats + slack_factor * (col("n_parties") / 2 + 1))
        )
        return floor(greatest(least(share + 0.5, "limit"), lit(0)))

    eligible = parties.filter(votes > 0).select(*key_cols, seats, votes, "limit")
    with_totals = Timeline.of(eligible, ["election"], ["party"]).total(
        all_votes=votes, n_parties=lit(1)
    )
    trial_totals = with_totals.total(
        n_sure=round_share(-1),
        **{name: round_share(factor) for name, factor in _DISTANCE_THRESHOLDS.items()},
    ).rows
    upper_factor = coalesce(
        *(
            when(col(name) >= seats, factor)
            for name, factor in _DISTANCE_THRESHOLDS.items()
        ),
        lit(math.inf),
    )
    bound_cols = {
        "sure": round_share(-1),
        "most": round_share(upper_factor),
        "n_open": seats - col("n_sure"),
    }
    bounds = materialize(
        trial_totals.withColumns(bound_cols).select(*key_cols, votes, *bound_cols)
    )

    chunk_starts = explode(sequence(col("sure") + 1, "most", lit(_SEATS_PER_CHUNK)))
    chunks = bounds.filter("sure < most").withColumn("start", chunk_starts)
    candidate_seats = chunks.withColumn(
        "seat",
        explode(sequence("start", least(col("start") + _SEATS_PER_CHUNK - 1, "most"))),
    )
    quotients = candidate_seats.select(
        *key_cols, "n_open", "seat", (votes / (1 - 2 * col("seat"))).alias("negated")
    )
    ranked = (
        Timeline.of(quotients, ["election"], ["negated", "party", "seat"])
        .numbered("rank")
        .rows
    )
    allocations = bounds.select(*key_cols, "sure").union(
        ranked.filter("rank <= n_open").select(*key_cols, lit(1))
    )
    return materialize(
        parties.join(
            allocations.groupBy(*key_cols).agg(F.sum("sure").alias("won")),
            key_cols,
            "left",
        ).fillna(0, "won")
    )
