from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import create_map, lit, xxhash64

from liftwatch.llm.apportionment import sainte_lague
from liftwatch.llm.mixing import mix_documents, plan_mix
from liftwatch.settings import BROADCAST_BYTES, SEGMENT_ROWS
from tests.building import collect_rows
from tests.llm.corpus import create_df

SCHEMA = "doc_id long, source string, text string"
PARTIES_SCHEMA = "election long, seats long, party long, votes long, limit long"


def allocate_seats_sequentially(
    parties: list[tuple[float, int]], seats: int
) -> list[int]:
    seats_won = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            i
            for i, (votes, limit) in enumerate(parties)
            if votes and seats_won[i] < limit
        ]:
            seats_won[
                max(eligible, key=lambda i: parties[i][0] / (2 * seats_won[i] + 1))
            ] += 1
    return seats_won


def test_sainte_lague_matches_sequential_allocation_with_ties_to_earlier_party(
    spark, configure
):
    """Include an election large enough for segmented ranking, and one where a seat cap leaves seats to tiny parties."""
    configure(SEGMENT_ROWS, 100)
    rng = random.Random(1)
    elections = [
        ([(rng.randrange(31), rng.randrange(10)) for _ in range(n % 7)], n % 41)
        for n in range(300)
    ]
    elections += [
        ([(rng.choice([1, 3, 5]), 2) for _ in range(1500)], 900),
        ([(10**9, 1), (2, 9), (1, 9)], 8),
    ]
    rows = [
        (i, seats, j, *party)
        for i, (parties, seats) in enumerate(elections)
        for j, party in enumerate(parties)
    ]
    actual = collect_rows(
        sainte_lague(create_df(spark, PARTIES_SCHEMA, rows)), "election", "party", "won"
    )
    exact = (
        ([(Fraction(votes), limit) for votes, limit in parties], seats)
        for parties, seats in elections
    )
    assert [won for *_, won in actual] == [
        won for election in exact for won in allocate_seats_sequentially(*election)
    ]


def test_sainte_lague_scales_to_a_trillion_seats(spark):
    parties = create_df(
        spark, PARTIES_SCHEMA, [(0, 10**12, 0, 3, 10**12), (0, 10**12, 1, 1, 10**12)]
    )
    assert collect_rows(sainte_lague(parties), "party", "won") == [
        (0, 750 * 10**9),
        (1, 250 * 10**9),
    ]


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    docs = create_df(
        spark, SCHEMA, [(0, "a", "w " * 10), (1, "b", "w " * 420), (2, "c", "w " * 50)]
    )
    assert collect_rows(plan_mix(docs, (3, 1, 2), budget=0.25), "source", "target") == [
        ("a", 10),
        ("b", 60),
        ("c", 50),
    ]


def test_plan_matches_reference_circular_sampling_for_many_sources(spark, configure):
    """The reference apportions and selects blocks in pure Python. Only the seeded hashes come from Spark."""
    configure(BROADCAST_BYTES, -1)
    configure(SEGMENT_ROWS, 40)
    rng = random.Random(3)
    hosts = [f"host{index}" for index in range(150)]
    rows = [
        (n, rng.choice(["big", None, rng.choice(hosts)]), "w " * rng.randrange(12))
        for n in range(600)
    ]
    plan = plan_mix(
        create_df(spark, SCHEMA, rows),
        (3, 1, 2),
        budget=0.7,
        max_passes=2,
        block_words=4,
        shard_docs=9,
    )
    plan = (
        plan.withColumn("first", xxhash64(lit(0), "source", "shard"))
        .orderBy("draw")
        .collect()
    )
    source_names = [*sorted({row.source for row in plan} - {None}), None]
    sources = [[row for row in plan if row.source == name] for name in source_names]

    sizes = [sum(row.size for row in docs) for docs in sources]
    weights = (3, 1, 2) * len(sources)
    targets = [0.0] * len(sources)
    while (remaining := 0.7 * sum(sizes) - sum(targets)) > 1e-9:
        uncapped_weight = sum(
            weight
            for weight, target, size in zip(weights, targets, sizes)
            if target < 2 * size
        )
        targets = [
            min(target + remaining * w / uncapped_weight, 2 * size)
            for w, target, size in zip(weights, targets, sizes)
        ]
    assert [docs[0].target for docs in sources] == pytest.approx(targets)

    parties = [
        (docs[0].target, math.ceil(size / 2)) for docs, size in zip(sources, sizes)
    ]
    expected = Counter()
    for docs, blocks in zip(
        sources, allocate_seats_sequentially(parties, round(0.7 * sum(sizes) / 4))
    ):
        n_shards = math.ceil(len(docs) / 9)
        rings = [
            [row for row in docs if row.draw % n_shards == i for _ in range(row.size)]
            for i in range(n_shards)
        ]
        for ring, quota in zip(
            rings,
            allocate_seats_sequentially(
                [(len(ring), math.ceil(len(ring) / 2)) for ring in rings], blocks
            ),
        ):
            start = 4 * (ring[0].first % math.ceil(len(ring) / 4)) if ring else 0
            expected.update(
                row.doc_id
                for row in (ring * 3)[start : start + min(4 * quota, 2 * len(ring))]
            )
    assert Counter({row.doc_id: row.taken for row in plan}) == expected


def test_each_source_is_within_one_block_of_its_target(spark):
    """In code point order the sources are B, a, é and null, with the weights 3, 1, 2 and 3."""
    rng = random.Random(1)
    sizes = {
        "a": [rng.randrange(200) for _ in range(300)],
        "B": [50, 50],
        "é": [100_000],
        None: [700] * 3,
    }
    rows = [(source, "w " * size) for source in sizes for size in sizes[source]]
    docs = create_df(spark, SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    options = {"budget": 0.5, "max_passes": 2, "block_words": 16, "shard_docs": 40}
    plan = plan_mix(docs, (3, 1, 2), **options).collect()

    remaining = sum(map(sum, sizes.values())) / 2 - 200 - 4200
    for source, target in {
        "B": 200,
        None: 4200,
        "a": remaining / 3,
        "é": remaining * 2 / 3,
    }.items():
        group = [row for row in plan if row.source == source]
        assert {(row.source_size, round(row.target, 6)) for row in group} == {
            (sum(sizes[source]), round(target, 6))
        }
        assert abs(sum(row.taken for row in group) - target) <= 16
    assert all(0 <= row.taken <= 2 * row.size for row in plan)

    shards = {(row.shard, row.shard_blocks) for row in plan if row.source == "a"}
    assert len(shards) == 8
    for shard, blocks in shards:
        group = [row for row in plan if (row.source, row.shard) == ("a", shard)]
        assert sum(row.taken for row in group) == 16 * blocks
        assert sum(row.taken not in (0, row.size) for row in group) <= 2

    baseline = sorted((row.doc_id, row.taken) for row in plan)
    assert (
        collect_rows(
            plan_mix(docs.repartition(3), (3, 1, 2), **options), "doc_id", "taken"
        )
        == baseline
    )
    assert (
        collect_rows(plan_mix(docs, (3, 1, 2), seed=1, **options), "doc_id", "taken")
        != baseline
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (3, "a", "x y"),
        (3, "a", "x y"),
        (None, None, "z"),
        (4, "unweighted", "z"),
    ]
    docs = create_df(spark, SCHEMA, rows).withColumns(
        {name: lit(name) for name in ("draw", "row", "copies", "size")}
    )
    options = {
        "weights": {"a": 1, None: 1},
        "budget": 5,
        "max_passes": 2,
        "block_words": 1,
    }
    expected = [(1, 0, 0), (2, 0, 0), (3, 2, 4), (3, 2, 4), (4, 1, 0), (None, 1, 2)]
    assert (
        collect_rows(plan_mix(docs, **options), "doc_id", "size", "taken") == expected
    )
    mixed = mix_documents(docs, **options)
    assert mixed.dtypes == docs.dtypes
    assert Counter(collect_rows(mixed, "doc_id", "text", "draw")) == {
        (3, "x y", "draw"): 4,
        (None, "z", "draw"): 2,
    }


@pytest.mark.parametrize(
    ("budget", "broadcast_bytes"), [(0.4, BROADCAST_BYTES.default), (1.7, 0)]
)
def test_document_repeat_counts_match_plan(spark, configure, budget, broadcast_bytes):
    configure(BROADCAST_BYTES, broadcast_bytes)
    rng = random.Random(2)
    rows = [
        (n, rng.choice(["a", "a", "b", None]), "w " * rng.choice([0, 1, 2, 8, 300]))
        for n in range(400)
    ]
    docs = create_df(spark, SCHEMA, rows).withColumn(
        "tags", create_map(lit("id"), "doc_id")
    )
    options = {
        "weights": (3, 1, 2),
        "budget": budget,
        "max_passes": 3,
        "block_words": 4,
        "shard_docs": 5,
    }
    plan = collect_rows(
        plan_mix(docs, **options).filter("size > 0"), "doc_id", "size", "taken"
    )
    expected = Counter(
        {(doc_id,): (2 * taken + size) // (2 * size) for doc_id, size, taken in plan}
    )
    assert Counter(collect_rows(mix_documents(docs, **options), "doc_id")) == expected


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_documents(create_df(spark, SCHEMA, []), (1,)).count() == 0
    with pytest.raises(ValueError, match="not negative"):
        plan_mix(create_df(spark, SCHEMA, [(1, "a", "x")]), (-1,))
