"""Tests for conversation repair. All chat turns, including the malformed ones, are synthetic."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, expr, lit, when

from liftwatch.llm import queries
from liftwatch.llm.conversation_repair import (
    MAX_BUFFERED_TURNS,
    audit_conversations,
    repair_conversations,
)
from liftwatch.llm.pointer_stack import PointerStack
from liftwatch.llm.tables import read_corpus_table
from tests.building import collect_rows
from tests.llm.corpus import create_df

SCHEMA = "conv_id long, turn long, role string, text string"


def find_turn_faults(turns: list[tuple]) -> list[str | None]:
    def classify_fault(index: int, text: str | None) -> str | None:
        if not (stripped := (text or "").encode().strip()):
            return "blank"
        return (
            "duplicate"
            if turns[index] in turns[:index]
            else None if stripped[-1] in b".!?" else "truncated"
        )

    return [classify_fault(index, text) for index, (_, text) in enumerate(turns)]


def find_min_cost_edit_script(
    turns: list[tuple], faults: list[str | None]
) -> tuple[int, str, tuple]:
    """Search edit scripts by cost, then lexicographically, and return the first that yields a valid conversation."""
    heap = [(0, "", 0, ())]
    while True:
        cost, script, index, repaired = heapq.heappop(heap)
        initials = "".join(role[0] for role, _ in repaired)
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, script, repaired
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        candidates = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            (original_role, text), penalty = turns[index], faults[index] == "truncated"
            candidates.append((3, "D", 1, []))
            if faults[index] in (None, "truncated"):
                candidates += (
                    [(penalty, "K", 1, [(original_role, text)])]
                    if original_role
                    else []
                )
                candidates += [
                    (2 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, n_consumed, added in candidates:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    script + edit,
                    index + n_consumed,
                    (*repaired, *added),
                ),
            )


def brute_force_audit(rows: list[tuple]) -> tuple:
    """Compute the expected audit for one conversation from its (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    faults = find_turn_faults(turns)
    cost, script, repaired = find_min_cost_edit_script(turns, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a + b not in ("su", "ua", "au")
            for a, b in pairwise((role or "?")[0] for role, _ in turns)
        ),
        cost,
        script,
        sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )


def small_batch_session(spark, batch_size: int):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
    return session


@pytest.mark.parametrize("held_turns", [MAX_BUFFERED_TURNS, 2])
def test_audits_match_brute_force(spark, held_turns):
    rng = random.Random(1)
    roles = [*["user", "assistant"] * 4, "system", "system", "tool", "", None]
    texts = [
        *(f"Text {n}." for n in range(12)),
        "Why?\n",
        "井!\v ",
        "cut sho",
        "Stop. ",
        " \t\f",
        "",
        None,
    ]
    conversations = {
        conv_id: [
            tuple(map(rng.choice, ([*range(9), None], roles, texts)))
            for _ in range(rng.randint(1, 7))
        ]
        for conv_id in [*range(400), 2**62 + 1, None]
    }
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    rng.shuffle(rows)
    extra_cols = {
        name: lit(7)
        for name in ("fault", "copy_no", "pointers", "cost", "place", "step")
    }
    messages = create_df(small_batch_session(spark, 5), SCHEMA, rows).withColumns(
        extra_cols
    )
    audits = audit_conversations(messages, held_turns=held_turns)
    assert collect_rows(audits) == [
        (conv_id, *brute_force_audit(turns)) for conv_id, turns in conversations.items()
    ]


def test_repair_matches_hand_computed_result(spark):
    """The edit script KKDRDKI also costs 11, but loses the lexicographic tie-break."""
    long_text = "word " * 500_000 + "."
    last_turn = 2**60 + 1
    turns = [
        (None, "system", "Be bri"),
        *[(1, "user", "Hi!")] * 2,
        (2, "user", "Well?"),
        (3, None, None),
    ]
    repaired = repair_conversations(
        create_df(
            spark,
            SCHEMA,
            [(1, *turn) for turn in [*turns, (last_turn, "user", long_text)]],
        )
    )
    assert collect_rows(repaired) == [
        (1, 1, "K", "system", "Be bri", 1, None, "system", "truncated"),
        (1, 2, "K", "user", "Hi!", 0, 1, "user", None),
        (1, 3, "D", None, "Hi!", 3, 1, "user", "duplicate"),
        (1, 4, "I", "assistant", "", 2, None, None, None),
        (1, 5, "K", "user", "Well?", 0, 2, "user", None),
        (1, 6, "D", None, None, 3, 3, None, "blank"),
        (1, 7, "R", "assistant", long_text, 2, last_turn, "user", None),
    ]


@pytest.mark.parametrize("held_turns", [MAX_BUFFERED_TURNS, 7000])
def test_last_turn_of_long_conversation_determines_first_edit(spark, held_turns):
    """A system turn is kept only if a non-blank turn follows, here after about 60,000 blank turns or not at all."""
    turns = (
        small_batch_session(spark, 1000)
        .range(120_000)
        .selectExpr("id % 2 AS conv_id", "id div 2 AS turn")
    )
    text = when(col("turn") == 0, "Be brief.").when(
        expr("turn = 59999 AND conv_id = 1"), "Hi!"
    )
    messages = turns.withColumns(
        {"role": when(col("turn") == 0, "system").otherwise("user"), "text": text}
    )
    assert collect_rows(
        audit_conversations(messages, held_turns=held_turns),
        "conv_id",
        "audit",
        "repaired_sha256",
    ) == [
        (0, "D" * 60_000, sha256().hexdigest()),
        (
            1,
            f"K{'D' * 59_998}KI",
            sha256(b"system:Be brief.\nuser:Hi!\nassistant:").hexdigest(),
        ),
    ]


def test_pointer_stack_spills_compactly_and_cleans_up_files(tmp_path):
    pushed = random.Random(1).choices(range(1 << 12), k=10_001)
    drained_stack, aborted_stack = (
        PointerStack(f"file:{tmp_path}", 1000) for _ in range(2)
    )
    for pointers in pushed:
        drained_stack.push(pointers)
        aborted_stack.push(pointers ^ 1)
    sizes = [file.stat().st_size for file in tmp_path.iterdir()]
    assert len(sizes) == 20 and max(sizes) < 2000
    aborted_stack.close()
    assert [drained_stack.pop() for _ in pushed] == pushed[::-1]
    assert not drained_stack and not list(tmp_path.iterdir())


def test_repair_shuffles_once_and_preserves_valid_conversations(spark, sample_corpus):
    repaired = queries.repaired_conversations(spark, sample_corpus)
    assert (
        repaired._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    )
    valid_ids = (
        queries.conversation_audits(spark, sample_corpus)
        .filter(col("audit").rlike("^K+$"))
        .select("conv_id")
    )
    original = collect_rows(
        read_corpus_table(spark, sample_corpus, "conversations").join(
            valid_ids, "conv_id"
        )
    )
    assert (
        [row[2:] for row in collect_rows(repaired.join(valid_ids, "conv_id"))]
        == [row[2:] for row in original]
        != []
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, SCHEMA, [])
    assert (
        repair_conversations(empty_df).count(),
        audit_conversations(empty_df).count(),
    ) == (0, 0)
