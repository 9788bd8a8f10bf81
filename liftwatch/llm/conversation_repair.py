"""Minimum-cost repair of conversation structure, streamed over secondary-sorted turns.

Turns are shuffled once, by conversation, and each conversation is streamed in two passes: backward without
text, then forward with text. The backward pass runs a dynamic programme that carries four costs across
Arrow batches and pushes back pointers onto a stack, two bytes per turn. For very long conversations the stack
spills to the shared folder. The forward pass follows the pointers, so no conversation is held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import attrgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    right,
    row_number,
    rtrim,
    when,
)

from liftwatch.llm import turn_grammar as grammar
from liftwatch.llm.pointer_stack import PointerStack
from liftwatch.llm.turn_grammar import (
    BLANK,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    KEEP,
    TRUNCATED,
)
from liftwatch.sources.storage import resolve_uri, make_folder, get_shared_folder

# Maximum number of turns whose back pointers a task buffers in memory before spilling.
MAX_BUFFERED_TURNS = 1 << 20
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_AUDIT_COLUMNS = ("conv_id", *_COUNT_COLUMNS, "audit", "repaired_sha256")
_AUDITS_PER_BATCH = 4096
_MAX_COUNT = 2**63 - 1


class _Edit(NamedTuple):
    """One edit row. Ids and turn numbers are strings because pandas coerces integers with nulls to lossy floats."""

    conv_id: str | None
    position: int
    edit: str
    role: str | None
    text: str | None
    cost: int
    turn: str | None = None
    given_role: str | None = None
    fault: str | None = None


def repair_conversations(
    messages: DataFrame, *, held_turns: int = MAX_BUFFERED_TURNS
) -> DataFrame:
    """Apply the minimum-cost edits that make each conversation (``conv_id``, ``turn``, ``role``, ``text``) valid.

    A turn's ``fault`` is the first that applies: ``blank`` (only ASCII whitespace), ``duplicate`` (same role
    and text as an earlier turn) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). **K**eep costs 0,
    **R**erole and **I**nsert (an empty turn) cost 2, and **D**elete costs 3. Blank and duplicate turns must
    be deleted, and retaining a truncated turn costs 1 extra. Ties are broken by choosing the
    lexicographically smallest sequence of edit codes.

    Returns one row per edit: ``conv_id``, ``position`` (1-based), ``edit``, the repaired ``role`` (null if
    deleted), ``text`` and ``cost``, plus ``turn``, ``given_role`` and ``fault`` (null for insertions).

    Turns are ordered by turn number (nulls first), then role, then text, so a repeated row is a duplicate.
    Null text is blank, a null role can't be kept, and rows with a null ``conv_id`` form one conversation.
    Texts and conversations may have any length. Other columns are ignored, and empty input gives empty output.
    Conversations longer than ``held_turns`` spill their back pointers, which does not affect the result.
    """
    spill_folder = _create_spill_folder(messages.sparkSession)

    def repair_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pd.DataFrame(edits)
            for edits in _compute_edits(batches, spill_folder, held_turns)
            if edits
        )

    repaired = _build_two_pass_rows(messages).mapInPandas(
        repair_partition, _build_schema(_Edit._fields)
    )
    return repaired.withColumns(_cast_to_input_types(messages, "conv_id", "turn"))


def audit_conversations(
    messages: DataFrame, *, held_turns: int = MAX_BUFFERED_TURNS
) -> DataFrame:
    """Aggregate the streamed edits of `repair_conversations` into one summary row per conversation.

    Returns ``conv_id``, ``gaps`` (skipped turn numbers), a count per fault, ``illegal`` (invalid role
    transitions between adjacent turns), the total ``cost``, the ``audit`` trail of edit codes, and
    ``repaired_sha256``, the digest of the repaired turns as ``role:text`` lines.
    """
    spill_folder = _create_spill_folder(messages.sparkSession)

    def audit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edits = chain.from_iterable(_compute_edits(batches, spill_folder, held_turns))
        audits = (
            (conv_id, *_summarize_edits(group))
            for conv_id, group in groupby(edits, attrgetter("conv_id"))
        )
        return (
            pd.DataFrame(list(batch), columns=_AUDIT_COLUMNS)
            for batch in batched(audits, _AUDITS_PER_BATCH)
        )

    return (
        _build_two_pass_rows(messages)
        .mapInPandas(audit_partition, _build_schema(_AUDIT_COLUMNS))
        .withColumns(_cast_to_input_types(messages, "conv_id"))
    )


def _create_spill_folder(spark: SparkSession) -> str:
    make_folder(spark, folder := f"{get_shared_folder(spark)}/liftwatch")
    return resolve_uri(spark, folder)


def _build_two_pass_rows(messages: DataFrame) -> DataFrame:
    """Flag faults and emit each conversation twice: in reverse without text, then in order with ``is_forward`` set."""
    turns = messages.select(
        "conv_id", col("turn").cast("long"), "role", "text"
    ).repartition("conv_id")
    copy_no = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    last_char = right(rtrim("text", lit(" \t\n\v\f\r")), lit(1))
    fault = (
        when(coalesce(last_char, lit("")) == "", BLANK)
        .when(col("copy_no") > 1, DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
    )
    ordered = turns.withColumn("copy_no", copy_no).sortWithinPartitions(
        "conv_id", "turn", "role", "text", "copy_no"
    )
    numbered = ordered.withColumns(
        {"fault": fault, "place": monotonically_increasing_id() + 1}
    )
    exploded = numbered.withColumn("step", explode(array(-col("place"), "place")))
    is_forward = col("step") > 0
    steps = exploded.select(
        "conv_id",
        "step",
        is_forward.alias("is_forward"),
        *(
            when(is_forward, col(name).cast("string")).alias(name)
            for name in ("turn", "text")
        ),
        col("role").cast("string"),
        "fault",
    )
    sorted_steps = steps.sortWithinPartitions("conv_id", "step").drop("step")
    return sorted_steps.withColumn("conv_id", col("conv_id").cast("string"))


def _compute_edits(
    batches: Iterator[pd.DataFrame], spill_folder: str, held_turns: int
) -> Iterator[list[_Edit]]:
    """Yield the edits for each batch from `_build_two_pass_rows`. A conversation ends when the stack is empty."""
    step_back = lru_cache(4096)(grammar.step_back)
    costs = grammar.TERMINAL_COSTS
    state = grammar.START
    position = 0
    with closing(PointerStack(spill_folder, held_turns)) as stack:
        for batch in batches:
            edits = []
            for conv_id, is_forward, turn, text, given_role, fault in batch.itertuples(
                index=False, name=None
            ):
                role_initial = _role_initial(given_role)
                if not is_forward:
                    costs, pointers = step_back(costs, role_initial, fault)
                    stack.push(pointers)
                    continue
                for edit, expected_role, state in _follow_pointers(
                    stack.pop(), state, role_initial, is_last=not stack
                ):
                    role, position = {KEEP: given_role, DELETE: None}.get(
                        edit, expected_role
                    ), position + 1
                    output_text, *source_fields = (
                        ("",) if edit == INSERT else (text, turn, given_role, fault)
                    )
                    edits.append(
                        _Edit(
                            conv_id,
                            position,
                            edit,
                            role,
                            output_text,
                            grammar.edit_cost(edit, fault),
                            *source_fields,
                        )
                    )
                if not stack:
                    costs, state, position = grammar.TERMINAL_COSTS, grammar.START, 0
            yield edits


def _follow_pointers(
    pointers: int, state: int, role_initial: str, is_last: bool
) -> Iterator[tuple[str, str, int]]:
    """Yield ``(edit, expected role, next state)`` for each edit at a turn."""
    for edit in grammar.decode_edits(pointers, state):
        yield edit, grammar.EXPECTED_ROLE[state], (
            state := grammar.next_state(state, edit, role_initial)
        )
    for edit in grammar.closing_edits(state) if is_last else "":
        yield edit, grammar.EXPECTED_ROLE[state], (
            state := grammar.next_state(state, edit, role_initial)
        )


def _summarize_edits(edits: Iterable[_Edit]) -> tuple:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    audit_trail = bytearray()
    digest = hashlib.sha256()
    previous, separator = None, ""
    for row in edits:
        counts["cost"] += row.cost
        audit_trail += row.edit.encode()
        if row.edit != DELETE:
            digest.update(f"{separator}{row.role}:{row.text}".encode())
            separator = "\n"
        if row.edit == INSERT:
            continue
        if row.fault:
            counts[row.fault] += 1
        if previous:
            counts["illegal"] += (
                _role_initial(previous.given_role) + _role_initial(row.given_role)
                not in grammar.VALID_ROLE_PAIRS
            )
            if previous.turn not in (None, row.turn):
                counts["gaps"] = min(
                    counts["gaps"] + int(row.turn) - int(previous.turn) - 1, _MAX_COUNT
                )
        previous = row
    return *counts.values(), audit_trail.decode(), digest.hexdigest()


def _role_initial(role: str | None) -> str:
    return (role or "")[:1]


def _build_schema(columns: Iterable[str]) -> str:
    return ", ".join(
        f"{name} {'long' if name in ('position', *_COUNT_COLUMNS) else 'string'}"
        for name in columns
    )


def _cast_to_input_types(messages: DataFrame, *columns: str) -> dict[str, Column]:
    return {name: col(name).cast(messages.schema[name].dataType) for name in columns}
