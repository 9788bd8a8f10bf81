"""Chat formatting: link tool calls to their results, order and validate them, and serialize to canonical JSON.

Messages have the columns ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``, ``tool`` and
``depends_on``. A ``tool_call`` message has the tool name in ``tool``, JSON arguments in ``text``,
and its prerequisite calls from the same conversation in ``depends_on``. A ``tool_result`` message
references its call by ``call_id``. Only built-in Spark functions are used.

Linking and numbering use only a digest of each text. The texts are shuffled once, when grouped into records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    floor,
    inline,
    isnull,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from liftwatch.llm.call_order import CALL_KEY, INFINITE_DEPTH, compute_call_depths
from liftwatch.llm.json_schema import schema_violations
from liftwatch.llm.strict_json import is_json, parse_canonical_json
from liftwatch.llm.tables import materialize
from liftwatch.operators.joins import join_lookup_table, salted_join
from liftwatch.operators.timeline import Timeline
from liftwatch.sources.storage import releases_work_tables

CALL, RESULT = "tool_call", "tool_result"
# Optional columns: a table of chats without tool calls may omit them.
TOOL_COLUMNS = {"call_id": "string", "tool": "string", "depends_on": "array<string>"}
_SORT_COLUMNS = (
    "slot",
    "is_tool",
    "depth",
    "call_id",
    "is_result",
    "place",
    "role",
    "digest",
)
_RECORD_KEY = ["conversation", "part"]
_MAX_TURN = 2**63 - 1


def link_tool_calls(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    *,
    part_messages: int = 256,
    turn_links: int = 256,
) -> DataFrame:
    """Order each conversation's messages and validate its calls against ``tools``, a JSON Schema per tool name.

    Messages are ordered by turn. Within a turn, non-tool messages come first, followed by calls in
    topological order: by longest dependency chain, then by id. A result directly follows its call, regardless
    of the turn it was logged in. ``turn_links`` only affects performance: see `compute_call_depths`.

    Conversations of any length are numbered in parallel. A new ``part`` starts at the first turn boundary
    after every ``part_messages`` messages. A turn is split only if it exceeds that size itself, and not
    between a call and its results, so a part has fewer than three times that many messages. If a single
    call has more results than that, those that overflow into a later part report ``call_in_earlier_part``.

    Returns ``conv_id``, ``part`` (increasing from 0), ``position`` (from 1), ``turn``, ``role``, ``call_id``,
    ``tool``, ``problems`` and ``json``. The JSON is canonical: keys sorted at every depth, no whitespace, no
    null fields, numbers as plain decimals. Invalid messages are kept, with these codes in ``problems``:

    - ``invalid_json`` and ``number_out_of_range`` (over 38 digits); the text is then kept as ``content``;
    - ``unknown_tool``, and any errors from `schema_violations`;
    - ``no_result``, ``several_results``, ``no_call`` and ``reused_call_id`` (the earliest call is used);
    - ``unknown_dependency``, ``later_dependency`` and ``cyclic_dependency`` (calls in a cycle and their
      dependents sort last in their turn).

    Identical rows are deduplicated. Rows with a null ``conv_id`` form one conversation in which nothing is
    linked, and a null ``call_id`` never matches. Null turns sort last. Ties are broken by role and
    message hash. Empty text becomes empty content, and long text is never truncated. Other columns
    are ignored. Empty input gives empty output.
    """
    return (
        _link_messages(messages, tools, part_messages, turn_links)
        .select("conversation.conv_id", "*")
        .drop("conversation")
    )


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    *,
    part_messages: int = 256,
    turn_links: int = 256,
) -> DataFrame:
    """Write each part that `link_tool_calls` makes as a record ``{"messages":[...]}``.

    Returns ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``n_problems`` and ``json``.
    """
    sorted_json = sort_array(collect_list(struct("position", "json")))["json"]
    by_part = _link_messages(messages, tools, part_messages, turn_links).groupBy(
        *_RECORD_KEY
    )
    records = by_part.agg(
        count("*").alias("n_messages"),
        count_if(col("role") == CALL).alias("n_calls"),
        F.sum(size("problems")).alias("n_problems"),
        concat(lit('{"messages":['), array_join(sorted_json, ","), lit("]}")).alias(
            "json"
        ),
    )
    return records.select("conversation.conv_id", "*").drop("conversation")


@releases_work_tables
def _link_messages(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    part_messages: int,
    turn_links: int,
) -> DataFrame:
    if part_messages < 1:
        raise ValueError("A part needs at least one message")
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in TOOL_COLUMNS.items()
        if name not in messages.columns
    }
    message = struct("turn", "role", "text", *TOOL_COLUMNS).alias("message")
    df = messages.withColumns(missing_cols).select(
        struct("conv_id").alias("conversation"), message
    )
    df = df.select("*", *_message_key(col("message")))
    keys = materialize(
        df.select("conversation.conv_id", "place", "digest", "message.*")
        .drop("turn", "text")
        .distinct()
    )
    numbered = materialize(
        _assign_parts(materialize(_with_call_links(keys, turn_links)), part_messages)
    )

    # A record's messages and their metadata are both sorted by message key, so they can be zipped by position.
    entry = struct(
        "place", "digest", struct("position", "tool", "faults").alias("finding")
    )
    metadata = materialize(
        numbered.groupBy(*_RECORD_KEY).agg(
            sort_array(collect_list(entry)).finding.alias("found")
        )
    )
    part_lookup = materialize(
        numbered.filter("part > 0").select("conversation", "place", "digest", "part")
    )
    with_parts = join_lookup_table(
        df, part_lookup, ["conversation", "place", "digest"]
    ).fillna(0, "part")
    records = (
        with_parts.groupBy(*_RECORD_KEY)
        .agg(collect_set("message").alias("messages"))
        .join(metadata, _RECORD_KEY)
    )
    sorted_messages = sort_array(
        transform("messages", lambda msg: struct(*_message_key(msg), msg.alias("said")))
    ).said
    zipped = records.select(
        *_RECORD_KEY, inline(arrays_zip(sorted_messages.alias("said"), "found"))
    )
    message_cols = (
        f"said.{name}" for name in ("turn", "role", "text", "call_id", "depends_on")
    )
    return _validate_messages(
        zipped.select(*_RECORD_KEY, "found.*", *message_cols), tools
    )


def _message_key(message: Column) -> tuple[Column, Column]:
    turn_key = coalesce(message.turn.cast("long"), lit(_MAX_TURN))
    return turn_key.alias("place"), xxhash64(to_json(message)).alias("digest")


@releases_work_tables
def _with_call_links(keys: DataFrame, turn_links: int) -> DataFrame:
    """Compute each message's ``faults`` and sort keys. A result inherits its call's ``tool`` and turn (as ``slot``)."""
    is_call = col("role").eqNullSafe(CALL)
    is_result = col("role").eqNullSafe(RESULT)
    can_link = (
        (is_call | is_result) & col("conv_id").isNotNull() & col("call_id").isNotNull()
    )
    calls = materialize(_aggregate_calls(keys.filter(can_link)))
    # The build side has one row per join key, so each partition's hash table stays small even if messages are skewed.
    resolved_calls = calls.drop("needs").join(
        _resolve_dependencies(calls, turn_links), CALL_KEY, "left"
    )
    key_counts = calls.withColumn("count", col("n_calls") + col("n_results"))
    linked = salted_join(
        keys.filter(can_link),
        resolved_calls,
        CALL_KEY,
        "left",
        key_counts,
        hint="shuffle_hash",
    )
    call_errors = _true_condition_names(
        no_result=zeroifnull("n_results") == 0,
        several_results=col("n_results") > 1,
        reused_call_id=col("n_calls") > 1,
        unknown_dependency=col("is_unknown"),
        later_dependency=col("is_later"),
        cyclic_dependency=col("depth") == INFINITE_DEPTH,
    )
    return linked.unionByName(keys.filter(~can_link), allowMissingColumns=True).select(
        struct("conv_id").alias("conversation"),
        *("place", "digest", "role", "call_id"),
        coalesce(when(is_result, col("call_place")), "place").alias("slot"),
        coalesce(when(is_result, col("call_tool")), "tool").alias("tool"),
        (is_call | is_result).alias("is_tool"),
        is_result.alias("is_result"),
        col("n_calls").isNotNull().alias("has_call"),
        zeroifnull("depth").alias("depth"),
        when(is_call, call_errors)
        .otherwise(_true_condition_names(no_call=is_result & isnull("n_calls")))
        .alias("faults"),
    )


def _aggregate_calls(tool_messages: DataFrame) -> DataFrame:
    """Return one row per call key that has a call, with the earliest call and the call and result counts."""
    is_call = col("role") == CALL
    aggregated = tool_messages.groupBy(*CALL_KEY).agg(
        F.min(when(is_call, struct("place", "digest", "tool", "depends_on"))).alias(
            "first"
        ),
        count_if(is_call).alias("n_calls"),
        count_if(~is_call).alias("n_results"),
    )
    call_cols = {
        "call_place": "first.place",
        "call_tool": "first.tool",
        "needs": "first.depends_on",
    }
    return (
        aggregated.filter("n_calls > 0")
        .withColumns({name: col(path) for name, path in call_cols.items()})
        .drop("first")
    )


def _resolve_dependencies(calls: DataFrame, turn_links: int) -> DataFrame:
    """For each call with dependencies, flag whether any ``is_unknown`` or ``is_later`` and compute its in-turn ``depth``."""
    dependencies = calls.select(
        *CALL_KEY, "call_place", explode(_distinct_ids("needs")).alias("needed")
    )
    call_lookup = calls.select(
        "conv_id",
        col("call_id").alias("needed"),
        col("call_place").alias("needed_place"),
    )
    edges = materialize(
        salted_join(dependencies, call_lookup, ["conv_id", "needed"], "left")
    )
    error_flags = {
        "is_unknown": col("needed_place").isNull(),
        "is_later": col("needed_place") > col("call_place"),
    }
    depths = compute_call_depths(edges.filter("needed_place = call_place"), turn_links)
    combined = edges.withColumns(error_flags).unionByName(
        depths, allowMissingColumns=True
    )
    return materialize(
        combined.groupBy(*CALL_KEY).agg(
            *(F.max(name).alias(name) for name in (*error_flags, "depth"))
        )
    )


def _assign_parts(linked: DataFrame, part_size: int) -> DataFrame:
    """Assign each message to the part where its turn starts, or else its call, if that start is close enough."""
    position = col("position")
    negated = (-col("position")).alias("negated")
    call_key = (
        "is_tool",
        "depth",
        isnull("call_id"),
        "call_id",
        when(~col("has_call"), position),
    )
    # Keys increase with position, so the running max of these structs is the first message with the current key.
    start_markers = {
        "turn": struct("slot", negated),
        "call": struct("slot", *call_key, negated),
    }
    df = (
        Timeline.of(linked, ["conversation"], _SORT_COLUMNS)
        .numbered("position")
        .running_max(**start_markers)
        .rows
    )

    turn_start = -col("turn.negated")
    call_start = -col("call.negated")
    call_anchor = when(call_start - turn_start < part_size, turn_start).otherwise(
        call_start
    )
    message_anchor = when(position - call_start < part_size, call_anchor).otherwise(
        position
    )
    part, call_part = (
        floor((anchor - 1) / part_size) for anchor in (message_anchor, call_anchor)
    )
    errors = concat(
        "faults",
        _true_condition_names(
            call_in_earlier_part=col("is_result") & (part > call_part)
        ),
    )
    return df.withColumns({"part": part, "faults": errors}).select(
        *_RECORD_KEY, "place", "digest", "position", "tool", "faults"
    )


def _validate_messages(df: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    is_call = col("role").eqNullSafe(CALL)
    text = col("text")
    arguments = col("arguments")
    parsed = df.withColumn("is_json", is_call & is_json(text))
    parsed = parsed.withColumn(
        "arguments", when(col("is_json"), parse_canonical_json(text))
    )
    parse_error = when(col("is_json"), "number_out_of_range").otherwise("invalid_json")
    argument_errors = when(arguments.isNull(), array(parse_error))
    for name, schema in tools.items():
        argument_errors = argument_errors.when(
            col("tool") == name, schema_violations(arguments, schema)
        )
    tool_errors = _true_condition_names(
        unknown_tool=~coalesce(col("tool").isin(*tools), lit(False))
    )
    call_errors = when(
        is_call, concat(tool_errors, "faults", argument_errors.otherwise(array()))
    )
    validated = parsed.withColumn(
        "problems", coalesce(call_errors, "faults")
    ).withColumn("json", _message_to_json())
    return validated.select(
        *_RECORD_KEY, "position", "turn", "role", "call_id", "tool", "problems", "json"
    )


def _message_to_json() -> Column:
    """Serialize a message to JSON. Variants keep their keys sorted, so the arguments are canonical at every depth."""
    dependencies = sort_array(_distinct_ids("depends_on"))
    message = struct(
        "arguments",
        "call_id",
        when(col("arguments").isNull(), col("text")).alias("content"),
        when(size(dependencies) > 0, dependencies).alias("depends_on"),
        nullif("problems", array()).alias("problems"),
        "role",
        "tool",
    )
    return to_json(message, {"ignoreNullFields": "true"})


def _distinct_ids(col_name: str) -> Column:
    return array_distinct(array_compact(col_name))


def _true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
