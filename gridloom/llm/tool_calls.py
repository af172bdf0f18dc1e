"""Convert chat logs with tool calls into canonical JSON records.

Logs list calls in the order they were issued and results in the order they arrived. This module joins results to
their calls by id and sorts everything in dependency order: each call follows the calls whose results it references,
and results directly follow the message that requested them.
"""

from collections.abc import Iterator, Mapping
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gridloom.errors import InputError
from gridloom.functions.columns import formulas, named
from gridloom.llm.json_values import (
    Schema,
    to_canonical_json,
    parse_json,
    find_references,
    unknown_keywords,
    iter_schema_violations,
)
from gridloom.llm.texts import sanitize_text
from gridloom.operators.skew import with_running_count, salted_join, get_partition_count
from gridloom.tasks import register_pickle_by_value
from gridloom.workspace import materialize

register_pickle_by_value(__name__)

ROLES = ("system", "user", "assistant", "tool")
MAX_MESSAGES = 20_000

_MESSAGE_BATCH_SIZE = 1000
_HASHED_IDS_PER_TASK = 500_000
_TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"
_OPTIONAL_COLUMN_TYPES = {"tool_calls": _TOOL_CALLS_SCHEMA, "tool_call_id": "string"}
_VALIDATED_MESSAGE_SCHEMA = "json string, calls array<struct<id: string, name: string, uses: array<string>>>, problems array<string>"
_CALL_JOIN_KEYS = ["chat", "call_id"]


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Schema],
    max_messages: int | None = MAX_MESSAGES,
) -> DataFrame:
    """Return one record per conversation, with `conv_id`, `part`, `json`, counts, `problems` and a `valid` flag.

    `messages` requires `conv_id`, `turn`, `role` and `text`. Optional columns are `tool_calls`, an array of `id`,
    `name` and JSON `arguments`, and `tool_call_id` on results; other columns are ignored. `tools` maps tool names to
    the JSON Schema of their arguments. An argument may reference another call's result as `{"$ref": id}`.

    Only exact duplicate messages are dropped. Validation errors are listed in `problems`. Orphan and duplicate
    results keep their original position, and if calls share an id, the first is used. Null text is treated as empty,
    null turns sort last, ties on turn are broken by message hash, and rows with a null `conv_id` form one
    conversation. Empty input returns no rows.

    Each record is a single row, so conversations with more than `max_messages` messages are split into sequentially
    numbered `part`s to avoid oversized rows. Pass None to disable splitting. Calls stay in the same part as their
    results. Parts are not self-contained, so each is flagged as `too_long`.
    """
    if unsupported := set().union(*map(unknown_keywords, tools.values())):
        raise InputError(
            f"the tool schemas use keywords that cannot be enforced: {sorted(unsupported)}"
        )
    validated = materialize(_validate_messages(messages, dict(tools)))
    calls = validated.selectExpr("chat", "place", "posexplode(calls) AS (rank, call)")
    links = materialize(_link_calls_to_results(calls, validated))
    entries = _assign_message_positions(validated, links).unionByName(
        _find_call_problems(calls, links), allowMissingColumns=True
    )
    return (
        _assign_parts(entries, validated, max_messages)
        .groupBy("chat.conv_id", "part")
        .agg(
            *named(
                entries="sort_array(collect_set(struct(place, rank, json, called, problems)))"
            )
        )
        .select("conv_id", "part", *_build_record_columns(tools))
        .withColumn("valid", F.size("problems") == 0)
    )


def _assign_parts(
    entries: DataFrame, validated: DataFrame, max_messages: int | None
) -> DataFrame:
    """Add `part`, numbering the messages of potentially oversized conversations without collecting them in one task."""
    oversized_chats = materialize(
        validated.groupBy("chat")
        .count()
        .where(F.col("count") > max_messages)
        .select("chat")
    )
    if oversized_chats.isEmpty():
        return entries.withColumn("part", F.lit(0).cast("bigint"))
    messages = salted_join(
        entries.where("json IS NOT NULL"),
        oversized_chats,
        ["chat"],
        spread_by=["place"],
        how="left_semi",
    )
    message_counts = materialize(
        messages.groupBy("chat", "place").agg(*named(messages="count(DISTINCT rank)"))
    )
    parts = with_running_count(message_counts, ["chat"], ["place"], "messages").where(
        F.col("count_all") > max_messages
    )
    parts = materialize(
        parts.selectExpr("chat", "place", f"count_before DIV {max_messages} AS part")
    )
    part_columns = formulas(
        part="nvl(part, 0)",
        problems="nvl2(part, array_append(problems, 'too_long'), problems)",
    )
    return salted_join(
        entries, parts, ["chat", "place"], spread_by=["rank"], how="left"
    ).withColumns(part_columns)


def _validate_messages(messages: DataFrame, tools: dict[str, Schema]) -> DataFrame:
    """Process each message independently: validate and sort its calls, then serialize it to JSON."""
    result_type = to_arrow_type(StructType.fromDDL(_VALIDATED_MESSAGE_SCHEMA))

    @F.arrow_udf(_VALIDATED_MESSAGE_SCHEMA)
    def validate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _MESSAGE_BATCH_SIZE):
                chunk = batch.slice(start, _MESSAGE_BATCH_SIZE).to_pylist()
                yield pa.array(
                    [_validate_message(tools, **message) for message in chunk],
                    result_type,
                )

    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _OPTIONAL_COLUMN_TYPES.items()
        if name not in messages.columns
    }
    calls_sql = (
        "transform(tool_calls, call -> struct(call.id, call.name, call.arguments))"
    )
    fields = named(
        role="string(role)",
        text=sanitize_text(F.col("text")),
        calls=f"cast({calls_sql} AS {_TOOL_CALLS_SCHEMA})",
        answers="tool_call_id",
    )
    sort_key_sql = f"coalesce(turn, {2**63 - 1}L)"
    return (
        messages.withColumns(missing_columns)
        .select(
            *named(
                chat="struct(conv_id)",
                turn="bigint(turn)",
                is_result="role <=> 'tool'",
                call_id="string(tool_call_id)",
                checked=validate_batches(F.struct(*fields)),
            )
        )
        .selectExpr(
            "chat",
            f"struct({sort_key_sql} AS order, xxhash64(checked.json) AS digest, turn) AS place",
            "is_result",
            "call_id",
            "checked.json",
            "checked.calls",
            "if(turn IS NULL, array_append(checked.problems, 'missing_turn'), checked.problems) AS problems",
        )
    )


def _link_calls_to_results(calls: DataFrame, validated: DataFrame) -> DataFrame:
    """Return `first_call`, `last_call` and `first_result` (null if there is none) for each call id.

    Both sides are aggregated to one narrow row per id, which avoids skew and join fan-out. The hash tables of a
    shuffle hash join cannot spill, so a sort-merge join is used when there are too many messages per task.
    """
    calls_by_id = (
        calls.where("call.id IS NOT NULL")
        .groupBy("chat", *named(call_id="call.id"))
        .agg(
            *named(
                first_call="min(struct(place, rank))",
                last_call="max(struct(place, rank))",
            )
        )
    )
    results_by_id = (
        validated.where("is_result")
        .groupBy(*_CALL_JOIN_KEYS)
        .agg(F.min("place").alias("first_result"))
    )
    fits_in_memory = validated.count() <= _HASHED_IDS_PER_TASK * get_partition_count(
        validated.sparkSession
    )
    return calls_by_id.join(
        results_by_id.hint("shuffle_hash" if fits_in_memory else "merge"),
        _CALL_JOIN_KEYS,
        "left",
    )


def _assign_message_positions(validated: DataFrame, links: DataFrame) -> DataFrame:
    """Assign sort keys. A linked result inherits its call's `place` and `rank`, so it follows the calling message."""
    results = salted_join(
        validated.where("is_result"),
        links,
        _CALL_JOIN_KEYS,
        spread_by=["place"],
        how="left",
    )
    problem_sql = "CASE WHEN first_call IS NULL THEN 'orphan_result' WHEN place != first_result THEN 'duplicate_result' END"
    return results.selectExpr(
        "chat",
        "if(place = first_result, first_call.place, place) AS place",
        "if(place = first_result, first_call.rank, -1) AS rank",
        "json",
        "calls.name AS called",
        f"array_compact(array_append(problems, {problem_sql})) AS problems",
    ).unionByName(
        validated.where("NOT is_result").selectExpr(
            "chat", "place", "-1 AS rank", "json", "calls.name AS called", "problems"
        )
    )


def _find_call_problems(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Find unresolved references, unanswered calls and duplicate call ids, reported at the calling message's position."""
    references = calls.selectExpr("chat", "place", "explode(call.uses) AS call_id")
    unresolved = salted_join(
        references, links, _CALL_JOIN_KEYS, spread_by=["place"], how="left"
    ).where("first_result IS NULL OR first_call.place >= place")
    unanswered = links.where("first_result IS NULL")
    duplicates = links.where("first_call != last_call")
    return (
        unresolved.selectExpr(
            "chat", "place", "array('unresolved_reference') AS problems"
        )
        .union(
            unanswered.selectExpr(
                "chat", "first_call.place", "array('unanswered_call')"
            )
        )
        .union(
            duplicates.selectExpr(
                "chat", "last_call.place", "array('duplicate_call_id')"
            )
        )
    )


def _build_record_columns(tools: Mapping[str, Schema]) -> list[Column]:
    """Build a record's output columns from its sorted `entries`. The JSON includes definitions of the tools called."""
    called_tools = F.expr("flatten(array_compact(entries.called))")
    definitions = [
        F.when(
            F.array_contains(called_tools, name),
            to_canonical_json({"name": name, "parameters": tools[name]}),
        )
        for name in sorted(tools)
    ]
    messages_json = F.array_join("entries.json", ",")
    return named(
        json=F.format_string(
            '{"messages":[%s],"tools":[%s]}',
            messages_json,
            F.concat_ws(",", *definitions),
        ),
        n_messages="size(array_compact(entries.json))",
        n_calls=F.size(called_tools),
        n_linked_results="size(filter(entries, entry -> entry.rank >= 0))",
        problems="sort_array(array_distinct(flatten(entries.problems)))",
    )


def _validate_message(
    tools: dict,
    role: str | None,
    text: str,
    calls: list[dict] | None,
    answers: str | None,
) -> tuple:
    problems = set() if role in ROLES else {"unknown_role"}
    calls = [_validate_call(call, tools, problems) for call in calls or ()]
    if calls and role != "assistant":
        problems.add("misplaced_call")
    try:
        calls = _sort_calls_topologically(calls)
    except CycleError:
        problems.add("cyclic_calls")

    message = {"role": role, "content": text}
    if calls:
        message["tool_calls"] = calls
    if answers is not None:
        message["tool_call_id"] = answers
    call_ids = {call["id"] for call in calls}
    summaries = [
        (
            call["id"],
            call["name"],
            sorted(find_references(call["arguments"]) - call_ids),
        )
        for call in calls
    ]
    return to_canonical_json(message), summaries, sorted(problems)


def _validate_call(call: dict, tools: dict, problems: set[str]) -> dict:
    """Return the call with parsed arguments, or unchanged if parsing fails. Add validation errors to `problems`."""
    if call["id"] is None:
        problems.add("missing_call_id")
    if call["name"] not in tools:
        problems.add("unknown_tool")
    try:
        arguments = parse_json(call["arguments"] or "{}")
    except ValueError:
        problems.add("malformed_arguments")
        return call
    problems.update(
        f"invalid_arguments:{keyword}"
        for keyword in iter_schema_violations(arguments, tools.get(call["name"], True))
    )
    return {**call, "arguments": arguments}


def _sort_calls_topologically(calls: list[dict]) -> list[dict]:
    """Sort a message's calls topologically, preserving input order within each dependency level."""
    first_index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    sorter = TopologicalSorter()
    for index, call in enumerate(calls):
        sorter.add(
            index,
            *(
                first_index_by_id[ref]
                for ref in find_references(call["arguments"])
                if ref in first_index_by_id
            ),
        )
    sorter.prepare()
    order = []
    while ready := sorted(sorter.get_ready()):
        order += ready
        sorter.done(*ready)
    return [calls[index] for index in order]
