"""Format tool-use conversations as canonical JSON using only built-in DataFrame functions.

Calls and results are hash-joined on the call id. Each message's calls are sorted topologically, and their
results follow the message in call order. Arguments are validated against the tool's JSON Schema.
Linking uses only the ids, so message text is shuffled once and result text twice.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.rows import to_aliased_columns, union_by_name
from voltrail.llm.json_schema import parse_schema, find_violations
from voltrail.scaling.joins import Lookup, join_null_safe
from voltrail.sources.scratch import materialize

CALL_TYPE = (
    "struct<id: string, name: string, arguments: string, depends_on: array<string>>"
)
MESSAGE_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls array<{CALL_TYPE}>, tool_call_id string"

_CALL_KEY = ("conv_id", "call_id")
_MESSAGE_KEY = ("conv_id", "turn", "message")
_IS_RESULT = "(role <=> 'tool' OR tool_call_id IS NOT NULL)"

# Kahn's algorithm: each pass emits the calls with no pending dependencies and removes their ids from the remaining
# dependency lists. At worst quadratic in the calls per message. Calls left at the end are blocked by a cycle.
_CALL_DEPENDENCIES = (
    "coalesce(array_intersect(array_compact(call.depends_on), tool_calls.id), array())"
)
_READY_CALLS = "filter(sort.waiting, each -> size(each.needs) = 0)"
_BLOCKED_CALLS = "filter(sort.waiting, each -> size(each.needs) > 0)"
_TOPOLOGICAL_SORT_PASS = f"""transform(array(array_except({_READY_CALLS}.call.id, {_BLOCKED_CALLS}.call.id)), met -> named_struct(
    'done', concat(sort.done, {_READY_CALLS}.call),
    'waiting', transform({_BLOCKED_CALLS}, each -> named_struct('call', each.call, 'needs', array_except(each.needs, met)))
    ))[0]"""
_SORTED_CALLS = f"""aggregate(
    tool_calls,
    named_struct(
        'done', slice(tool_calls, 1, 0),
        'waiting', transform(array_compact(tool_calls), call -> named_struct('call', call, 'needs', {_CALL_DEPENDENCIES}))),
    (sort, pass) -> IF(exists(sort.waiting, each -> size(each.needs) = 0), {_TOPOLOGICAL_SORT_PASS}, sort))"""

# Fields are listed alphabetically to match the key order of variant values.
_CANONICAL_MESSAGE = """to_json(named_struct(
    'content', coalesce(text, ''),
    'role', role,
    'tool_call_id', tool_call_id,
    'tool_calls', transform(IF(size(calls) > 0, calls, NULL), call -> named_struct(
        'arguments', coalesce(try_parse_json(call.arguments), CAST(call.arguments AS variant)),
        'depends_on', IF(size(call.depends_on) > 0, sort_array(array_distinct(call.depends_on)), NULL),
        'id', call.id,
        'name', call.name))))"""


def format_tool_chats(
    messages: DataFrame,
    tools: DataFrame,
    turns_per_part: int = 1_024,
    max_messages: int = 16_384,
) -> DataFrame:
    """Validate conversations and serialize them as canonical JSON.

    Returns `conv_id`, `part`, `shard`, `n_messages`, `n_calls`, `valid`, `problems` and `json`.

    `messages` follows `MESSAGE_SCHEMA`. `tools` has a `name` column and a `parameters` column with a JSON Schema.
    The output JSON is compact, has sorted keys and omits null fields outside call arguments. Each problem has a
    `turn`, a `call_id` and a reason; invalid messages are not dropped. Malformed JSON arguments are kept as strings.

    To bound row size, a conversation is split into one `part` per `turns_per_part` turn numbers, with each result
    in the same part as its call. Parts with more than `max_messages` rows are hash-partitioned into shards.

    Rows are deduplicated, and distinct messages in the same turn are ordered by hash. If calls or results share
    an id, the first is linked and the rest are reported as problems, as is a null `conv_id`, `turn` or `role`.
    Null text is treated as empty. A duplicated tool uses its lexicographically greatest schema. Extra columns
    are ignored, and empty input produces empty output.
    """
    messages = _with_sorted_calls(messages)
    calls = materialize(_explode_calls(messages))
    results = messages.filter(_IS_RESULT).withColumn("call_id", F.col("tool_call_id"))
    links = materialize(_link_calls_to_results(calls, results)).hint("shuffle_hash")
    problems = materialize(
        union_by_name(
            _find_argument_problems(calls, tools), _find_link_problems(calls, links)
        )
    )

    entries = union_by_name(
        _build_entries(messages.filter(f"NOT {_IS_RESULT}"), _position_expr(), "NULL"),
        _build_result_entries(join_null_safe(results, links, _CALL_KEY, "left")),
        problems.selectExpr(
            "conv_id",
            "message",
            f"{_position_expr()} AS place",
            "array(problem) AS problems",
        ),
    )
    return _assemble_conversations(
        entries.withColumn("part", F.expr(f"place.turn div {turns_per_part}")),
        max_messages,
    )


def _with_sorted_calls(messages: DataFrame) -> DataFrame:
    """Add a content hash (`message`) and sorted `calls`. Calls from index `n_sorted` on are blocked by a cycle."""
    content_cols = ("role", "text", "tool_calls", "tool_call_id")
    hash_expr = (
        f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in content_cols)})"
    )
    projected = messages.select("conv_id", "turn", *content_cols)
    with_sort_state = projected.select(
        "*", *to_aliased_columns({"message": hash_expr, "sorted": _SORTED_CALLS})
    )
    call_exprs = {
        "calls": "concat(sorted.done, sorted.waiting.call)",
        "n_sorted": "size(sorted.done)",
        "n_calls": "size(coalesce(array_compact(tool_calls), array()))",
    }
    return with_sort_state.select(
        *_MESSAGE_KEY, "role", "text", "tool_call_id", *to_aliased_columns(call_exprs)
    )


def _explode_calls(messages: DataFrame) -> DataFrame:
    exploded = messages.selectExpr(
        *_MESSAGE_KEY, "n_sorted", "posexplode_outer(calls) AS (n, call)"
    ).filter("n IS NOT NULL")
    exprs = {
        "call_id": "call.id",
        "own_place": _position_expr("n + 1"),
        "is_cyclic": "n >= n_sorted",
    }
    return exploded.select(
        *_MESSAGE_KEY,
        *to_aliased_columns(exprs),
        "call.name",
        "call.arguments",
        "call.depends_on",
    )


def _position_expr(step: str = "0") -> str:
    """Return SQL for a position in a conversation: step 0 for a message, step n for the result of its n-th call."""
    return f"named_struct('turn', turn, 'message', message, 'step', {step})"


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the positions of the first call (`call_place`) and first result (`result_place`) for each call id.

    Both sides are aggregated to one row per join key first, so heavily reused ids cannot cause a join explosion.
    """
    first_calls = (
        calls.filter("call_id IS NOT NULL")
        .groupBy(*_CALL_KEY)
        .agg(F.expr("min(own_place) AS call_place"))
    )
    first_results = results.groupBy(*_CALL_KEY).agg(
        F.expr(f"min({_position_expr()}) AS result_place")
    )
    return join_null_safe(
        first_calls, first_results.hint("shuffle_hash"), _CALL_KEY, "left"
    )


def _problems_expr(call_id_col: str, reasons_expr: str) -> str:
    """Return SQL that builds a problem struct for each non-null element of the array `reasons_expr`."""
    problem_struct = (
        f"named_struct('turn', turn, 'call_id', {call_id_col}, 'problem', reason)"
    )
    return f"transform(array_compact({reasons_expr}), reason -> {problem_struct})"


def _build_entries(
    messages: DataFrame, position_expr: str, reason_expr: str
) -> DataFrame:
    null_checks = ", ".join(
        f"IF({name} IS NULL, 'missing {name}', NULL)"
        for name in ("conv_id", "turn", "role")
    )
    exprs = {
        "place": position_expr,
        "json": _CANONICAL_MESSAGE,
        "problems": _problems_expr(
            "tool_call_id", f"array({null_checks}, {reason_expr})"
        ),
    }
    return messages.select("conv_id", "message", "n_calls", *to_aliased_columns(exprs))


def _build_result_entries(linked_results: DataFrame) -> DataFrame:
    is_first = f"result_place = {_position_expr()}"
    reason_expr = f"CASE WHEN call_place IS NULL THEN 'result without call' WHEN NOT {is_first} THEN 'repeated result' END"
    return _build_entries(
        linked_results, f"IF({is_first}, call_place, {_position_expr()})", reason_expr
    )


def _find_call_problems(
    calls: DataFrame, call_id_col: str, checks: Mapping[str, str], more: str = "array()"
) -> DataFrame:
    """Return a `problem` row for each condition in `checks` that a call meets and each reason in the array `more`."""
    reasons = ", ".join(
        f"IF({condition}, '{reason}', NULL)" for reason, condition in checks.items()
    )
    return calls.selectExpr(
        *_MESSAGE_KEY,
        f"explode({_problems_expr(call_id_col, f'concat(array({reasons}), {more})')}) AS problem",
    )


def _find_argument_problems(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Validate call arguments in the partitions where they are stored, parsing each tool's schema only once."""
    schema_expr = parse_schema("coalesce(parameters, '{}')")
    unique_tools = (
        tools.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(F.max("parameters").alias("parameters"))
    )
    with_schema = Lookup(
        unique_tools.selectExpr("name", f"{schema_expr} AS schema"), ["name"]
    ).join(calls, "left", is_stored=True)
    return _find_call_problems(
        with_schema.withColumn("parsed", F.try_parse_json("arguments")),
        "call_id",
        {"unknown tool": "schema IS NULL", "malformed arguments": "parsed IS NULL"},
        more=f"IF(parsed IS NULL, array(), {find_violations('parsed', 'schema')})",
    )


def _find_link_problems(calls: DataFrame, links: DataFrame) -> DataFrame:
    call_checks = {
        "call without id": "call_id IS NULL",
        "repeated call id": "call_place != own_place",
        "call without result": "result_place IS NULL",
        "cyclic dependency": "is_cyclic",
    }
    dependency_checks = {
        "unknown dependency": "call_place IS NULL",
        "later dependency": "struct(call_place.turn, call_place.message) > struct(turn, message)",
    }
    dependencies = calls.selectExpr(
        *_MESSAGE_KEY, "call_id AS dependent", "explode(depends_on) AS call_id"
    )
    return union_by_name(
        _find_call_problems(
            join_null_safe(calls, links, _CALL_KEY, "left"), "call_id", call_checks
        ),
        _find_call_problems(
            join_null_safe(dependencies, links, _CALL_KEY, "left"),
            "dependent",
            dependency_checks,
        ),
    )


def _assemble_conversations(entries: DataFrame, max_messages: int) -> DataFrame:
    part_key = ["conv_id", "part"]
    shard_counts = entries.groupBy(*part_key).agg(
        F.expr(f"ceil(count(n_calls) / {max_messages}) AS n_shards")
    )
    joined = Lookup(materialize(shard_counts.filter("n_shards > 1")), part_key).join(
        entries, "left", is_stored=True
    )
    aggs = {
        "own": "sort_array(collect_set(IF(json IS NULL, NULL, struct(place, json, n_calls))))",
        "problems": "sort_array(array_distinct(flatten(collect_set(problems))))",
    }
    shards = joined.groupBy(
        *part_key, F.expr("pmod(message, coalesce(n_shards, 1)) AS shard")
    ).agg(*to_aliased_columns(aggs))
    return shards.selectExpr(
        *part_key,
        "shard",
        "size(own) AS n_messages",
        "aggregate(own.n_calls, 0, (n, more) -> n + more) AS n_calls",
        "size(problems) = 0 AS valid",
        "problems",
        """'{"messages":[' || array_join(own.json, ',') || ']}' AS json""",
    )
