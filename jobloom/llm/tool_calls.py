"""Format tool-use conversations for training: validate calls, order them by dependency, and follow each with its result.

Implemented entirely with DataFrame expressions. Linking and ordering use narrow key columns, the texts are shuffled
once, and no step collects a whole conversation in one place.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.call_order import order_calls
from jobloom.llm.json_schema import find_violations
from jobloom.operators.ranking import number_rows
from jobloom.sources.scratch import checkpoint

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"

_CALL_KEY = ["chat", "call_id"]
_MAX_TURN = 2**63 - 1


def _explode_events(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per text and per tool call, with a hash of the whole row as ``event``."""
    is_result = F.col("tool_call_id").isNotNull() | F.col("role").eqNullSafe("tool")

    def build_event(*values):
        field_names = ("part", "kind", "call_id", "name", "content", "depends_on")
        return F.struct(
            *(F.lit(value).alias(name) for name, value in zip(field_names, values))
        )

    text_event = build_event(
        0,
        F.when(is_result, "result").otherwise("message"),
        F.col("tool_call_id"),
        None,
        F.col("text"),
        None,
    )
    call_events = F.transform(
        "tool_calls",
        lambda c, i: build_event(
            i + 1, "call", c.id, c["name"], c.arguments, c.depends_on
        ),
    )
    parts = F.when(
        F.coalesce(F.array_size("tool_calls"), F.lit(0)) == 0, F.array(text_event)
    )
    parts = parts.when(
        is_result | F.col("text").isNotNull(),
        F.concat(F.array(text_event), call_events),
    ).otherwise(call_events)
    events = messages.select("conv_id", "turn", "role", F.inline(parts))
    return events.withColumn(
        "event", F.substring(F.unhex(F.sha2(F.to_json(F.struct("*")), 256)), 1, 16)
    )


def _get_earliest_events(event_keys: DataFrame, kind: str) -> DataFrame:
    """Return the earliest call or result per call id. Partial aggregation reduces hot keys before the shuffle."""
    filtered = event_keys.filter((F.col("kind") == kind) & F.col("call_id").isNotNull())
    return filtered.groupBy(_CALL_KEY).agg(
        F.min(F.struct("turn", "part", "event", "name", "depends_on")).alias(kind)
    )


def _match_calls_to_results(event_keys: DataFrame) -> DataFrame:
    """Return the sort key (``place``), ``tool`` and ``link_problems`` for the first call and first result of each id."""
    links = checkpoint(
        _get_earliest_events(event_keys, "call").join(
            _get_earliest_events(event_keys, "result").hint("shuffle_hash"),
            _CALL_KEY,
            "full",
        )
    )
    calls = links.filter("call IS NOT NULL").select(
        *_CALL_KEY, "call.turn", "call.depends_on"
    )
    dependencies = calls.select(
        *_CALL_KEY,
        F.explode(F.array_distinct(F.array_compact("depends_on"))).alias("needs"),
    )
    known_calls = calls.select(
        "chat", F.col("call_id").alias("needs"), F.lit(True).alias("known")
    )
    edges = checkpoint(dependencies.join(known_calls, ["chat", "needs"], "left"))
    dangling = (
        edges.filter("known IS NULL")
        .select(*_CALL_KEY, F.lit(True).alias("dangling"))
        .distinct()
    )
    ordered = links.join(
        order_calls(calls, edges.filter("known")), _CALL_KEY, "left"
    ).join(dangling, _CALL_KEY, "left")

    call = F.col("call")
    result = F.col("result")
    is_acyclic = ~F.col("circular")
    anchor = F.coalesce(call, result)
    sort_prefix = [
        F.when(is_acyclic, F.col("ready")).otherwise(anchor.turn),
        F.when(is_acyclic, F.col("level")).otherwise(0),
    ]

    def annotate_event(event_col: Column, pair_index: int, **checks: Column) -> Column:
        problems = F.array_compact(
            F.array(
                *(
                    F.when(condition, name.replace("_", " "))
                    for name, condition in checks.items()
                )
            )
        )
        sort_key = _place(
            *sort_prefix, anchor.turn, anchor.part, anchor.event, pair_index
        )
        return F.struct(
            event_col.event.alias("event"),
            sort_key,
            call["name"].alias("tool"),
            problems.alias("link_problems"),
        )

    event_pair = F.array(
        annotate_event(
            call,
            0,
            no_result=result.isNull(),
            unknown_dependency=F.col("dangling"),
            circular=F.col("circular"),
        ),
        annotate_event(result, 1, no_call=call.isNull()),
    )
    return ordered.select(F.inline(event_pair)).filter("event IS NOT NULL")


def _place(*values: Column | int) -> Column:
    sort_key_type = "struct<ready: long, level: long, turn: long, part: int, leader: binary, follows: int>"
    return F.struct(*map(F.lit, values)).cast(sort_key_type).alias("place")


def _validate_and_render(
    events: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Validate call arguments and serialize each event as JSON. The variant type keeps keys sorted at every depth."""
    is_call = F.col("kind") == "call"
    arguments = F.col("arguments")
    violations = F.when(~is_call, F.array()).when(
        arguments.isNull(), F.array(F.lit("malformed arguments"))
    )
    for name, schema in tool_schemas.items():
        violations = violations.when(
            F.col("name") == name, find_violations(arguments, schema)
        )
    fields = {
        "arguments": arguments,
        "content": F.when(arguments.isNull(), F.coalesce("content", F.lit(""))),
        "id": F.col("call_id"),
        "name": F.coalesce("name", "tool"),
        "role": F.col("role"),
        "type": F.col("kind"),
    }
    record = F.struct(*(fields[name].alias(name) for name in sorted(fields)))
    return events.withColumn(
        "arguments", F.when(is_call, F.try_parse_json("content"))
    ).select(
        "conv_id",
        (F.col("position") - 1).alias("position"),
        "turn",
        "kind",
        "call_id",
        F.concat(
            "link_problems", violations.otherwise(F.array(F.lit("unknown tool")))
        ).alias("problems"),
        F.to_json(record, {"ignoreNullFields": "true"}).alias("json"),
    )


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Convert messages matching ``MESSAGES_SCHEMA`` into ordered transcripts.

    ``tool_schemas`` maps each tool name to the JSON Schema of its arguments. Messages are ordered by ``turn``. A call
    follows all calls it ``depends_on``, even those logged later, and is immediately followed by the message with the
    matching ``tool_call_id``.

    Returns one row per text, call and result: ``conv_id``, ``position`` (zero-based and contiguous), the original
    ``turn``, ``kind``, ``call_id``, ``problems`` and ``json``. The JSON is canonical: keys sorted at every depth,
    with no extra whitespace, unnecessary escapes or trailing zeros.

    Invalid rows are flagged, never dropped. Possible problems are ``no result``, ``no call``, ``no id``,
    ``repeated id`` (the earliest call and result of an id are linked), ``unknown dependency``, ``circular`` (the call
    stays at its turn), ``unknown tool``, ``malformed arguments`` (kept as ``content``) and any schema violations.

    Rows are deduplicated. Null conversation ids form one conversation, null turns sort last, ties on turn are broken
    by hash, and null text is treated as empty. Texts are never truncated. Other columns are ignored, and empty input
    produces no rows.
    """
    events = _explode_events(messages)
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn")
    key_cols = [
        F.struct("conv_id").alias("chat"),
        turn,
        "part",
        "kind",
        "call_id",
        "name",
        "depends_on",
        "event",
    ]
    event_keys = checkpoint(events.select(key_cols).distinct())

    unlinked_problems = F.when(F.col("kind") == "message", F.array())
    unlinked_problems = unlinked_problems.otherwise(
        F.array(F.when(F.col("call_id").isNull(), "no id").otherwise("repeated id"))
    )
    default_sort_key = _place(
        F.col("turn"), 0, F.col("turn"), F.col("part"), F.col("event"), 0
    )
    with_sort_keys = event_keys.join(
        _match_calls_to_results(event_keys), "event", "left"
    ).select(
        "chat",
        "event",
        "tool",
        F.coalesce("place", default_sort_key).alias("place"),
        F.coalesce("link_problems", unlinked_problems).alias("link_problems"),
    )
    numbered = number_rows(with_sort_keys, ["chat"], ["place"], "position").drop(
        "chat", "place"
    )
    return _validate_and_render(
        events.dropDuplicates(["event"]).join(numbered, "event"), tool_schemas
    )
