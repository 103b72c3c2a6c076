"""Tool calls of conversations, linked to their results and written as chat messages.

Calls and results meet in a hash join on their identifier. A call that uses the
results of others comes after them; its arguments are checked against the
tool's JSON schema; and the finished exchange is canonical JSON, with sorted
keys and no spaces, so equal exchanges are equal strings.
"""

from __future__ import annotations

import json
import math
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.llm.shared import stored

_TYPES = {
    "object": dict, "array": list, "string": str, "number": (int, float), "integer": int, "boolean": bool,
    "null": type(None),
}


def problem(value: Any, schema: dict[str, Any], path: str = "$") -> str | None:
    """What is wrong with ``value``, or none.

    Knows ``type``, ``enum``, ``properties``, ``required``,
    ``additionalProperties`` (false), ``items``, ``minimum``, ``maximum``,
    ``minLength`` and ``maxLength``.
    """
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(
        isinstance(value, _TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds
    ):
        return f"{path}: not {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{path}.{name}: missing"
        for name, part in sorted(value.items()):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{path}.{name}: unknown"
            if found := problem(part, known.get(name, {}), f"{path}.{name}"):
                return found
    if isinstance(value, list):
        for i, part in enumerate(value):
            if found := problem(part, schema.get("items", {}), f"{path}[{i}]"):
                return found
    size = len(value) if isinstance(value, str) else value if isinstance(value, (int, float)) else None
    low, high = ("minLength", "maxLength") if isinstance(value, str) else ("minimum", "maximum")
    if size is not None and not schema.get(low, size) <= size <= schema.get(high, size):
        return f"{path}: out of range"
    return None


def _number(text: str) -> int | float:
    value = float(text)
    if math.isinf(value):
        raise ValueError(f"{text} is too large")
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def _refuse(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def parsed(text: str) -> Any:
    """The value of JSON text; whole numbers are integers however they are written."""
    return json.loads(text, parse_float=_number, parse_constant=_refuse)


def canonical(value: Any) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def ordered_steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step`` of every call that can be ordered.

    ``calls`` has distinct ``conv_id``, ``call_id``, and ``after``, the calls that
    each waits for. Calls that wait for one other form chains, which shorten by
    half in every round, however long they are. Only calls that wait for several
    are then placed step by step.
    """
    key = ["conv_id", "call_id"]
    needs = F.size("after")
    single = calls.where(needs == 1)
    longest = single.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    chains = stored(single.select(*key, F.col("after")[0].alias("behind"), F.lit(1).cast("long").alias("distance")), "chains")
    for _ in range(longest.bit_length()):
        ahead = chains.select("conv_id", F.col("call_id").alias("behind"), F.col("behind").alias("next"), F.col("distance").alias("more"))
        chains = stored(
            chains.join(ahead, ["conv_id", "behind"], "left").select(
                *key, F.coalesce("next", "behind").alias("behind"),
                (F.col("distance") + F.coalesce("more", F.lit(0))).alias("distance"),
            ),
            "chains",
        )
    # What now leads to a call that waits for none or for several has passed no circle.
    joined = calls.where(needs > 1).select(*key, F.explode("after").alias("needs"))
    through = chains.select("conv_id", F.col("call_id").alias("needs"), "behind", "distance")
    joined = stored(
        joined.join(through, ["conv_id", "needs"], "left").select(
            *key, F.coalesce("behind", "needs").alias("behind"), (F.coalesce("distance", F.lit(0)) + 1).alias("distance")
        ),
        "joined",
    )
    placed = stored(calls.where(needs == 0).select(*key, F.lit(0).cast("long").alias("step")), "steps")
    count, before = (0, -1) if joined.isEmpty() else (placed.count(), -1)
    while count > before:
        known = placed.select("conv_id", F.col("call_id").alias("behind"), "step")
        ready = joined.join(known, ["conv_id", "behind"], "left").groupBy(*key).agg(
            F.max(F.col("step") + F.col("distance")).alias("step"), F.count("step").alias("n"), F.count(F.lit(1)).alias("all")
        )
        fresh = ready.where("n = all").join(placed, key, "left_anti").select(*key, "step")
        placed = stored(placed.unionByName(fresh), "steps")
        count, before = placed.count(), count
    ends = placed.select("conv_id", F.col("call_id").alias("behind"), "step")
    chained = chains.join(ends, ["conv_id", "behind"]).select(*key, (F.col("step") + F.col("distance")).alias("step"))
    return placed.unionByName(chained).withColumn("step", F.col("step").cast("int"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict[str, Any]]) -> DataFrame:
    """One row per call: ``conv_id``, ``call_id``, ``name``, ``step``, ``status``, ``problem``, ``message``.

    ``calls`` has ``conv_id``, ``call_id``, ``name``, ``arguments`` (JSON text)
    and ``after``, the list of calls of the same conversation whose results it
    uses. ``results`` has ``conv_id``, ``call_id`` and ``content``. ``schemas``
    holds the argument schema of every tool.

    ``step`` orders the calls of a conversation: 0 needs no other result, and
    each call stands one step behind the last that it needs. ``status`` is the
    first that applies: ``cyclic`` (waits for itself or for a call that doesn't
    exist; no step), ``conflicting`` (different calls or results have its
    identifier; the smallest are shown), ``unknown_tool``, ``invalid``
    (arguments), ``unanswered`` or ``ok``. Repeated rows count once. Rows without
    an identifier are left out, as nothing can answer them; other columns are
    ignored.
    """
    key = ["conv_id", "call_id"]
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    after = F.array_sort(F.array_distinct(F.filter(F.coalesce("after", F.array().cast("array<string>")), lambda c: c.isNotNull())))
    rest = F.struct("name", "arguments", after.alias("after"))
    unique = calls.where(named).groupBy(*key).agg(F.min(rest).alias("call"), (F.min(rest) != F.max(rest)).alias("differ"))
    unique = stored(unique.select(*key, "call.*", "differ"), "calls")
    answers = results.where(named).groupBy(*key).agg(
        F.min("content").alias("content"), (F.min("content") != F.max("content")).alias("answers_differ")
    )
    placed = ordered_steps(unique)

    def read(name: str | None, arguments: str | None, content: str | None, call_id: str) -> tuple[str, str | None, str]:
        call: dict[str, Any] = {"id": call_id, "name": name}
        found = None
        try:
            call["arguments"] = parsed(arguments or "")
        except (ValueError, RecursionError):
            call["arguments"], found = arguments, "$: not JSON"
        if name in schemas and not found:
            found = problem(call["arguments"], schemas[name])
        status = "unknown_tool" if name not in schemas else "invalid" if found else "unanswered" if content is None else "ok"
        messages = [{"role": "assistant", "tool_calls": [call]}]
        if content is not None:
            messages.append({"role": "tool", "tool_call_id": call_id, "content": content})
        return status, found, canonical(messages)

    @F.pandas_udf("status string, problem string, message string")
    def exchange(name: pd.Series, arguments: pd.Series, content: pd.Series, call_id: pd.Series) -> pd.DataFrame:
        rows = [read(*row) for row in zip(name, arguments, content, call_id)]
        return pd.DataFrame(rows, columns=["status", "problem", "message"], dtype=object)

    linked = unique.join(answers, key, "left").join(placed, key, "left")
    return linked.withColumn("exchange", exchange("name", "arguments", "content", F.col("call_id").cast("string"))).select(
        *key, "name", "step",
        F.when(F.col("step").isNull(), "cyclic")
        .when(F.col("differ") | F.coalesce("answers_differ", F.lit(False)), "conflicting")
        .otherwise(F.col("exchange.status"))
        .alias("status"),
        "exchange.problem", "exchange.message",
    )
