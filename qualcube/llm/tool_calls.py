"""Tool calls of chats, linked with their results and serialised for training.

Calls and results meet by identifier in a hash join. A call may need the results of others; calls are
put in an order in which every call comes after those it needs. Arguments are validated against the
tool's schema, and each linked call becomes one line of canonical JSON.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualcube.llm.tables import written

KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def same_value(a: Any, b: Any) -> bool:
    """Whether two JSON values are equal. Unlike in Python, true isn't 1."""
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(same_value, a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same_value(a[k], b[k]) for k in a)
    return isinstance(a, bool) == isinstance(b, bool) and a == b


def fault(value: Any, schema: dict, at: str = "arguments") -> str | None:
    """What is wrong with ``value`` by a JSON schema of ``type`` (one or a list), ``enum``, ``required``, ``properties``,
    ``additionalProperties`` and ``items``; None if nothing is."""
    kinds = schema.get("type", ())
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, KINDS.get(k, ())) and isinstance(value, bool) == (k == "boolean") for k in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and not any(same_value(value, allowed) for allowed in schema["enum"]):
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        missing = sorted(set(schema.get("required", ())) - set(value))
        if missing:
            return f"{at}.{missing[0]}: missing"
        unknown = sorted(set(value) - set(known)) if schema.get("additionalProperties", True) is False else []
        if unknown:
            return f"{at}.{unknown[0]}: unknown"
        return next((f for name in sorted(known) if name in value and (f := fault(value[name], known[name], f"{at}.{name}"))), None)
    if isinstance(value, list) and "items" in schema:
        return next((f for i, x in enumerate(value) if (f := fault(x, schema["items"], f"{at}[{i}]"))), None)
    return None


def canonical(value: Any) -> str:
    """JSON with sorted keys and no spaces. Values without a JSON form, such as NaN or half a surrogate pair, raise ValueError."""
    line = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    line.encode()
    return line


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step`` for all ``calls`` (``conv_id``, ``call_id``, ``needs``): 0 for those that
    need no other call of the conversation, else one more than the last of those needed. Calls that need
    each other in a circle get no row. Each turn settles one step, however many calls it has."""
    ids = calls.select("conv_id", "call_id").distinct()
    needs = calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct()
    needs = written(needs.join(ids.withColumnRenamed("call_id", "need"), ["conv_id", "need"]), "call_needs")
    waiting = needs.select("conv_id", "call_id").distinct()
    steps = [written(ids.join(waiting, ["conv_id", "call_id"], "left_anti"), "call_steps")]
    while not needs.isEmpty():
        settled = steps[-1].withColumnRenamed("call_id", "need")
        left = written(needs.join(settled, ["conv_id", "need"], "left_anti").select("conv_id", "call_id", "need"), "call_needs")
        free = written(needs.select("conv_id", "call_id").distinct().join(left, ["conv_id", "call_id"], "left_anti"), "call_steps")
        if free.isEmpty():
            break
        steps.append(free)
        needs = left
    found = steps[0].withColumn("step", F.lit(0))
    for k, more in enumerate(steps[1:], 1):
        found = found.unionByName(more.withColumn("step", F.lit(k)))
    return found


def linked_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per identified tool call: ``conv_id``, ``step``, ``turn``, ``call_id``, ``fault`` and ``line``.

    ``messages`` has ``conv_id``, ``turn``, ``call_id``, ``tool``, ``arguments`` (JSON), ``needs`` (identifiers) and ``text``.
    Rows with a ``tool`` are calls; other rows with a ``call_id`` are results. By ``step``, ``turn``, calls are in
    an order that respects what they need. ``line`` is canonical JSON of the call and its result; it is
    null where ``fault`` tells what is wrong: arguments, an unknown tool, no result, or a circle of needs.
    Of calls, or results, that repeat an identifier, the first by turn, then content, counts. Rows without
    ``conv_id`` or ``call_id`` can't be linked and are left out."""
    key = ["conv_id", "call_id"]
    named = messages.where("conv_id is not null and call_id is not null")
    first = lambda rows, *columns: rows.groupBy(*key).agg(F.min(F.struct("turn", *columns)).alias("m"))
    calls = first(named.where("tool is not null"), "tool", "arguments", "needs").select(*key, "m.*")
    results = first(named.where("tool is null"), "text").select(*key, F.col("m.text").alias("result"), F.lit(True).alias("answered"))
    calls = written(calls, "calls")
    linked = calls.join(results, key, "left").join(call_steps(calls), key, "left")

    def serialise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            faults, lines = [], []
            for r in rows.itertuples(index=False):
                line = None
                try:
                    arguments = json.loads(r.arguments or "null")
                    canonical(arguments)
                    wrong = fault(arguments, schemas[r.tool]) if r.tool in schemas else "tool: unknown"
                    wrong = wrong or ("result: missing" if pd.isna(r.answered) else "needs: circular" if pd.isna(r.step) else None)
                    if not wrong:
                        line = canonical({"call": {"arguments": arguments, "id": r.call_id, "name": r.tool}, "result": r.result})
                except (ValueError, RecursionError):
                    wrong = "arguments: not JSON"
                faults.append(wrong)
                lines.append(line)
            yield rows[["conv_id", "step", "turn", "call_id"]].assign(step=rows["step"].astype("Int32"), fault=faults, line=lines)

    columns = linked.select("conv_id", "step", "turn", "call_id", "tool", "arguments", "result", "answered")
    kinds = dict(columns.dtypes)
    return columns.mapInPandas(serialise, f"conv_id {kinds['conv_id']}, step int, turn {kinds['turn']}, call_id string, fault string, line string")
