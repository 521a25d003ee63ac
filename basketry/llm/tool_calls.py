"""Tool calls of conversations: linked to their results, put in order, validated and written as JSON.

Messages are rows of (conv_id, turn, role, text).  A ``tool_call`` message holds
``{"id", "name", "arguments", "after"}``, where ``after`` may name a call whose result it needs; a
``tool_result`` message holds ``{"id", "content"}``.  Everything is done by DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import checkpoint

#: For each tool its parameters, with their JSON type and whether they must be there.
Schemas = dict[str, dict[str, tuple[str, bool]]]
#: What Spark calls the JSON types.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY<.*", "object": "OBJECT<.*"}


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def argument_errors(schemas: Schemas) -> str:
    """SQL for the list of what is wrong with ``arguments`` (variant) of the tool ``name``; empty if valid."""
    cases = []
    for tool, parameters in schemas.items():
        checks = []
        for parameter, (kind, required) in parameters.items():
            value = f"variant_get(arguments, {_quoted(f'$[{chr(34)}{parameter}{chr(34)}]')})"
            missing = _quoted(f"{parameter} is missing") if required else "NULL"
            checks.append(
                f"CASE WHEN {value} IS NULL THEN {missing} "
                f"WHEN NOT schema_of_variant({value}) RLIKE '^({TYPES[kind]})$' THEN {_quoted(f'{parameter} is no {kind}')} END"
            )
        known = ", ".join(map(_quoted, parameters))
        unknown = f"transform(array_except(names, array({known})), n -> concat(n, ' is unknown'))"
        cases.append(f"WHEN name = {_quoted(tool)} THEN array_compact(concat(array({', '.join(checks)}), {unknown}))")
    return f"CASE WHEN names IS NULL THEN array('arguments are no object') {' '.join(cases)} ELSE array('unknown tool') END"


def _depths(calls: DataFrame) -> DataFrame:
    """How many calls each call waits for, one after the other: conv_id, id, depth (null in a cycle).

    Each round doubles the distance that a call has looked back, so a chain of n calls takes log2 n rounds.
    """
    known = calls.select("conv_id", F.col("id").alias("after"), F.lit(True).alias("known"))
    steps = calls.select("conv_id", "id", "after").join(known, ["conv_id", "after"], "left")
    steps = checkpoint(steps.select("conv_id", "id", F.when(F.col("known"), F.col("after")).alias("after"), F.when(F.col("known"), 1).otherwise(0).alias("depth")))
    for _ in range(math.ceil(math.log2(steps.count() + 1)) + 1):
        if steps.where("after IS NOT NULL").isEmpty():
            break
        done, open_ = steps.where("after IS NULL"), steps.where("after IS NOT NULL")
        further = steps.select("conv_id", F.col("id").alias("after"), F.col("after").alias("next"), F.col("depth").alias("more"))
        moved = open_.join(further, ["conv_id", "after"]).select("conv_id", "id", F.col("next").alias("after"), (F.col("depth") + F.col("more")).alias("depth"))
        steps = checkpoint(done.union(moved))
    return steps.select("conv_id", "id", F.when(F.col("after").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """One row per tool call, and per result without a call: conv_id, depth, turn, id, errors, json.

    Ordered by (depth, turn, id), each call of a conversation follows the call that it waits for.
    ``json`` is canonical (keys sorted at all levels, no white space) and holds the call and the
    content of its result, null if there is none.  ``errors`` lists what the tool's schema forbids,
    a repeated id, a result without a call, and a cycle of calls.  The last two have a null depth.

    If different calls of a conversation have the same id, each is a row: the first call has the
    first result, the second call the second one, and so on, by turn; a null turn comes last.  A call
    that waits for such an id waits for its first call.  Messages that are no JSON object with an id,
    or without a conversation, are no calls or results.  Exactly repeated messages count once.
    """
    parsed = messages.where("conv_id IS NOT NULL AND role IN ('tool_call', 'tool_result')").select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(2**62)).alias("at"), "role", "text",
        F.expr("try_variant_get(try_parse_json(text), '$.id', 'string')").alias("id"),
    ).where("id IS NOT NULL").distinct()
    same = Window.partitionBy("conv_id", "id", "role").orderBy("at", "text")
    numbered = parsed.select("*", F.row_number().over(same).alias("n"), F.lead("at").over(same).isNotNull().alias("more"))
    message = F.struct("at", "text", (F.col("more") | (F.col("n") > 1)).alias("repeated"))
    pairs = numbered.groupBy("conv_id", "id", "n").agg(
        *[F.min(F.when(F.col("role") == role, message)).alias(role) for role in ("tool_call", "tool_result")]
    )
    linked = pairs.select(
        "conv_id", "id", "n",
        F.expr("tool_call IS NOT NULL").alias("called"),
        F.expr("coalesce(tool_call, tool_result).repeated").alias("repeated"),
        F.expr("nullif(coalesce(tool_call, tool_result).at, 4611686018427387904L)").alias("turn"),
        F.expr("parse_json(tool_call.text)").alias("call"),
        F.expr("variant_get(parse_json(tool_result.text), '$.content')").alias("content"),
    ).select(
        "conv_id", "id", "n", "called", "repeated", "turn", "content",
        F.expr("try_variant_get(call, '$.name', 'string')").alias("name"),
        F.expr("try_variant_get(call, '$.after', 'string')").alias("after"),
        F.expr("variant_get(call, '$.arguments')").alias("arguments"),
    )
    linked = linked.withColumn("names", F.expr("map_keys(try_variant_get(arguments, '$', 'map<string,variant>'))"))
    # A call is known by its id and its number among the calls of that id.
    depths = _depths(linked.where("called").select(
        "conv_id", F.struct("id", "n").alias("id"), F.expr("if(after IS NULL, NULL, struct(after AS id, 1 AS n))").alias("after")
    )).select("conv_id", "id.id", "id.n", "depth")
    linked = linked.join(depths, ["conv_id", "id", "n"], "left")
    more = "array_compact(array(if(repeated, 'id is repeated', NULL), if(called AND depth IS NULL, 'waits for itself', NULL)))"
    return linked.select(
        "conv_id", "depth", "turn", "id",
        F.expr(f"concat(if(called, {argument_errors(schemas)}, array('no call')), {more})").alias("errors"),
        F.expr("to_json(named_struct('arguments', arguments, 'content', content, 'id', id, 'name', name), map('ignoreNullFields', 'false'))").alias("json"),
    )
