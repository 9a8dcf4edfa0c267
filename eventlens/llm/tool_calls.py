"""Conversations with tool calls as canonical JSON.

Input rows are messages: ``conv_id, turn, role, text``, and for tool calls
``call_id, tool, arguments`` (JSON text).  A result is a message with the role
``tool`` and the ``call_id`` that it answers.

Calls and results are joined by identifier.  Every message follows what it
depends on: a result stands right after its call, whenever it arrived, and all
else keeps the order of turns.  Arguments are checked against the tools'
parameters.  JSON objects have sorted keys and no spaces, and leave out nulls.

Rows equal in all columns count once.  A result without a call, a call without
a result, an unknown tool and arguments that are no JSON object are kept and
counted; arguments that are no JSON at all are written as a string.  Of calls with the same identifier in a conversation the first is
linked.  A null ``turn`` comes first, and rows with a null ``conv_id`` form one
conversation.  A conversation is written in parts of ``PART_TURNS`` turns, so
that none grows beyond a row; nearly all have one part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TURNS = 512
MESSAGE = ["conv_id", "turn", "role", "text", "call_id", "tool", "arguments"]


def _type(value: Column) -> Column:
    """JSON type of a variant."""
    kind = F.schema_of_variant(value)
    return (F.when(kind.startswith("STRING"), "string").when(kind.startswith("BOOLEAN"), "boolean").when(kind == "BIGINT", "integer")
            .when(kind.startswith("DECIMAL") | kind.startswith("DOUBLE") | kind.startswith("FLOAT"), "number")
            .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise("null"))


def with_validity(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """Add ``valid``: the arguments are an object with all required parameters, no unknown ones, and the right types.

    ``parameters`` has a row for each parameter: ``tool, parameter, type, required``.  An integer is also a number.
    """
    known = parameters.groupBy("tool").agg(F.collect_list(F.struct("parameter", "type", "required")).alias("_known"))
    given = F.map_entries(F.from_json("arguments", "map<string,variant>"))
    types = F.transform(given, lambda e: F.struct(e["key"].alias("key"), _type(e["value"]).alias("type")))
    fits = F.forall("_given", lambda g: F.exists("_known", lambda k: (k["parameter"] == g["key"]) & (
        (k["type"] == g["type"]) | ((k["type"] == "number") & (g["type"] == "integer")))))
    complete = F.forall("_known", lambda k: ~k["required"] | F.exists("_given", lambda g: g["key"] == k["parameter"]))
    return (calls.join(known, "tool", "left").withColumn("_given", types)
            .withColumn("valid", F.coalesce(fits & complete, F.lit(False))).drop("_given", "_known"))


def link_calls(messages: DataFrame, parameters: DataFrame) -> DataFrame:
    """``conv_id, part, messages`` (a JSON array) with the numbers of calls, valid calls, unanswered calls and stray results."""
    rows = messages.select(MESSAGE).distinct()
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    is_call = ~is_result & F.col("tool").isNotNull()
    calls = with_validity(rows.where(is_call), parameters)
    results = rows.where(is_result)
    keys = [F.col("conv_id").alias("_conv"), F.col("call_id").alias("_call")]
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("call_id") == F.col("_call"))
    first = calls.where("call_id IS NOT NULL").groupBy(keys).agg(F.min(F.coalesce("turn", F.lit(-1))).alias("call_turn"))
    linked = results.join(first.hint("shuffle_hash"), same, "left").drop("_conv", "_call")
    answered = results.where("call_id IS NOT NULL").select(keys).distinct()
    calls = (calls.join(answered.hint("shuffle_hash"), same, "left").withColumn("answered", F.col("_call").isNotNull())
             .drop("_conv", "_call"))
    everything = (rows.where(~is_call & ~is_result).unionByName(linked, allowMissingColumns=True)
                  .unionByName(calls, allowMissingColumns=True))
    body = F.struct(F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant")).alias("arguments"), "call_id", F.col("text").alias("content"), "role", "tool", "valid")
    own = F.coalesce("turn", F.lit(-1))
    place = F.struct(F.coalesce("call_turn", own).alias("turn"), F.col("call_turn").isNotNull().alias("after"), own.alias("own"),
                     F.to_json(body).alias("message"))
    return (everything.select("conv_id", F.floor(F.coalesce("call_turn", own) / PART_TURNS).alias("part"), place.alias("place"),
                              "valid", "answered", (is_result & F.col("call_turn").isNull()).alias("stray"))
            .groupBy("conv_id", "part").agg(
                F.concat(F.lit("["), F.array_join(F.transform(F.sort_array(F.collect_list("place")), lambda p: p["message"]), ","),
                         F.lit("]")).alias("messages"),
                F.count("valid").alias("calls"), F.count_if("valid").alias("valid_calls"),
                F.count_if(~F.col("answered")).alias("unanswered"), F.count_if("stray").alias("stray_results")))
