"""Training views of a dialogue: one for each participant.

In a participant's view the own turns are the assistant's, everyone else is a named user, and
system turns stay system turns.  Only the own turns are to be learned, so the view marks them.
Everything is done with Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcube.llm.storage import saved

#: Turns of one dialogue that are rendered together.
PART_TURNS = 1000


def _parts(rows: DataFrame) -> DataFrame:
    """Add ``part``: 0 and up for turns with a number, -1 and down for those without.

    The turns of a long dialogue are dealt out by ranges of their order and numbered within each range, so
    no task holds the whole dialogue.
    """
    order = ["n", "who", "content", "copy"]
    same = lambda other: F.col("_id").eqNullSafe(other["_of"]) & (F.col("last") == other["_last"])
    long = saved(rows.groupBy(F.col("_id").alias("_of"), F.col("last").alias("_last")).count()
                 .where(F.col("count") > PART_TURNS).drop("count"), "long-dialogues")
    rows = rows.distinct()
    short = rows.join(long, same(long), "left_anti").withColumn("at", F.lit(0).cast("bigint"))
    dealt = saved(rows.join(long, same(long), "left_semi").repartitionByRange("_id", "last", *order)
                  .withColumn("range", F.spark_partition_id()), "long-dialogues-in-order")
    sizes = dealt.groupBy(F.col("_id").alias("_of"), F.col("last").alias("_last"), F.col("range").alias("_range")).count()
    before = sizes.withColumn("_before", F.sum("count").over(Window.partitionBy("_of", "_last").orderBy("_range")) - F.col("count"))
    number = F.row_number().over(Window.partitionBy("_id", "last", "range").orderBy(*order)) - 1
    numbered = (dealt.withColumn("at", number).join(before, same(before) & (F.col("range") == F.col("_range")))
                .withColumn("at", F.col("at") + F.col("_before")).select(*rows.columns, "at"))
    part = F.expr(f"at div {PART_TURNS}")
    return short.unionByName(numbered).withColumn("part", F.when(F.col("last"), -1 - part).otherwise(part))


def participant_views(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn",
                      speaker: str = "role", text: str = "text", system: str = "system") -> DataFrame:
    """One row for each dialogue and participant.

    Columns: the dialogue's id, ``part``, ``participant``, ``text`` (the rendered view),
    ``messages`` (role, name, content, learn) and ``learn_spans`` (start and end, in characters of
    ``text``, of what the participant says, with the end mark).

    A turn reads ``<|im_start|>role name=speaker`` and a line break, then its text, ``<|im_end|>``
    and a line break; ``<|`` in texts and names becomes ``< |``, so that no text can pose as a mark.
    A dialogue of more than 1000 turns is rendered in parts of 1000 turns each, and every participant gets
    a view of every part, so its views add up to the whole dialogue.

    Rows that repeat a turn in full count once.  Turns with equal numbers are ordered by speaker and
    text, and turns without a number come last, in parts of their own: -1, -2 and so on.  A null speaker is the user
    "unknown", who gets no view.  A null text is empty.  A dialogue with system turns only has no
    view.  Null dialogue ids count as one dialogue, in which equal turns all stay, as they may come from
    different ones, and whose participants only get the parts in which they speak.  Other columns are ignored.
    """
    safe = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))
    rows = turns.select(
        F.col(conversation).alias("_id"), F.col(turn).cast("bigint").alias("n"),
        F.col(speaker).cast("string").alias("who"), F.col(text).cast("string").alias("content"),
        F.col(turn).cast("bigint").isNull().alias("last"),
        F.when(F.col(conversation).isNull(), F.monotonically_increasing_id()).alias("copy"))
    speaks = F.col("who") != system
    whole = (_parts(rows).groupBy("_id", "part")
             .agg(F.sort_array(F.collect_list(F.struct("n", "who", "content"))).alias("turns"),
                  F.collect_set(F.when(speaks, F.col("who"))).alias("here")))
    people = rows.where(F.col("_id").isNotNull() & speaks).select("_id", F.col("who").alias("participant")).distinct()
    view = whole.where("_id IS NOT NULL").join(people, "_id").select("_id", "part", "turns", "participant").unionByName(
        whole.where("_id IS NULL").select("_id", "part", "turns", F.explode("here").alias("participant")))

    def message(t):
        own = F.coalesce(t["who"] == F.col("participant"), F.lit(False))
        role = F.when(own, "assistant").when(t["who"] == system, "system").otherwise("user")
        name = F.when(role == "user", safe(F.coalesce(t["who"], F.lit("unknown"))))
        return F.struct(role.alias("role"), name.alias("name"), safe(t["content"]).alias("content"), own.alias("learn"))

    def head(m):
        return F.concat(F.lit("<|im_start|>"), m["role"], F.coalesce(F.concat(F.lit(" name="), m["name"]), F.lit("")), F.lit("\n"))

    def add_span(done, m):
        start = done["at"] + F.length(head(m))
        end = start + F.length(m["content"]) + len("<|im_end|>")
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(m["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return (view.withColumn("messages", F.transform("turns", message))
            .select(F.col("_id").alias(conversation), F.col("part").cast("int").alias("part"), "participant",
                    F.array_join(F.transform("messages", lambda m: F.concat(head(m), m["content"], F.lit("<|im_end|>\n"))), "").alias("text"),
                    "messages", F.aggregate("messages", start, add_span, lambda done: done["spans"]).alias("learn_spans")))
