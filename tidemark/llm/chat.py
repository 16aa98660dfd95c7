"""Chat training texts from reply trees.

Messages answer other messages, so a conversation is a tree, and every path from its root
to a leaf is one way it went. Paths are found by self-joins that double their reach each time: after n joins
a message knows its ancestors up to 2**n steps above, so a thread of a million replies takes 20.
Branches are ranked by their messages' mean score, and each chosen path becomes one text.

A turn is written as ``[INST]role`` line feed ``text[/INST]``, an assistant's as ``text</s>``. Control strings inside a text
get a backslash after their first character, one more if they have some already, which can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored, table

CONTROL = r"/?(?:INST\]|s>)"
END = r"\[/INST\]|</s>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(\\*)({CONTROL})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*)({CONTROL})", "$1$2$3")


def formatted(turns: Column) -> Column:
    """One text of an array of (role, text). Roles are url-encoded, so they hold no control string or line feed."""

    def turn(t: Column) -> Column:
        asked = F.concat(F.lit("[INST]"), F.url_encode(t["role"]), F.lit("\n"), escaped(t["text"]), F.lit("[/INST]"))
        return F.when(t["role"] == "assistant", F.concat(escaped(t["text"]), F.lit("</s>"))).otherwise(asked)

    return F.array_join(F.transform(turns, turn), "")


def read_turns(text: Column) -> Column:
    """The array of (role, text, loss) that ``formatted`` wrote; ``loss`` marks the assistant's turns, which are trained on."""

    def turn(part: Column) -> Column:
        loss, asked = part.endswith("</s>"), r"(?s)^\[INST\]([^\n]*)\n(.*)\[/INST\]$"
        role = F.when(loss, "assistant").otherwise(F.url_decode(F.regexp_extract(part, asked, 1)))
        said = F.when(loss, F.regexp_extract(part, "(?s)^(.*)</s>$", 1)).otherwise(F.regexp_extract(part, asked, 2))
        return F.struct(role.alias("role"), unescaped(said).alias("text"), loss.alias("loss"))

    parts = F.filter(F.split(text, f"(?<={END})"), lambda part: part != "")
    return F.transform(parts, turn)


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of each tree: tree, leaf, id, above (steps from the leaf up).

    ``messages``: tree, id, parent, score; ids are unique in their tree. A message whose parent is null or
    missing is a root. Paths with a higher mean score come first, then longer ones, then smaller leaf ids.
    Messages whose parents run in a circle have no root and are on no path.
    """
    known = messages.select("tree", F.col("id").alias("parent"))
    hop = stored(messages.join(known, ["tree", "parent"], "left_semi").select("tree", "id", "parent"), "replies")
    best = messages.join(hop.withColumnRenamed("parent", "up"), ["tree", "id"], "left").select("tree", "id", "up", "score", F.lit(1).cast("long").alias("length"))
    best, hops, reach, most = stored(best, "paths"), [], 1, messages.count()
    while reach <= 2 * most and not (hop := best.where("up IS NOT NULL").select("tree", "id", "up")).isEmpty():
        hops.append(hop)
        above = best.select("tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("length").alias("further"))
        total = lambda a, b: (F.col(a) + F.col(b)).alias(a)
        going = best.where("up IS NOT NULL").join(above, ["tree", "up"]).select("tree", "id", F.col("next").alias("up"), total("score", "more"), total("length", "further"))
        best, reach = stored(best.where("up IS NULL").unionByName(going), "paths"), 2 * reach

    leaves = best.where("up IS NULL").join(messages.select("tree", F.col("parent").alias("id")), ["tree", "id"], "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("length")), F.desc("length"), "id")
    path = leaves.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= branches).select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("above"))
    for k in reversed(range(len(hops))):
        path = path.unionByName(path.join(hops[k], ["tree", "id"]).select("tree", "leaf", F.col("up").alias("id"), (F.col("above") + 2**k).alias("above")))
        path = stored(path, "members") if k % 4 == 0 else path
    return path


def chat_texts(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One training text for each chosen path: tree, leaf, formatted.

    ``messages``: tree, id, parent, score, role, text. Null roles and texts are empty. A path is one text, so it must
    fit into one row; nothing else is gathered.
    """
    said = F.struct((-F.col("above")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = reply_paths(messages, branches).join(messages.select("tree", "id", "role", "text"), ["tree", "id"]).groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return turns.select("tree", "leaf", formatted(F.col("turns")).alias("formatted"))


def threads(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), each answering the one before.

    Turns are in order of ``turn``, null first; ties and repeated rows stay, by role and text. Null conv_id is a conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("id"))
    return rows.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("tree"), "id", (F.col("id") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each conversation's training text, as lengths and digests.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn), loss_chars and loss_sha256
    (the text that is trained on, control strings restored) and formatted_chars.
    """
    texts = chat_texts(stored(threads(conversations), "messages")).withColumn("turns", read_turns(F.col("formatted")))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    return texts.select(
        F.when(F.col("tree") != "", F.col("tree")).cast("long").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
