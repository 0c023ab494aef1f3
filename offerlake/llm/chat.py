"""Formatting conversations as training windows with a loss mask.

A conversation is cut into windows of whole turns that fit a token budget. Prefix sums
of the turns' tokens choose the cuts. Every window starts with the system turn and
repeats the last turns of the window before, so that a reply keeps its context. Only
assistant texts that appear for the first time count for the loss; repeated ones are
masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """text without control strings: each `<|`, and each `<` and `|` with only backslashes between, gets one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that escape was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role as the one line that a turn's header has room for."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 512, tokens: Column | None = None) -> DataFrame:
    """Conversations as formatted windows.

    turns has conv_id, turn, role and text; other columns are ignored. Null texts and
    roles count as empty. Turns follow their number, null first; turns with equal
    numbers follow role and text, and repeated rows stay repeated.

    tokens is the number of tokens of the escaped text, a column over turns. Without it, or
    where it is null, the UTF-8 length counts, which no byte-level tokenizer exceeds. Headers
    and end marks always count by their UTF-8 length. Every window has the system turn (a
    first turn with the role system), up to `history` tokens of earlier turns, and new turns
    in the room that is left. A turn of over half of that room has a window of its own, and
    only such a turn can exceed the budget. The others are cut at steps that leave room for
    the conversation's largest of them. An empty table gives no rows.

    Returns per window: conv_id, window (from 1), n_repeated (leading turns shown
    before), formatted, and loss, an array of (start, length) in code points of formatted.
    """
    header = F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n"))
    turns = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        (F.lit(None) if tokens is None else tokens).cast("long").alias("tokens"),
    ).withColumn(
        "tokens",
        F.coalesce("tokens", F.octet_length(escape(F.col("text")))) + F.octet_length(header) + len(f"{END}\n"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.select(
        "*",
        F.row_number().over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("place"),
        F.sum("tokens").over(in_order).alias("end"),
    ).withColumn("start", F.col("end") - F.col("tokens"))
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    whole = Window.partitionBy("conv_id")
    system = F.coalesce(F.max(F.when(is_system, F.col("tokens"))).over(whole), F.lit(0))
    turns = turns.withColumn("room", F.greatest(F.lit(budget - history) - system, F.lit(1)))
    turns = turns.withColumn("is_large", F.col("tokens") * 2 > F.col("room"))
    largest = F.coalesce(F.max(F.when(~F.col("is_large") & ~is_system, F.col("tokens"))).over(whole), F.lit(0))
    turns = turns.withColumn("step", F.col("room") - largest)
    # A large turn is a stretch of its own: the turns before, it, and the turns after differ here.
    by_now = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    is_large = F.col("is_large").cast("long")
    stretch = F.sum(is_large).over(by_now) * 2 - is_large
    cut = F.struct(stretch.alias("stretch"), F.floor(F.col("start") / F.col("step")).alias("step"))
    by_place = Window.partitionBy("conv_id").orderBy("place")
    turns = turns.withColumn("cut", cut)
    turns = turns.withColumn("opens", F.coalesce(F.lag("cut").over(by_place) != F.col("cut"), F.lit(True)))
    turns = turns.withColumn("window", F.sum(F.col("opens").cast("int")).over(by_place))
    own = Window.partitionBy("conv_id", "window")
    turns = turns.withColumn("window_end", F.max("end").over(own)).withColumn(
        "last_window", F.max("window").over(whole)
    )
    recent = (F.col("window_end") - F.col("start") <= history) & (F.col("window") < F.col("last_window"))
    shown = F.when(is_system, F.sequence(F.lit(1), F.col("last_window").cast("int"))).otherwise(
        F.when(recent, F.array("window", F.col("window") + 1)).otherwise(F.array("window")).cast("array<int>")
    )
    pieces = turns.select(
        "conv_id",
        "place",
        header.alias("header"),
        escape(F.col("text")).alias("body"),
        F.col("role").alias("role"),
        F.col("window").alias("home"),
        F.explode(shown).alias("window"),
    ).select(
        "conv_id",
        "window",
        F.struct(
            "place",
            F.concat("header", "body", F.lit(f"{END}\n")).alias("piece"),
            F.char_length("header").alias("skip"),
            F.char_length("body").alias("length"),
            (F.col("window") != F.col("home")).alias("repeated"),
            ((F.col("window") == F.col("home")) & (F.col("role") == "assistant")).alias("target"),
        ).alias("piece"),
    )
    windows = pieces.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    walk = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss")),
        lambda state, p: F.struct(
            (state["at"] + F.char_length(p["piece"])).alias("at"),
            F.when(
                p["target"],
                F.concat(
                    state["loss"],
                    F.array(F.struct((state["at"] + p["skip"]).alias("start"), p["length"].alias("length"))),
                ),
            )
            .otherwise(state["loss"])
            .alias("loss"),
        ),
    )
    return windows.select(
        "conv_id",
        "window",
        F.size(F.filter("pieces", lambda p: p["repeated"])).alias("n_repeated"),
        F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"),
        walk["loss"].alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows say, per conversation.

    turns are the unescaped (role, text) in order, without repeats; targets the
    unescaped texts under the loss mask, in order.
    """
    parts = F.slice(
        F.split("formatted", r"<\|im_start\|>"),
        F.col("n_repeated") + 2,  # the first part is what stands before the first turn
        F.length("formatted") + 1,
    )
    turn = lambda part: F.struct(
        unescape_role(F.substring_index(part, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(part, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"),
    )
    target = lambda span: unescape(F.substring(F.col("formatted"), span["start"] + 1, span["length"]))
    read = windows.select(
        "conv_id",
        F.struct("window", F.transform(parts, turn).alias("turns"), F.transform("loss", target).alias("targets")).alias("w"),
        F.char_length("formatted").alias("chars"),
    )
    read = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"), F.sum("chars").alias("chars"))
    return read.select(
        "conv_id",
        F.flatten("w.turns").alias("turns"),
        F.flatten("w.targets").alias("targets"),
        F.col("chars").alias("formatted_chars"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and returns digests of what the output says.

    One row per conversation: conv_id, n_turns, turns_sha256 (of role, line break, text
    and line break per turn), loss_chars and loss_sha256 (all text under the loss mask)
    and formatted_chars.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("targets", "")
    return read_back(format_windows(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )
