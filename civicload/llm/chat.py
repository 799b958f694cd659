"""Chat transcripts rebuilt from event logs and rendered for training.

An assistant's answer may arrive as streamed pieces, be edited, or be
regenerated. Events are folded per message (the last full version, plus the
pieces streamed after it), then messages are put in order and rendered per
conversation. Both steps are grouped aggregates over built-in functions.

Rendered turns look like ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break. A text may itself hold such control strings,
or those of other chat templates: one backslash more is put after their first
character, which can be taken back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# What follows the first character of control strings in common chat templates.
_CONTROL = r"(\|[A-Za-z_]+\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escape(text: Column) -> Column:
    """Break every control string in a text; ``unescape`` restores the text."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def turns_as_events(turns: DataFrame) -> DataFrame:
    """Finished turns (conv_id, turn, role, text) as a log in which each is one whole message."""
    return turns.select("conv_id", F.col("turn").alias("message"), F.lit(0).cast("long").alias("seq"),
                        F.lit("message").alias("kind"), "role", "text")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log: (conv_id, message, role, text).

    ``events`` has conv_id, message (place in the conversation), seq (order of
    arrival), kind, role and text. Kind ``delta`` adds text to its message;
    ``edit`` and ``regenerate`` replace what came before; ``message`` is a whole
    message by itself, also when several have the same place. NULL text is
    empty; the latest role that is not NULL counts. Of several replacements with
    one seq the text last in code-point order counts.
    """
    seq = F.coalesce("seq", F.lit(-(1 << 63)))
    text = F.coalesce("text", F.lit(""))
    streamed = F.col("kind") == "delta"
    alone = F.when(F.col("kind") == "message", F.monotonically_increasing_id())
    folded = events.withColumn("alone", alone).groupBy("conv_id", "message", "alone").agg(
        F.max(F.when(F.col("role").isNotNull(), F.struct(seq.alias("seq"), F.col("role").alias("role")))).alias("role"),
        F.max(F.when(~streamed, F.struct(seq.alias("seq"), text.alias("text")))).alias("base"),
        F.array_sort(F.collect_list(F.when(streamed, F.struct(seq.alias("seq"), text.alias("text"))))).alias("deltas"))
    later = F.filter("deltas", lambda d: F.col("base").isNull() | (d["seq"] >= F.col("base.seq")))
    return folded.select(
        "conv_id", "message", F.coalesce("role.role", F.lit("")).alias("role"),
        F.concat(F.coalesce("base.text", F.lit("")), F.array_join(F.transform(later, lambda d: d["text"]), "")).alias("text"))


def render_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, segments.

    ``formatted`` is the rendered transcript. ``segments`` cuts it into pieces
    {loss, text} in order; loss is true for the texts of ``trained_role`` and
    nothing else. Messages without a place come last; those with the same place
    are ordered by role and text. A NULL conv_id is a conversation of its own.
    """
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("message").isNull().alias("unplaced"), "message", "role", "text"))).alias("turns"))

    def pieces(turn: Column) -> Column:
        def piece(loss: Column, text: Column) -> Column:
            return F.struct(loss.alias("loss"), text.alias("text"))
        return F.array(
            piece(F.lit(False), F.concat(F.lit(START), _escape_role(turn["role"]), F.lit("\n"))),
            piece(turn["role"] == trained_role, escape(turn["text"])),
            piece(F.lit(False), F.lit(END)))

    return (
        turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def parse_turns(formatted: Column) -> Column:
    """The turns {role, text} of a rendered transcript."""
    def turn(piece: Column) -> Column:
        cut = F.instr(piece, "\n")
        return F.struct(_unescape_role(F.substring(piece, F.lit(len(START) + 1), cut - len(START) - 1)).alias("role"),
                        unescape(F.substring(piece, cut + 1, F.length(piece))).alias("text"))
    whole = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    return F.transform(whole, turn)


def transcript_digests(rendered: DataFrame) -> DataFrame:
    """Counts and hashes of what rendered conversations say, all read back from the rendered form."""
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        rendered.select("conv_id", parse_turns(F.col("formatted")).alias("turns"), loss.alias("loss"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                "formatted_chars")
    )
