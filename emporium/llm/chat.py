"""Chat logs to training text: replay the events of each conversation, then render its turns.

A conversation is logged as events, each with a sequence number and the message that it belongs to:

* ``message`` sets a message's text, ``edit`` replaces it,
* ``regenerate`` throws the text away and starts again,
* ``delta`` appends a streamed piece.

Replaying them in sequence leaves one final text per message; messages stand in the order in which
they began.  The template marks each turn::

    <turn role="user">How are you?</turn>

Texts and roles write ``&`` as ``&amp;``, ``<`` as ``&lt;`` and ``"`` as ``&quot;``, so no text can hold
a mark of the template, and the original comes back exactly.

Defined cases: a NULL text adds nothing, a NULL role is the empty role, a NULL sequence number comes
first, events of equal sequence go in the order of kind, role and text, and an empty log gives no
conversations.  Columns other than the six named ones are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_OPEN = '<turn role="'
ROLE_END = '">'
TURN_CLOSE = "</turn>\n"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ('"', "&quot;"))


def escape(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """One row per message: conv_id, seq (of its first event), role, text.

    ``events`` has conv_id, seq, message, kind, role and text.
    """
    log = F.sort_array(
        F.collect_list(
            F.struct("seq", "kind", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        )
    )
    last_start = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i)))
    return (
        events.groupBy("conv_id", "message")
        .agg(log.alias("log"))
        .withColumn("first", F.coalesce(last_start, F.lit(0)) + 1)
        .select(
            "conv_id",
            F.col("log")[0]["seq"].alias("seq"),
            F.col("log")[0]["role"].alias("role"),
            F.array_join(F.expr("transform(slice(log, first, size(log)), e -> e.text)"), "").alias("text"),
        )
    )


def render_conversations(messages: DataFrame, block_turns: int = 256, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, segments array<struct<text, loss>>.

    The segments joined are the training text; ``loss`` marks those that the model learns to write,
    which are the texts of ``trained_role``.  Turns are rendered in blocks of ``block_turns`` sequence
    numbers before a conversation comes together, so a very long one is spread over many tasks until
    its finished text is joined.
    """

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def turn(m: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(TURN_OPEN), escape(m["role"]), F.lit(ROLE_END)), F.lit(False)),
            segment(escape(m["text"]), m["role"] == trained_role),
            segment(F.lit(TURN_CLOSE), F.lit(False)),
        )

    turns = F.sort_array(F.collect_list(F.struct("seq", "role", "text")))
    blocks = (
        messages.groupBy("conv_id", F.floor(F.col("seq") / block_turns).alias("block"))
        .agg(turns.alias("turns"))
        .select("conv_id", "block", F.flatten(F.transform("turns", turn)).alias("segments"))
    )
    return (
        blocks.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("block", "segments"))).alias("blocks"))
        .select("conv_id", F.flatten(F.transform("blocks", lambda b: b["segments"])).alias("segments"))
    )


def formatted_text(segments: Column) -> Column:
    """The training text of a rendered conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """The original text of all segments under the loss mask, end to end."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse_turns(formatted: Column) -> Column:
    """Turns array<struct<role, text>> read back from a training text."""

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, ROLE_END, 1)
        return F.struct(
            unescape(F.replace(head, F.lit(TURN_OPEN), F.lit(""))).alias("role"),
            unescape(F.substr(piece, F.length(head) + len(ROLE_END) + 1)).alias("text"),
        )

    pieces = F.filter(F.split(formatted, TURN_CLOSE), lambda p: p != "")
    return F.transform(pieces, turn)


def format_chat_logs(events: DataFrame) -> DataFrame:
    """Replay and render every conversation of an event log: conv_id, segments."""
    return render_conversations(final_messages(events))


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """What a rendered conversation holds, read back from its text and loss mask.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break per turn), loss_chars,
    loss_sha256 and formatted_chars.
    """
    read = rendered.select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("trained")
    ).withColumn("turns", parse_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
