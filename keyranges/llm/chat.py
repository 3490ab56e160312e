"""Chat transcripts from event logs, rendered with a turn template and a loss mask.

A chat service logs events: streamed pieces of a message, edits and
regenerations. The log is folded into final messages, the messages of a
conversation are put in order, and a template renders them as one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Opening and closing control strings of a turn by role. Other roles are named within the turn.
MARKS = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    "tool": ("[TOOL_RESULTS]", "[/TOOL_RESULTS]"),
    "assistant": ("", "</s>"),
}
NAMED, NAME_END, NAMED_END = "[TURN]", "[SAYS]", "[/TURN]"

# A control string is a bracket and one of these tails. Escaping puts a backslash
# between the two, and one more where a text already has some there.
_TAIL = "/?(?:s>|(?:SYSTEM_PROMPT|INST|TOOL_RESULTS|TURN|SAYS)\\])"
_TURN = (r"(?s)(\[SYSTEM_PROMPT\]|\[INST\]|\[TOOL_RESULTS\]|\[TURN\]|)(.*?)"
         r"(\[/SYSTEM_PROMPT\]|\[/INST\]|\[/TOOL_RESULTS\]|\[/TURN\]|</s>)")


def escaped(text: Column) -> Column:
    """Break every control string within a text, so that none is left."""
    return F.regexp_replace(text, "([<\\[])(\\\\*)(" + _TAIL + ")", "$1\\\\$2$3")


def unescaped(text: Column) -> Column:
    """Undo ``escaped`` exactly."""
    return F.regexp_replace(text, "([<\\[])\\\\(\\\\*)(" + _TAIL + ")", "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log: conv_id, message, role, text.

    ``events`` has conv_id, message (its place in the conversation), seq, event,
    role and text. In order of seq, a ``delta`` adds its text to the message; an
    ``edit`` or a ``regenerate`` replaces what was there with its own text. An
    event logged twice with all fields equal counts once; events with equal seq
    follow each other by text. A null text is empty; the role is that of the
    last event that names one. Null ids and places form groups of their own.
    """
    text = F.coalesce("text", F.lit(""))
    return (events.groupBy("conv_id", "message")
            .agg(F.max(F.when(F.col("event").isin("edit", "regenerate"), F.struct("seq", text))).alias("reset"),
                 F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
                 F.sort_array(F.collect_set(F.struct("seq", text.alias("text"), F.col("event").alias("event"))))
                 .alias("parts"))
            .select("conv_id", "message", "role", F.expr("""
                concat(coalesce(reset.col2, ''), array_join(transform(filter(parts,
                    p -> coalesce(p.event, 'delta') not in ('edit', 'regenerate')
                         and (reset is null or p.seq > reset.seq)), p -> p.text), ''))""").alias("text")))


def render_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its rendered ``segments``.

    A segment has a text and whether it counts towards the training loss; only
    assistant texts do. The rendered text is all segments joined. Messages with
    equal places follow each other by role and text. An empty table gives an
    empty result.
    """
    role = F.coalesce("role", F.lit(""))
    opening = F.lit(NAMED)
    closing = F.lit(NAMED_END)
    named = F.concat(escaped(role), F.lit(NAME_END))
    for name, (first, last) in MARKS.items():
        opening = F.when(role == name, F.lit(first)).otherwise(opening)
        closing = F.when(role == name, F.lit(last)).otherwise(closing)
        named = F.when(role == name, F.lit("")).otherwise(named)
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    turn = F.array(segment(F.concat(opening, named), F.lit(False)),
                   segment(escaped(F.coalesce("text", F.lit(""))), role == "assistant"),
                   segment(closing, F.lit(False)))
    return (messages.select("conv_id", F.struct("message", role.alias("role"), "text", turn.alias("turn")).alias("m"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("m")).alias("m"))
            .select("conv_id", F.flatten(F.transform("m", lambda m: m["turn"])).alias("segments")))


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold a chat event log and render each conversation; see the two steps."""
    return render_conversations(fold_events(events))


def rendered_text(segments: Column) -> Column:
    """The whole text of a rendered conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """The original text of all segments that count towards the loss, joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """Parse a rendered text back into an array of turns with role and original text."""
    parts = [F.regexp_extract_all(text, F.lit(_TURN), F.lit(k)) for k in (2, 3)]

    def turn(body: Column, mark: Column) -> Column:
        role = F.lit(None).cast("string")
        for name, (_, last) in MARKS.items():
            role = F.when(mark == last, F.lit(name)).otherwise(role)
        named = mark == NAMED_END
        return F.struct(
            unescaped(F.when(named, F.substring_index(body, NAME_END, 1)).otherwise(role)).alias("role"),
            unescaped(F.when(named, F.substring(body, F.instr(body, NAME_END) + len(NAME_END), F.length(body)))
                      .otherwise(body)).alias("text"))

    return F.zip_with(*parts, turn)
