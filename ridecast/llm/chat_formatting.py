"""Final chat transcripts from event logs, rendered for training with a loss mask.

A chat service logs what happens to each message: it opens, text streams in as
deltas, an edit replaces it, a regeneration starts it anew.  Folding a
message's events in their sequence gives its final text.  Events are folded per
message, so a very long conversation is spread over many tasks until its
finished messages are joined into one transcript.

A turn is rendered as ``<|im_start|>role``, a line feed, the text,
``<|im_end|>`` and a line feed.  A control string inside a text gets a backslash
after its ``<``, and one more if it has some already; that is undone on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Text without ``<|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role on one line; ``<|n|>`` stands for a line feed."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n")))


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into one row per message: ``conv_id``, ``turn``, ``message_id``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``turn`` (the message's position), ``message_id``,
    ``step`` (the sequence within the message), ``kind``, ``role`` and ``text``:

    * ``open``: the message begins, with its role;
    * ``delta``: ``text`` is added;
    * ``edit``: ``text`` replaces all before;
    * ``regenerate``: all before is discarded.

    An event that was delivered twice counts once.  A null text is empty, as is
    the text of a message without deltas; other kinds are ignored.
    """
    reset = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("step")))
    pieces = F.collect_set(F.when(F.col("kind").isin("delta", "edit"), F.struct("step", "kind", F.coalesce("text", F.lit("")).alias("text"))))
    folded = events.groupBy("conv_id", "turn", "message_id").agg(
        F.max(F.when(F.col("kind") == "open", F.col("role"))).alias("role"), reset.alias("reset"), pieces.alias("pieces")
    )
    last = F.filter(F.array_sort("pieces"), lambda p: F.col("reset").isNull() | (p["step"] >= F.col("reset")))
    return folded.select("conv_id", "turn", "message_id", "role", F.array_join(F.transform(last, lambda p: p["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss``.

    Messages stand in the order of turn, role and text, null turns first; a null
    role is empty.  ``loss`` has an entry per turn: ``start`` and ``length``, in
    characters of the rendered turn, of what the model should learn to write.
    That is the text of assistant turns; other turns have length 0.
    """
    role, text = _escape_role(F.coalesce("role", F.lit(""))), escape(F.coalesce("text", F.lit("")))
    turns = messages.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    rendered = F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(f"{END}\n")))
    loss = F.transform(
        "turns",
        lambda t: F.struct(
            (F.length(t["role"]) + len(START) + 1).alias("start"), F.when(t["role"] == "assistant", F.length(t["text"])).otherwise(0).alias("length")
        ),
    )
    return turns.select("conv_id", F.array_join(rendered, "").alias("formatted"), loss.alias("loss"))


def read_turns(transcripts: DataFrame) -> DataFrame:
    """Parse rendered conversations: adds ``turns`` (role and text of each) and ``learned`` (the texts under the mask)."""
    parts = F.split("formatted", r"<\|im_start\|>")
    parts = F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0)))
    head = lambda part: F.substring_index(part, "\n", 1)
    body = lambda part: F.substring(part, F.length(head(part)) + 2, F.length(part) - F.length(head(part)) - len(END) - 2)
    turns = F.transform(parts, lambda p: F.struct(_unescape_role(head(p)).alias("role"), unescape(body(p)).alias("text")))
    masked = F.zip_with(parts, "loss", lambda p, m: F.when(m["length"] > 0, unescape(F.substring(p, m["start"] - len(START) + 1, m["length"]))).otherwise(""))
    return transcripts.withColumns({"turns": turns, "learned": masked})


def transcript_digests(events: DataFrame) -> DataFrame:
    """Render every conversation of an event log and describe what is read back from the result."""
    read = read_turns(render(final_messages(events)))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
