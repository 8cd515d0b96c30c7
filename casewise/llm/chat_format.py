"""Rebuild conversations from a log of events and render them as training text.

The log has one row per event: ``conv_id``, ``message`` (the message's number in the
conversation), ``seq`` (the event's order), ``kind``, ``role`` and ``text``. Kinds are

* ``delta``: append the text, as a streamed answer arrives;
* ``edit``: replace all text so far;
* ``regenerate``: discard all text so far; further deltas build the new answer.

A rendered turn is ``<turn ROLE>TEXT</turn>``. Where a text itself holds ``<turn`` or
``</turn``, a backslash is set behind the ``<`` (one more, where there are some already), so
the markers stay unique and the text can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>"


def escape(text: Column) -> Column:
    """Break up turn markers inside a text."""
    return F.regexp_replace(text, r"<(\\*+)(/?turn)", r"<$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\(/?turn)", r"<$1$2")


def fold_events(log: DataFrame) -> DataFrame:
    """One row per message with its final text: everything since the last edit or
    regeneration. A null text adds nothing; the role is that of the first event with one.
    Events of one message that tie in ``seq`` are taken by kind, then text. A message of an
    unknown kind of event only is empty."""
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    messages = log.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_list(event)).alias("events"))
    resets = F.transform("events", lambda e, i: F.when(e.kind.isin("edit", "regenerate"), i))
    # An array of one binds the last reset, which would otherwise be searched for every event.
    kept = F.flatten(F.transform(F.array(F.coalesce(F.array_max(resets), F.lit(0))), lambda last:
                                 F.filter("events", lambda e, i: (i >= last)
                                          & e.kind.isin("delta", "edit"))))
    return messages.select(
        "conv_id", "message",
        F.get(F.filter(F.transform("events", lambda e: e.role), lambda r: r.isNotNull()),
              F.lit(0)).alias("role"),
        F.array_join(F.transform(kept, lambda e: e.text), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted``, and ``loss_spans``, the start and end (in
    characters, end exclusive) of each assistant text in it, on which a model is trained."""
    turns = F.array_sort(F.collect_list(F.struct("message", "role", "text")))
    parts = F.transform(turns, lambda t: F.struct(
        t.role.alias("role"),
        F.concat(F.lit("<turn "), F.url_encode(F.coalesce(t.role, F.lit(""))), F.lit(">"))
        .alias("head"), escape(t.text).alias("body")))
    texts = messages.groupBy("conv_id").agg(parts.alias("parts"))
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)")
                     .alias("spans"))

    def step(done: Column, part: Column) -> Column:
        begin = done.at + F.char_length(part.head)
        end = begin + F.char_length(part.body)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(
            (end + len(END)).alias("at"),
            F.when(part.role == "assistant", F.concat(done.spans, span))
            .otherwise(done.spans).alias("spans"))

    return texts.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p.head, p.body, F.lit(END))), "")
        .alias("formatted"),
        F.aggregate("parts", start, step, lambda done: done.spans).alias("loss_spans"))


def format_conversations(log: DataFrame) -> DataFrame:
    """Final messages of each conversation in the log, rendered with their loss mask.

    An empty log gives no rows. Events without a message number form one message, which
    comes first.
    """
    return render(fold_events(log))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of ``role`` and original ``text``."""
    pieces = F.split(formatted, END, -1)
    turns = F.slice(pieces, 1, F.size(pieces) - 1)
    return F.transform(turns, lambda t: F.struct(
        F.url_decode(F.substring_index(F.substr(t, F.lit(7)), ">", 1)).alias("role"),
        unescape(F.substr(t, F.locate(">", t) + 1)).alias("text")))


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The original texts under the loss mask."""
    return F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s.start + 1).cast("int"), (s.end - s.start).cast("int"))))
