"""Training texts from chat event logs.

A chat log holds events, not messages: streamed deltas, edits and regenerations.
Events of a message are sorted by sequence number and folded into its final
text; an edit or a regeneration replaces all that came before it. The messages
are then rendered with one template:

    ### role
    text</turn>

Inside roles and texts the template's control strings are escaped, so a message
can't forge a turn and every text can be read back exactly. The loss mask marks
the assistant texts.

A rendered conversation is one row, or several numbered parts of up to
``PART_TURNS`` turns each, so a very long conversation is never one row or task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEADER = "### "
TURN_END = "</turn>\n"
PART_TURNS = 1000
LEARNT_ROLE = "assistant"
# Control strings inside texts and what stands for them; a backslash comes first.
ESCAPES = {"\\": "\\\\", "###": "\\h", "</turn>": "\\e"}
_UNESCAPE = {code: plain for plain, code in ESCAPES.items()}
_CODE = re.compile(r"\\[\\heln]")


def escaped(column: Column) -> Column:
    """``column`` without any control string of the template."""
    for plain, code in ESCAPES.items():
        column = F.replace(column, F.lit(plain), F.lit(code))
    return column


def unescape(text: str) -> str:
    """The original of an escaped text."""
    return _CODE.sub(lambda m: _UNESCAPE.get(m[0], "\n"), text)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (``conv_id, position, role, text``) of an event log.

    ``events`` has ``conv_id, position, seq, kind, role, text``: ``position``
    orders the messages of a conversation and ``seq`` the events of a message.
    ``delta`` appends its text; every other kind (``edit``, ``regenerate``)
    starts the message anew with its text. The last event with a role names it.
    Null texts are empty, null roles ``unknown``. Repeated deliveries of an
    event (equal in all columns) count once. Events without a conversation are
    left out. Each message is a group of its own, whatever its conversation's size.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    logs = events.where(F.col("conv_id").isNotNull()).groupBy("conv_id", "position").agg(
        F.sort_array(F.collect_set(event)).alias("events")
    )
    starts = F.array_max(F.transform("events", lambda e, i: F.when(F.coalesce(e["kind"] != "delta", F.lit(False)), i + 1).otherwise(1)))
    roles = F.filter(F.transform("events", lambda e: e["role"]), lambda r: r.isNotNull())
    return logs.withColumn("_from", starts).select(
        "conv_id",
        "position",
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("unknown")).alias("role"),
        F.array_join(F.transform(F.expr("slice(events, _from, size(events))"), lambda e: e["text"]), "").alias("text"),
    )


def format_conversations(messages: DataFrame) -> DataFrame:
    """Rendered conversations: ``conv_id, part, formatted, loss_mask``.

    ``messages`` has ``conv_id, position, role, text``. ``loss_mask`` lists the
    ``start`` and ``length`` in characters of each assistant text inside
    ``formatted``. The parts of a conversation, in order, are its whole text.
    """
    order = Window.partitionBy("conv_id", "part").orderBy("position")
    role = F.replace(escaped(F.coalesce("role", F.lit("unknown"))), F.lit("\n"), F.lit("\\n"))
    turns = (
        messages.select("conv_id", "position", F.col("role").alias("_role"), escaped(F.coalesce("text", F.lit(""))).alias("_text"), role.alias("_name"))
        .withColumn("part", F.floor(F.coalesce("position", F.lit(0)) / PART_TURNS))
        .withColumn("_head", F.concat(F.lit(HEADER), "_name", F.lit("\n")))
        .withColumn("_turn", F.concat("_head", "_text", F.lit(TURN_END)))
        .withColumn("_end", F.sum(F.length("_turn")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    start = F.col("_end") - F.length("_turn") + F.length("_head")
    learnt = F.when(F.col("_role") == LEARNT_ROLE, F.struct(start.alias("start"), F.length("_text").cast("long").alias("length")))
    parts = turns.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("position", "_end", "_turn"))).alias("turns"),
        F.sort_array(F.collect_list(learnt)).alias("loss_mask"),
    )
    return parts.select("conv_id", "part", F.array_join("turns._turn", "").alias("formatted"), "loss_mask")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn of a rendered text."""
    turns = formatted.split(TURN_END)[:-1]
    heads = (turn.removeprefix(HEADER).partition("\n") for turn in turns)
    return [(unescape(role), unescape(text)) for role, _, text in heads]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Running digests over sorted parts; one part is held at a time."""
    current, counts, hashes = None, [0, 0, 0], []
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def row() -> pa.RecordBatch:
        values = [current, counts[0], hashes[0].hexdigest(), counts[1], hashes[1].hexdigest(), counts[2]]
        return pa.RecordBatch.from_pylist([dict(zip(names, values))])

    for batch in batches:
        done = []
        for i in range(batch.num_rows):
            conversation, _, formatted, mask = (batch.column(c)[i].as_py() for c in range(4))
            if conversation != current:
                if current is not None:
                    done.append(row())
                current, counts, hashes = conversation, [0, 0, 0], [hashlib.sha256(), hashlib.sha256()]
            for role, text in read_turns(formatted):
                hashes[0].update(f"{role}\n{text}\n".encode())
                counts[0] += 1
            for span in mask:
                learnt = unescape(formatted[span["start"] : span["start"] + span["length"]])
                hashes[1].update(learnt.encode())
                counts[1] += len(learnt)
            counts[2] += len(formatted)
        yield from done
    if current is not None:
        yield row()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turn count, lengths and digests of each conversation, read back from its rendered parts."""
    ordered = formatted.select("conv_id", "part", "formatted", "loss_mask").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def digests_of_log(events: DataFrame) -> DataFrame:
    """Fold an event log, render it, and digest what the rendered texts say."""
    return conversation_digests(format_conversations(fold_events(events)))
