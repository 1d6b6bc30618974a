"""Chat transcripts rebuilt from event logs, and written in a chat template.

A log holds, per conversation and in sequence, how its messages came to be: started, streamed in
pieces, edited, or thrown away and generated anew. Logs are partitioned by conversation, sorted,
and folded event by event into the final messages. The template marks each turn with control
strings. Wherever a text holds something that could be taken for one, a backslash is put into it;
reading back takes it out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def escape(text: str) -> str:
    """The text without any "<|"; unescape gives it back."""
    return _CONTROL.sub(lambda m: f"<\\{m[1]}|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: f"<{m[1]}|", text)


@dataclass
class Transcript:
    """The messages of one conversation, in the order in which they were started."""

    roles: dict = field(default_factory=dict)
    texts: dict = field(default_factory=dict)
    last: object = None

    def apply(self, seq: int | None, message: object, kind: str | None, role: str | None, text: str | None) -> None:
        """start names the role, delta adds text, edit replaces it, regenerate discards it. A sequence
        number that comes again is a repeated delivery and changes nothing."""
        if seq is not None and seq == self.last:
            return
        self.last = seq
        parts = self.texts.setdefault(message, [])
        if role is not None:
            self.roles[message] = role
        if kind in ("edit", "regenerate"):
            parts.clear()
        if text and kind != "regenerate":
            parts.append(text)

    def render(self) -> tuple[str, list[tuple[int, int]]]:
        """The formatted conversation, and where assistant texts are in it, in code points."""
        out, spans, at = [], [], 0
        for message, parts in self.texts.items():
            role = self.roles.get(message, "")
            head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
            body = escape("".join(parts))
            if role == "assistant":
                spans.append((at + len(head), at + len(head) + len(body)))
            out += [head, body, END, "\n"]
            at += len(head) + len(body) + len(END) + 1
        return "".join(out), spans


def fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Events sorted by conversation and sequence to one formatted row per conversation."""
    def row(key: int | None, transcript: Transcript) -> pa.RecordBatch:
        text, spans = transcript.render()
        return pa.RecordBatch.from_arrays([
            pa.array([key], type=pa.int64()), pa.array([text]),
            pa.array([[{"start": a, "end": b} for a, b in spans]], type=_SPANS)], names=["conv_id", "formatted", "loss"])

    current, transcript = None, None
    for batch in batches:
        for conversation, *event in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if transcript is None or conversation != current:
                if transcript:
                    yield row(current, transcript)
                current, transcript = conversation, Transcript()
            transcript.apply(*event)
    if transcript:
        yield row(current, transcript)


def format_conversations(events: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss) from events (conv_id, seq, message_id, kind, role, text).

    loss lists the spans of formatted that hold assistant texts. Events without a sequence number
    come first. Those without a conversation form one of their own; other columns are ignored. NULL
    texts add nothing, a message without a role has an empty one. No events, no rows.
    """
    return events.select(F.col("conv_id").cast("long"), F.col("seq").cast("long"), "message_id", "kind", "role", "text") \
        .repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message_id", "kind", "role", "text") \
        .mapInArrow(fold_batches, "conv_id long, formatted string, loss array<struct<start: long, end: long>>")


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    def role(escaped: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(escaped))
    return [(role(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        losses = ["".join(unescape(text[s["start"] : s["end"]]) for s in spans) for text, spans in zip(texts, batch.column(2).to_pylist(), strict=True)]
        turns = [[{"role": role, "text": text} for role, text in parse(t)] for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(turns, type=_TURNS), pa.array(losses, type=pa.string())],
                                         names=["conv_id", "turns", "learnt"])


def read_conversations(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns, learnt) read back from formatted conversations; learnt is all text that counts for the loss."""
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        read_batches, "conv_id long, turns array<struct<role: string, text: string>>, learnt string")


def transcript_digests(events: DataFrame) -> DataFrame:
    """Per conversation, turns and digests of what its formatted form says when it is read back."""
    formatted = format_conversations(events).checkpoint()
    turn = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    back = read_conversations(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turn, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"))
    size = formatted.select(F.col("conv_id").alias("_conv"), F.length("formatted").cast("long").alias("formatted_chars"))
    return back.join(size, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
