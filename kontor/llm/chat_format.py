"""Conversations as training text, with the spans that the model is to learn.

A template (see ``template_language``) marks turns by control strings.  The same strings inside a message are escaped
with backslashes, so nobody can fake a turn and every message can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.template_language import compile_template

TURN_START, NAME_END, TURN_END = "### ", ":\n", "</turn>\n"
TEMPLATE = """{% for message in messages %}### {{ message.role | name }}:
{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}\
{% else %}{{ message.text | escape }}{% endif %}</turn>
{% endfor %}"""

#: A formatted conversation is stored in parts of about so many characters.
PART_CHARS = 1_000_000

FORMATTED = "conv_id long, part int, text string, learnt array<struct<start: long, stop: long>>"
SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def escape(text: str) -> str:
    """Break up control strings; ``unescape`` gives the text back."""
    return text.replace("\\", "\\\\").replace("##", "#\\#").replace("</turn>", "<\\/turn>")


def escape_name(text: str) -> str:
    """As ``escape``, for a role, which ends at the first colon before a line end."""
    return escape(text).replace("\n", "\\\n")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 1_000):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 1_000).columns))


def _batches(rows: Iterator[tuple], types: dict[str, pa.DataType], chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size > chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), types.values())], names=[*types])
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), types.values())], names=[*types])


def _format(batches: Iterator[pa.RecordBatch], template: str) -> Iterator[pa.RecordBatch]:
    render = compile_template(template, {"escape": escape, "name": escape_name})

    def parts() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
            text, spans, size, part = [], [], 0, 0
            for piece, learnt in render(messages=({"role": r[1] or "", "text": r[2] or ""} for r in rows)):
                if learnt and piece:
                    spans.append({"start": size, "stop": size + len(piece)})
                text.append(piece)
                size += len(piece)
                if size >= PART_CHARS:
                    yield conv_id, part, "".join(text), spans
                    text, spans, size, part = [], [], 0, part + 1
            if text or not part:
                yield conv_id, part, "".join(text), spans

    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    return _batches(parts(), {"conv_id": pa.int64(), "part": pa.int32(), "text": pa.string(), "learnt": pa.list_(span)})


def format_conversations(messages: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id, part, text, learnt``: each conversation as text, and the spans to learn in characters of the part.

    Messages come in the order of ``turn``; of equal turns, in that of role and text.  Null roles and texts count as
    empty, and messages without a ``conv_id`` form one conversation.  A long conversation is read message by message and
    gives several parts.  Other columns are ignored.
    """
    ordered = (messages.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))
    return ordered.mapInArrow(partial(_format, template=template), FORMATTED)


def _read_turns(parts: Iterator[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn, from the default template's output."""
    waiting = ""
    for text in parts:
        waiting += text
        *turns, waiting = waiting.split(TURN_END)
        for turn in turns:
            name, _, said = turn.removeprefix(TURN_START).partition(NAME_END)
            yield unescape(name), unescape(said)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summaries() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
            turns, learnt, counts = hashlib.sha256(), hashlib.sha256(), {"turns": 0, "learnt": 0, "all": 0}

            def texts(rows: Iterator[tuple] = rows) -> Iterator[str]:
                for _, text, spans in rows:
                    counts["all"] += len(text)
                    for span in spans:
                        said = unescape(text[span["start"]: span["stop"]])
                        counts["learnt"] += len(said)
                        learnt.update(said.encode())
                    yield text

            for role, said in _read_turns(texts()):
                counts["turns"] += 1
                turns.update(f"{role}\n{said}\n".encode())
            yield conv_id, counts["turns"], turns.hexdigest(), counts["learnt"], learnt.hexdigest(), counts["all"]

    kinds = {"long": pa.int64(), "string": pa.string()}
    return _batches(summaries(), {n: kinds[t] for n, t in (c.split() for c in SUMMARY.split(", "))})


def summarize_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: their turns, what is to be learnt, and digests of both.

    Works on the output of ``format_conversations`` with the default template.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").select("conv_id", "text", "learnt")
    return ordered.mapInArrow(_summaries, SUMMARY)
