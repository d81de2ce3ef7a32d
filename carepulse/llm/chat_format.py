"""Conversations as training texts, with the spans that a model learns from.

A batch of turns is laid out as columns: the lengths of all segments give their offsets, and headers, roles and texts are scattered
into one buffer that is allocated once.  Control strings inside a text get a backslash after their first character, and one more if
they have some already, so that no text can open or close a turn and every text can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carepulse.llm.conversations import fold, in_parts
from carepulse.llm.words import SLICE_BYTES, text_buffer
from carepulse.session import run_dir


@dataclass(frozen=True)
class Template:
    """A turn is ``start``, the role, ``middle``, the text and ``end``.

    Texts may hold neither these nor the strings of ``reserved``, which other templates and tokenizers give a meaning.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    learned: str = "assistant"

    @property
    def _control(self) -> tuple[str, str]:
        """Patterns of a control string's first character, and of the rest behind any number of backslashes."""
        control = [self.start, self.middle, self.end, *self.reserved]
        return f"([{''.join(sorted({re.escape(x[0]) for x in control}))}])", rf"\\*(?:{'|'.join(re.escape(x[1:]) for x in control)})"

    def escape(self, texts: pa.Array) -> pa.Array:
        """All texts with their control strings made harmless."""
        first, rest = self._control
        found = pc.match_substring_regex(texts, first + rest)
        if not pc.any(found).as_py():
            return texts
        control = re.compile(f"{first}(?={rest})")
        return pc.replace_with_mask(texts, found, pa.array([control.sub(r"\1\\", x.as_py()) for x in texts.filter(found)], texts.type))

    def unescape(self, text: str) -> str:
        """The text as it was before :meth:`escape`."""
        first, rest = self._control
        return re.sub(rf"{first}\\(?={rest})", r"\1", text) if "\\" in text else text


def _scatter(out: np.ndarray, at: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> None:
    """Copy piece ``k`` of ``data``, which ends at ``bounds[k + 1]``, to ``out[at[k]:]``, about a megabyte at a time."""
    for low in range(0, len(data), SLICE_BYTES):
        high = min(low + SLICE_BYTES, len(data))
        first, last = np.searchsorted(bounds, low, "right") - 1, np.searchsorted(bounds, high, "left")
        lengths = np.diff(np.clip(bounds[first:last + 1], low, high))
        out[np.repeat(at[first:last] - bounds[first:last], lengths) + np.arange(low, high)] = data[low:high]


def lay_out(roles: pa.Array, texts: pa.Array, template: Template) -> tuple[pa.Buffer, np.ndarray, np.ndarray]:
    """The bytes of all turns in one buffer, the end of each turn, and the bounds of each text."""
    sources = [text_buffer(template.escape(x.fill_null(""))) for x in (roles, texts)]
    marks = [np.frombuffer(x.encode(), np.uint8) for x in (template.start, template.middle, template.end)]
    lengths = np.empty((len(texts), 5), np.int64)
    for k, mark in enumerate(marks):
        lengths[:, 2 * k] = len(mark)
    for k, (_, bounds) in enumerate(sources):
        lengths[:, 2 * k + 1] = np.diff(bounds)
    ends = np.cumsum(lengths).reshape(lengths.shape)
    at = ends - lengths
    buffer = pa.allocate_buffer(int(ends[-1, -1]) if len(ends) else 0)
    out = np.frombuffer(buffer, np.uint8)
    for k, mark in enumerate(marks):
        out[at[:, 2 * k, None] + np.arange(len(mark))] = mark
    for k, source in enumerate(sources):
        _scatter(out, at[:, 2 * k + 1], *source)
    return buffer, ends[:, -1], np.stack([at[:, 3], ends[:, 3]], axis=1)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """The training text of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; order and ties are those of :func:`in_parts`.  Null roles and texts count
    as empty, and repeated turns are written as often as they occur.  Result: ``conv_id``, ``part`` and ``at_edge`` of
    :func:`in_parts`, the text ``formatted``, and ``loss``, the spans of its UTF-8 bytes that are learned.  A conversation with several parts reads as one text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            lists = batch["turns"]
            rows = lists.flatten()
            roles, texts = pc.struct_field(rows, "role"), pc.struct_field(rows, "text")
            last = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]  # turns up to each part
            buffer, ends, spans = lay_out(roles, texts, template)
            to = np.r_[0, ends][last]  # bytes up to each part
            formatted = pa.StringArray.from_buffers(len(lists), pa.py_buffer(to.astype(np.int32)), buffer)
            learned = pc.equal(roles, template.learned).fill_null(False).to_numpy(zero_copy_only=False)
            spans = (spans - np.repeat(to[:-1], np.diff(last))[:, None])[learned].astype(np.int32)
            loss = pa.ListArray.from_arrays(
                pa.array(np.r_[0, np.cumsum(learned)][last], pa.int32()), pa.StructArray.from_arrays([pa.array(spans[:, 0]), pa.array(spans[:, 1])], fields=list(span)))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["part"], batch["at_edge"], formatted, loss], ["conv_id", "part", "at_edge", "formatted", "loss"])

    parts = in_parts(turns.select("conv_id", "turn", "role", "text"))
    return parts.mapInArrow(write, "conv_id bigint, part bigint, at_edge boolean, formatted string, loss array<struct<start: int, end: int>>")


def read_turns(formatted: str, template: Template = Template()) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    turns = (x.removeprefix(template.start).split(template.middle, 1) for x in formatted.split(template.end)[:-1])
    return [(template.unescape(role), template.unescape(text)) for role, text in turns]


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Proof of the round trip: sizes and digests of what the texts of :func:`format_conversations` hold, one row per conversation.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_chars`` and ``loss_sha256`` cover what is learned.
    """

    def summarise(parts: Iterator[dict]) -> tuple:
        n = chars = learned = 0
        all_turns, loss = hashlib.sha256(), hashlib.sha256()
        for part in parts:
            turns = read_turns(part["formatted"], template)
            all_turns.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
            data = part["formatted"].encode()
            for span in part["loss"]:
                text = template.unescape(data[span["start"]:span["end"]].decode())
                learned += len(text)
                loss.update(text.encode())
            n += len(turns)
            chars += len(part["formatted"])
        return n, all_turns.hexdigest(), learned, loss.hexdigest(), chars

    return fold(formatted, summarise, "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations into a table of the shared folder and read them back from it."""
    spark, path = turns.sparkSession, run_dir(turns.sparkSession, "formatted_conversations")
    format_conversations(turns).write.parquet(path)
    return read_back(spark.read.parquet(path))
