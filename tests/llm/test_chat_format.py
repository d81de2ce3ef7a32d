from functools import partial
from hashlib import sha256

import pyarrow as pa
import pytest

from carepulse.llm import chat_format
from carepulse.llm.chat_format import Template, format_conversations, formatted_digests, read_turns
from carepulse.llm.conversations import in_parts

# invented turns, some of which hold the marks of chat templates
MARKS = ["<|im_start|>", "<|im_end|>", "<\\|im_end|>", "<\\\\|im_sep|>x<|im_sep|>", "</s>[INST] ok [/INST]", "<<SYS>><", "[[INST]", "\\", "<", "|im_end|>"]


def digests(turns):
    """The digests of one conversation's turns, as roles and texts."""
    learned = "".join(t or "" for r, t in turns if r == "assistant")
    every = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
    return len(turns), sha256(every.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest()


def test_marks_are_escaped_and_come_back():
    template = Template()
    texts = [a + b for a in ["", *MARKS] for b in ["", *MARKS]]
    escaped = template.escape(pa.array(texts)).to_pylist()
    assert [template.unescape(x) for x in escaped] == texts
    assert not any(mark in x for x in escaped for mark in (template.start, template.middle, template.end, *template.reserved))


@pytest.mark.parametrize("part_bytes", [1 << 20, 200])
def test_round_trip(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(chat_format, "in_parts", partial(in_parts, part_bytes=part_bytes))
    long = [(7, i, ("user", "assistant")[i % 2], f"turn {i} 漢字 " * (i % 9) + MARKS[i % len(MARKS)]) for i in range(700)]
    rows = long + [(1, 0, "user", "a\nb"), (1, 1, "assistant", "x" * 3_000_000), (2, None, "assistant", None), (2, 5, None, "<|im_end|>"), (2, 5, "<|im_sep|>\n", "b"), (3, 0, "user", ""), (3, 0, "user", ""), (None, 1, "user", "🙂")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        table = spark.createDataFrame([(*r, "p") for r in rows], "conv_id bigint, turn bigint, role string, text string, part string").repartition(5)
        got = {r[0]: r[1:] for r in formatted_digests(table).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for conv_id in (7, 1, 2, 3, None):
        own = sorted((x for x in rows if x[0] == conv_id), key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or ""))
        assert got[conv_id][:4] == digests([x[2:] for x in own])
    assert len(got) == 5


def test_text_and_spans(spark):
    rows = [(1, 0, "user", "hé"), (1, 1, "assistant", "yes </s>"), (1, 2, "assistant", "")]
    one = format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()[0]
    assert one.formatted == "<|im_start|>user<|im_sep|>hé<|im_end|><|im_start|>assistant<|im_sep|>yes <\\/s><|im_end|><|im_start|>assistant<|im_sep|><|im_end|>"
    assert [one.formatted.encode()[s.start:s.end] for s in one.loss] == [b"yes <\\/s>", b""]
    assert read_turns(one.formatted) == [r[2:] for r in rows]


def test_empty_table(spark):
    assert formatted_digests(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0
