import random
from functools import partial
from hashlib import sha256

import numpy as np
import pytest

from carepulse.llm import conversation_repair
from carepulse.llm.conversation_repair import repair_report, summary, trace
from carepulse.llm.conversations import in_parts

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Least cost and then least letters, by trying every edit at every place; ``turns`` are (initial, fault)."""
    def better_inserts(best):
        for _ in range(3):
            best = {q: min([x for x in (best[q], best[NEXT[q]] and (best[NEXT[q]][0] + 3, "I" + best[NEXT[q]][1])) if x], default=None) for q in NEXT}
        return best

    best = better_inserts({"": (0, ""), "s": None, "u": None, "a": (0, "")})
    for role, fault in reversed(turns):
        options = {q: [(best[q][0] + 4, "D" + best[q][1])] for q in NEXT}
        if fault not in ("blank", "duplicate"):
            more = 3 * (fault == "truncated")
            for q in NEXT:
                to = best[NEXT[q]]
                options[q].append((to[0] + 3 + more, "R" + to[1]))
                if role == NEXT[q]:
                    options[q].append((to[0] + more, "K" + to[1]))
                if role == "s" and q == "":
                    options[q].append((best["s"][0] + more, "K" + best["s"][1]))
        best = better_inserts({q: min(x) for q, x in options.items()})
    return best[""]


def report(turns):
    """The whole report of one conversation, whose turns are (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    cost, audit = cheapest([(r[:1], f) for (_, r, _), f in zip(turns, faults)])
    out, last, rest = [], "", iter(turns)
    for x in audit:
        _, role, text = next(rest) if x != "I" else (None, None, "")
        if x != "D":
            last = "s" if x == "K" and role[:1] == "s" else NEXT[last]
            out.append(f"{role if x == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{text}")
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256("\n".join(out).encode()).hexdigest()


def test_tables_find_the_cheapest_edits():
    rnd = random.Random(5)
    for n in [*range(9)] * 60 + [200]:
        turns = [(rnd.choice("suaax"), rnd.choice(["", "", "truncated", "blank"])) for _ in range(n)]
        codes = np.array([8 if f == "blank" else "suax".index(r) + 4 * (f == "truncated") for r, f in turns], int)
        assert "".join(trace(codes)) == cheapest(turns)[1]
        vector, place = summary(codes)
        assert place[0, 0] in (0, 1, 2, 3) and vector.shape == (len(place),)


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_reports_equal_brute_force(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(conversation_repair, "in_parts", partial(in_parts, part_bytes=part_bytes))
    rnd = random.Random(6)
    texts = ["Yes.", "No!", "Why? \n", "cut off", "", " \t", " ", "Well.", "x" * 5000]  # invented turns with faults
    table = {c: [(rnd.choice([None, *range(9)]), rnd.choice(["user", "assistant", "assistant", "system", "tool", ""]), rnd.choice(texts) * rnd.choice([1, 1, 2])) for _ in range(rnd.randrange(1, 12))] for c in range(60)}
    table[99] = [(i // 2, ("user", "assistant")[i % 3 % 2], f"{i % 400}{rnd.choice('.. ')}") for i in range(900)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        rows = [(c, *x, "p") for c, own in table.items() for x in own]
        frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, first string").repartition(5)
        expected = spark.createDataFrame([(c,) for c in [*table, 1000]], "conv_id bigint")
        got = {r[0]: r[1:] for r in repair_report(frame, expected).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for conv_id, own in table.items():
        assert got[conv_id] == report(sorted(own, key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))), conv_id
    assert got[1000] == (0, 0, 0, 0, 0, 0, "", sha256().hexdigest()) and len(got) == len(table) + 1


def test_nulls_and_no_rows(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hi.")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    assert [(r.conv_id, r.blank, r.cost, r.audit) for r in repair_report(frame).collect()] == [(None, 1, 7, "DKI")]
    assert repair_report(frame.limit(0), frame.limit(0)).count() == 0
