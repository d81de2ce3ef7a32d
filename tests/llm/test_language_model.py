import math
import random
import re
import zlib
from collections import Counter

import pytest

from carepulse.llm.language_model import PRIOR, language_model_scores

SCHEMA = "doc_id bigint, text string, block int"


def expected(rows, order):
    """Counts in dictionaries and the smoothing formula written out."""
    docs = []
    for doc_id, text, _ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        docs.append((doc_id, zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 10 == 0, [*words, None]))
    counts = Counter()
    for _, held, tokens in docs:
        if not held:
            for n in range(1, order + 1):
                counts.update(tuple(tokens[i:i + n]) for i in range(len(tokens) - n + 1))
    total = sum(c for k, c in counts.items() if len(k) == 1)
    distinct = sum(len(k) == 1 for k in counts)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (total + 0.1 * (distinct + 1))
        return (counts[gram] + PRIOR * chance(gram[1:])) / (counts[gram[:-1]] + PRIOR)

    out = {}
    for doc_id, held, tokens in docs:
        score = sum(math.log10(chance(tuple(tokens[max(0, i - order + 1):i + 1]))) for i in range(len(tokens)))
        out[doc_id] = (held, len(tokens), sum(counts[(w,)] > 0 for w in tokens), total, sum(math.log10(chance((w,))) for w in tokens), score)
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_the_formula(spark, order):
    rnd = random.Random(order)
    words = ["the", "The", "of", "é", "É", "x" * 500] + [f"w{i}" for i in range(80)]
    rows = [(i, " ".join(rnd.choices(words, weights=[30] * 4 + [1] * 82, k=rnd.choice([1, 5, 80, 900]))), 1) for i in range(60)]
    rows += [(None, None, 1), (100, "", 1), (101, " \n", 1), (102, rows[3][1], 1), (103, rows[3][1], 1)]
    got = {r[0]: r[1:] for r in language_model_scores(spark.createDataFrame(rows, SCHEMA).repartition(4), order=order).collect()}
    want = expected(rows, order)
    assert got.keys() == want.keys()
    for k, row in want.items():
        assert got[k][:4] == row[:4]
        assert got[k][4:] == pytest.approx(row[4:], rel=1e-9)


def test_empty_table(spark):
    assert language_model_scores(spark.createDataFrame([], SCHEMA)).count() == 0
