import numpy as np
import tiktoken

from carepulse.llm.byte_bpe import PATTERN, merge, read_ranks, vocabulary_path
from carepulse.llm.packing import CAPACITIES, best_fit, pack_sequences, token_lengths


def test_best_fit_wastes_little():
    lengths = np.minimum(np.random.default_rng(1).lognormal(5.5, 1.2, 20_000).astype(np.int64) + 1, max(CAPACITIES))
    where, capacity = best_fit(lengths)
    filled = np.bincount(where, weights=lengths)
    assert (filled <= capacity).all() and len(filled) == len(capacity)
    smaller = np.array([max([0, *(c for c in CAPACITIES if c < x)]) for x in capacity])
    assert (filled > smaller).all()
    assert lengths.sum() / capacity.sum() > 0.99


def test_every_token_has_one_place(spark):
    texts = [None, "", "one", "漢字かな交じり文" * 900, "a b c " * 5000, " " * 99_999 + "x", "a b\n" * 26_000] + ["x y " * n for n in range(0, 900, 7)] * 3
    docs = spark.createDataFrame([(i if i else None, t, "p") for i, t in enumerate(texts)], "doc_id bigint, text string, part string")
    lengths = {r.doc_id: r.n_tokens for r in token_lengths(docs).collect()}
    with open(vocabulary_path(), "rb") as file:
        library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(file.readlines()), special_tokens={})
    assert lengths == {i if i else None: len(library.encode_ordinary(t or "")) + 1 for i, t in enumerate(texts)}
    rows = pack_sequences(token_lengths(docs)).collect()
    for doc_id, n in lengths.items():
        pieces = sorted((r.start, r.n_tokens) for r in rows if r.doc_id == doc_id)
        assert sum(x[1] for x in pieces) == n and all(a + b == c for (a, b), (c, _) in zip(pieces, [*pieces[1:], (n, 0)]))
    sequences = {}
    for r in rows:
        sequences.setdefault((r.sequence_id, r.capacity), []).append((r.offset, r.n_tokens))
    assert len({s for s, _ in sequences}) == len(sequences)
    for (_, capacity), parts in sequences.items():
        parts.sort()
        ends = [a + b for a, b in parts]
        assert [a for a, _ in parts] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_very_long_white_space(spark):
    docs = spark.createDataFrame([(1, "\n" * 1_500_000 + "x")], "doc_id bigint, text string")
    ranks = read_ranks(open(vocabulary_path(), "rb").readlines())
    assert token_lengths(docs).first().n_tokens == len(merge(b"\n" * 1_499_999, ranks)) + 3


def test_empty_table(spark):
    assert pack_sequences(token_lengths(spark.createDataFrame([], "doc_id bigint, text string"))).count() == 0
