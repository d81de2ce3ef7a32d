"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern, and in each piece the adjacent pair of byte strings with the lowest rank is merged until no pair has
a rank.  Pieces repeat a lot, so the merges are folded over the distinct pieces of a batch only, and each worker remembers a
bounded number of pieces.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

#: How the vocabulary's texts are split before merging: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 300_000
LIBRARY_CHARS = 100_000  # the tokenizer library fails on white space of some hundred thousand characters in a row
_NO_RANK = 1 << 60


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """Ranks of a vocabulary file: base64 of the bytes and the rank on each line."""
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines) if piece}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: always merge the leftmost pair of the lowest rank."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > 200:
        return _merge_long(piece, ranks)
    parts = [piece[i:i + 1] for i in range(len(piece))]
    pairs = [ranks.get(piece[i:i + 2], _NO_RANK) for i in range(len(piece) - 1)]
    while pairs and (least := min(pairs)) < _NO_RANK:
        i = pairs.index(least)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], _NO_RANK)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], _NO_RANK)
    return [ranks[x] for x in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a heap of pairs, for pieces where looking through all pairs each time would take too long."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts at each place; end 0: merged away
    heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, to = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != to:
            continue  # one of the two has changed since
        end[i], end[middle] = to, 0
        if to < n:
            before[to] = i
            if (rank := ranks.get(piece[i:end[to]])) is not None:
                heapq.heappush(heap, (rank, i, end[to]))
        if i and (rank := ranks.get(piece[before[i]:to])) is not None:
            heapq.heappush(heap, (rank, before[i], to))
    return [ranks[piece[i:e]] for i, e in enumerate(end) if e]


class Codec:
    """Encodes and decodes by a table of ranks, and remembers the latest distinct pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.bytes = {rank: piece for piece, rank in ranks.items()}
        self.known: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens are ordinary text."""
        return [x for piece in self._pieces(text) for x in self.known[piece]]

    def count(self, text: str) -> int:
        """How many tokens a text has."""
        return sum(len(self.known[piece]) for piece in self._pieces(text))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))

    def _pieces(self, text: str) -> list[str]:
        pieces = self.split(text)
        new = set(pieces).difference(self.known)
        if new:
            if len(self.known) > REMEMBERED:
                self.known.clear()
                new = set(pieces)
            for piece in new:
                self.known[piece] = merge(piece.encode(), self.ranks)
        return pieces


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _codec(spark: SparkSession, folder: str | None):
    """The ranks as a broadcast: a vocabulary is a fixed table of a megabyte."""
    with open(vocabulary_path(folder), "rb") as file:
        return spark.sparkContext.broadcast(read_ranks(file.readlines()))


def encode_texts(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text; null counts as empty and has none."""
    ranks = _codec(docs.sparkSession, folder)

    def encode(batches):
        codec = Codec(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = pa.array([codec.encode(x.as_py() or "") for x in part["text"]], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def count_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text; null counts as empty and has none.

    Counts need no ids, so the tokenizer library makes them; texts beyond LIBRARY_CHARS are counted by :class:`Codec`.
    """
    ranks = _codec(docs.sparkSession, folder)

    def count(batches):
        codec = Codec(ranks.value)
        encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={}).encode_ordinary
        for batch in batches:
            texts = (x.as_py() or "" for x in batch["text"])
            n = pa.array([len(encode(x)) if len(x) <= LIBRARY_CHARS else codec.count(x) for x in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], n], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_tokens bigint")


def decode_ids(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id`` and the ``text`` of every row of :func:`encode_texts`, as bytes; null ids give empty bytes."""
    ranks = _codec(encoded.sparkSession, folder)

    def decode(batches):
        codec = Codec(ranks.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([codec.decode(x.as_py() or []) for x in batch["ids"]], pa.binary())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text binary")


def round_trip(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Digests of every text's token ids and of what they decode to, to compare tokenizers and prove the round trip."""
    ranks = _codec(docs.sparkSession, folder)

    def digest(batches):
        codec = Codec(ranks.value)
        written = {rank: str(rank) for rank in codec.bytes}
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = codec.encode(text.as_py() or "")
                rows.append((len(ids), hashlib.sha256(" ".join(map(written.__getitem__, ids)).encode()).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            n, of_ids, of_bytes = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return round_trip(spark.read.parquet(f"{root}/documents.parquet"))
