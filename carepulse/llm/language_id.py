"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound into one vector: the letters' vectors, rotated by
their place, multiplied.  The sum of all such vectors is a text's profile, the sum over a language's texts is that language's
prototype, and a text speaks the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.words import text_buffer

DIMENSIONS = 1024
LETTERS = 64  # letter vectors; 0 stands between words
SLICE_BYTES = 1 << 20
UNKNOWN = "und"
LEAST_LIKENESS = 0.25  # labelled texts of a language reach 0.5 and more, random letters stay near 0
HELD_OUT = "crc32(coalesce(cast(doc_id as string), '')) % 3 = 1"

_vectors = np.random.default_rng(7).integers(0, 2, (LETTERS, DIMENSIONS)).astype(np.int8) * 2 - 1
_PLACES = [np.roll(_vectors, 2, axis=1), np.roll(_vectors, 1, axis=1), _vectors]
_codes: list[np.ndarray] = []


def _letter_codes() -> np.ndarray:
    """The vector number of each code point: a-z have their own, other letters share the rest, anything else has 0."""
    if not _codes:
        codes = np.zeros(0x110000, np.uint8)
        for i in range(0x110000):
            if (c := chr(i)).isalpha():
                low = ord(c.lower()[0])
                codes[i] = low - 96 if 97 <= low <= 122 else 27 + low % (LETTERS - 27)
        _codes.append(codes)
    return _codes[0]


def _slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of letter codes of about a megabyte with the number of the text each stands in; long texts are spread over several."""
    data, bounds = text_buffer(texts)
    at = 0
    while at < len(data):
        to = min(len(data), at + SLICE_BYTES)
        while to < len(data) and data[to] & 0xC0 == 0x80:
            to += 1
        points = np.frombuffer(data[at:to].tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        heads = np.flatnonzero((data[at:to] & 0xC0) != 0x80) + at
        yield _letter_codes()[points], np.searchsorted(bounds, heads, "right") - 1
        at = to


def _profiles(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts of a slice, how often each has each sequence of three letters, and those sequences' vectors."""
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0  # one gap after each word
    codes, text = codes[keep].astype(np.int64), text[keep]
    whole = text[2:] == text[:-2] if len(text) > 2 else np.zeros(0, bool)
    grams = ((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:])[whole]
    text = text[2:][whole]
    there = np.flatnonzero(np.bincount(grams, minlength=LETTERS**3))
    column = np.zeros(LETTERS**3, np.int64)
    column[there] = np.arange(len(there))
    low, high = (text[0], text[-1] + 1) if len(text) else (0, 0)
    counts = np.bincount((text - low) * len(there) + column[grams], minlength=(high - low) * len(there)).reshape(high - low, len(there))
    a, b, c = there // LETTERS**2, there // LETTERS % LETTERS, there % LETTERS
    return np.arange(low, high), counts.astype(np.float32), (_PLACES[0][a] * _PLACES[1][b] * _PLACES[2][c]).astype(np.float32)


def _has_letter(texts: pa.Array) -> np.ndarray:
    found = np.zeros(len(texts), bool)
    for codes, text in _slices(texts):
        found[text[codes > 0]] = True
    return found


def language_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Prototypes of all languages in ``lang``: the mean profiles of their texts, each taken for one sequence of letters, so that all texts count alike.

    The driver gets one vector per language.
    """
    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for codes, text in _slices(batch["text"]):
                rows, counts, vectors = _profiles(codes, text)
                share = counts / np.maximum(counts.sum(1, keepdims=True), 1)
                for lang in set(langs[rows]):
                    own = share[langs[rows] == lang]
                    sums[lang] = sums.get(lang, 0) + np.append((own.sum(0) @ vectors).astype(np.float64), own.any(1).sum())
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))], ["lang", "vector"])

    sums: dict[str, np.ndarray] = {}
    parts = labelled.filter("lang is not null").select("lang", "text").mapInArrow(bundle, "lang string, vector array<double>")
    merged = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    for r in merged.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("vector")).collect():
        *vector, texts = [x.value for x in r.vector]
        if any(vector):
            sums[r.lang] = np.array(vector) / texts
    return dict(sorted(sums.items()))


def _predict(texts: pa.Array, names: list[str], prototypes: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The language of each text, the cosine with its prototype, and how like that language's texts it is at most."""
    profile, size = np.zeros((len(texts), DIMENSIONS), np.float32), np.zeros(len(texts))
    for codes, text in _slices(texts):
        rows, counts, vectors = _profiles(codes, text)
        profile[rows] += counts @ vectors
        size[rows] += counts.sum(1)
    usual = np.linalg.norm(prototypes, axis=1)  # how far the texts of a language reach along its prototype, on average
    along = profile @ (prototypes / usual[:, None]).T
    cosine = along / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9)
    best = cosine.argmax(1) if len(names) else np.zeros(len(texts), int)
    known = _has_letter(texts) & bool(names)
    score = np.where(known, np.clip(cosine[np.arange(len(texts)), best], 0, 1), 0.0) if len(names) else np.zeros(len(texts))
    size = np.maximum(size, 1)
    # a random sequence of letters reaches 0, give or take 1; three such deviations of the mean are granted
    likeness = np.where(known, (along[np.arange(len(texts)), best] / size + 3 / np.sqrt(size)) / usual[best], 0.0) if len(names) else np.zeros(len(texts))
    return [names[b] if k else UNKNOWN for b, k in zip(best, known)], score.astype(np.float64), likeness.astype(np.float64)


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` as a struct ``row`` with ``lang_pred``, ``score``, the cosine with that language's prototype, 0 to 1, and ``likeness``.

    A null text or one without any letter is ``und`` with score 0, and so is everything if no language was learnt.  Of equally near languages the first by
    name is taken; repeated rows each have their result.  ``likeness`` is 1 for the usual text of the language and near 0 for random letters; a short text gets the benefit of the doubt.
    """
    names, matrix = list(prototypes), np.array(list(prototypes.values()), np.float32).reshape(-1, DIMENSIONS)
    packed = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))

    def identify(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                langs, score, likeness = _predict(batch["text"], names, matrix)
                yield pa.RecordBatch.from_arrays([batch["row"], pa.array(langs, pa.string()), pa.array(score), pa.array(likeness)], ["row", "lang_pred", "score", "likeness"])

    return packed.mapInArrow(identify, packed.drop("text").schema.add("lang_pred", "string").add("score", "double").add("likeness", "double"))


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that ``lang`` names; the rest has no letter, or letters as in none of them, such as keys or encoded data.

    Without a single label in ``lang`` there is no language to tell, and all rows stay.
    """
    prototypes = language_prototypes(docs)
    if not prototypes:
        return docs
    found = identify_languages(docs, prototypes)
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("likeness") >= LEAST_LIKENESS)).select("row.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the labels of two thirds."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang", F.expr(HELD_OUT).alias("held_out"))
    found = identify_languages(docs.select("doc_id", "text", "held_out"), language_prototypes(docs.filter("not held_out")))
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")
