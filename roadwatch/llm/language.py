"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased; every character that is not a letter counts as a gap.
Runs of two and three characters that touch a letter are hashed into 65,536
buckets. The model is one matrix of log probabilities, a row per language, that
goes to the executors as a broadcast value and is applied to whole batches of
texts at once. A text whose n-grams are much less likely than those of labelled
texts, even in its best language, is in none of the model's languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
UNDETERMINED = "und"
# A text is unlike its language if its mean log probability is lower than usual by more than
# GAP and UNLIKE standard errors; the errors are large for short texts.
GAP = 2.0
UNLIKE = 4
# Characters that are hashed together; bounds a task's memory.
_SLICE = 1 << 18

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def gram_buckets(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Buckets of all n-grams of consecutive texts: first text's number, buckets, and the text of each."""
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end] or "") <= _SLICE):
            size += len(texts[end] or "")
            end += 1
        yield start, *_hashed([t or "" for t in texts[start:end]])
        start = end


def _hashed(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    # Two gaps around each text keep n-grams from spanning two of them; an n-gram
    # belongs to the text of its last character, whose gaps come after it.
    texts = [t.lower() for t in texts]
    joined = "\n\n" + "\n\n".join(texts) + "\n\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[codes]
    codes = np.where(letter, codes, 0).astype(np.uint32)
    lengths = np.fromiter((len(t) + 2 for t in texts), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts)), lengths)
    pair = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triple = pair[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F) + np.uint32(1)
    two = letter[1:-1] | letter[2:]
    three = letter[1:-1] & (letter[:-2] | letter[2:])
    buckets = np.concatenate([_fold(pair[1:][two]), _fold(triple[three])])
    return buckets, owner[np.concatenate([np.flatnonzero(two), np.flatnonzero(three)])]


def _fold(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (x ^ (x >> np.uint32(16))) & np.uint32(BUCKETS - 1)


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, for each, its log prior and the log probability of every bucket.

    ``usual`` is the mean log probability of an n-gram in each language's texts. Their
    own means differ from it by about ``per_gram`` over the root of a text's n-grams.
    """

    languages: list[str]
    prior: np.ndarray
    log_probability: np.ndarray
    usual: np.ndarray
    per_gram: float = 0.0

    def score(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The likeliest language of each text, its posterior probability, and whether the text is like it.

        A model without languages takes every text with letters as alike.
        """
        total = np.tile(self.prior, (len(texts), 1)) if self.languages else np.zeros((len(texts), 1))
        grams = np.zeros(len(texts), np.int64)
        for start, buckets, owner in gram_buckets(texts):
            size = int(owner.max()) + 1 if len(owner) else 0
            grams[start : start + size] += np.bincount(owner, minlength=size)
            for k in range(len(self.languages)):
                total[start : start + size, k] += np.bincount(owner, self.log_probability[k][buckets], size)
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        known = (grams > 0) & bool(self.languages)
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        alike = grams > 0
        if self.languages:
            many = np.maximum(grams, 1)
            mean = (total[np.arange(len(texts)), best] - self.prior[best]) / many
            alike &= mean >= self.usual[best] - GAP - UNLIKE * self.per_gram / np.sqrt(many)
        return names, np.where(known, share, 0.0), alike


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the model on the whole texts of all labelled rows.

    Rows without a language or text teach nothing. Without any labelled row the model
    knows no language and answers ``und``.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).where(
        "lang is not null"
    )
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS)), np.zeros(0))
    languages = sorted(counts)
    grams = (
        rows.mapInArrow(_count_grams, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    place = {lang: k for k, lang in enumerate(languages)}
    seen = np.zeros((len(languages), BUCKETS))
    row = np.array([place[x] for x in grams["lang"].to_pylist()], np.int64)
    seen[row, grams["bucket"].to_numpy()] = grams["n"].to_numpy()
    smoothed = seen + 0.5
    prior = np.log(np.array([counts[x] for x in languages]) / sum(counts.values()))
    usual, per_gram = _usual_scores(rows, place, seen)
    return LanguageModel(languages, prior, np.log(smoothed / smoothed.sum(axis=1, keepdims=True)), usual, per_gram)


def _usual_scores(rows: DataFrame, place: dict[str, int], seen: np.ndarray) -> tuple[np.ndarray, float]:
    """Mean log probabilities of labelled texts, each by a model that did not see it, and their spread."""
    shared = rows.sparkSession.sparkContext.broadcast(seen)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = shared.value.sum(axis=1)
        found = np.zeros((4, len(place)))
        for batch in batches:
            langs = np.array([place[x] for x in batch.column(0).to_pylist()], np.int64)
            for start, buckets, owner in gram_buckets(batch.column(1).to_pylist()):
                own, times = np.unique(owner * BUCKETS + buckets, return_counts=True)
                text, bucket = own // BUCKETS, own % BUCKETS
                grams = np.bincount(owner)
                lang = langs[start : start + len(grams)]
                others = np.log(np.maximum(shared.value[lang[text], bucket] - times, 0) + 0.5)
                total = np.bincount(text, times * others, len(grams))
                filled = np.flatnonzero(grams)
                mean = total[filled] / grams[filled] - np.log((sizes[lang] - grams + BUCKETS / 2)[filled])
                n = grams[filled]
                for k, values in enumerate((np.ones(len(n)), n, n * mean, n * mean**2)):
                    found[k] += np.bincount(lang[filled], values, len(place))
        yield pa.record_batch([pa.array(np.arange(len(place))), *map(pa.array, found)], names=["lang", *names])

    names = ["texts", "n", "mean", "square"]
    parts = rows.mapInArrow(sums, "lang long, " + ", ".join(f"{c} double" for c in names))
    found = parts.groupBy("lang").agg(*[F.sum(c).alias(c) for c in names]).orderBy("lang").toArrow()
    texts, weight, mean, square = (found[c].to_numpy() for c in names)
    if not texts.sum():
        return np.full(len(place), -np.inf), 0.0
    # A language without such texts has no usual score, and all texts are like it.
    usual = np.where(weight > 0, mean / np.maximum(weight, 1), -np.inf)
    off = square - mean**2 / np.maximum(weight, 1)
    return usual, float(np.sqrt(max(off.sum(), 0.0) / texts.sum()))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for start, buckets, owner in gram_buckets(batch.column(1).to_pylist()):
            here = langs[start:]
            for lang in set(here[: int(owner.max()) + 1 if len(owner) else 0]):
                mine = np.fromiter((x == lang for x in here), bool, len(here))
                total = seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total += np.bincount(buckets[mine[owner]], minlength=BUCKETS)
    for lang, total in seen.items():
        filled = np.flatnonzero(total)
        yield pa.record_batch(
            [pa.array([lang] * len(filled), pa.string()), pa.array(filled.astype(np.int32)), pa.array(total[filled])],
            names=["lang", "bucket", "n"],
        )


def detected(model: LanguageModel, text: Column) -> Column:
    """A struct column ``lang``, ``score``, ``alike`` with the model's answer for each whole text.

    ``alike`` tells whether the text is like labelled ones in that language. Null texts
    and texts without letters get ``und``, a score of 0 and false.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, alike: boolean>")
    def score(texts: pa.Array) -> pa.Array:
        names, scores, alike = shared.value.score(texts.to_pylist())
        columns = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(alike, pa.bool_())]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "alike"])

    return score(text.cast("string"))
