"""Collocations: phrases whose words keep together, from merged streams of counts.

Words, pairs and triples are counted in one pass each. The counts of pairs are then
read in the order of their first word and again in that of their last word, side
by side with the counts of single words; those of triples in the order of their first
pair and of their last pair, side by side with the counts of pairs. Each reading is a
merge of two sorted tables: it gives a phrase the counts of its parts, and a pair the
counts of the phrases that extend it to the left and right.

A part is at least as frequent as the phrase that holds it. So counts below the least
candidate's go before the merges, and triples are only counted where both pairs may be
frequent, without any effect on the result.

In the streams a word is a 64-bit hash of its language and letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.staging import staged
from roadwatch.llm.wordhash import mix, text_slices, word_hashes

UNDETERMINED = "und"
_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_SEPARATORS = _BREAKS | np.isin(np.arange(256), list(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# Words that a task counts before it hands the counts on; bounds its memory.
_WORDS_AT_ONCE = 1_000_000
# Bits that mark the frequent pairs: 16 MB at any size of the corpus.
_MARKS = 1 << 27
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * _PAIR + second)


class _Words:
    """The words of some texts in order: hashes, places in the bytes, and pieces."""

    def __init__(self, langs: np.ndarray, data: np.ndarray, offsets: np.ndarray):
        plain, ends = word_hashes(data, offsets, _SEPARATORS)
        text = np.repeat(np.arange(len(langs)), np.diff(ends))
        self.lang = langs[text]
        self.hash = mix(plain + self.lang)
        inside = np.concatenate([[False], ~_SEPARATORS[data], [False]])
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        self.start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        self.end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
        self.data = data
        breaks = np.concatenate([[0], np.cumsum(_BREAKS[data])])[self.start]
        self.goes_on = (breaks[1:] == breaks[:-1]) & (text[1:] == text[:-1])


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list[_Words]]:
    """Groups of texts with about ``_WORDS_AT_ONCE`` words, from batches of ``lang_key, text``."""
    held, size = [], 0
    for batch in batches:
        langs = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        for rows, data, offsets in text_slices(batch.column(1)):
            held.append(_Words(langs[rows], data, offsets))
            size += len(held[-1].hash)
            if size >= _WORDS_AT_ONCE:
                yield held
                held, size = [], 0
    if held:
        yield held


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``lang_key, key, word, n``; a language's count of all words has no key and word."""
    for group in _read_words(batches):
        keys, first, n = np.unique(np.concatenate([g.hash for g in group]), return_index=True, return_counts=True)
        before = np.cumsum([0] + [len(g.hash) for g in group])
        for k, g in enumerate(group):
            mine = np.flatnonzero((first >= before[k]) & (first < before[k + 1]))
            at = first[mine] - before[k]
            size = g.end[at] - g.start[at]
            ends = np.concatenate([[0], np.cumsum(size)])
            letters = _LOWER[g.data[np.arange(ends[-1]) + np.repeat(g.start[at] - ends[:-1], size)]]
            words = pa.Array.from_buffers(
                pa.large_string(), len(at), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)]
            )
            yield pa.record_batch(
                [_signed(g.lang[at]), _signed(keys[mine]), words.cast(pa.string()), pa.array(n[mine])],
                names=["lang_key", "key", "word", "n"],
            )
        langs, n = np.unique(np.concatenate([g.lang for g in group]), return_counts=True)
        nothing = pa.nulls(len(langs))
        yield pa.record_batch(
            [_signed(langs), nothing.cast(pa.int64()), nothing.cast(pa.string()), pa.array(n)],
            names=["lang_key", "key", "word", "n"],
        )


def _counted(heads: list[np.ndarray], tails: list[np.ndarray]) -> pa.RecordBatch:
    head, tail = np.concatenate(heads), np.concatenate(tails)
    _, first, n = np.unique(_pair_key(head, tail), return_index=True, return_counts=True)
    return pa.record_batch([_signed(head[first]), _signed(tail[first]), pa.array(n)], names=["head", "tail", "n"])


def _phrase_counts(texts: DataFrame, frequent_pairs: np.ndarray | None) -> DataFrame:
    """Rows ``head, tail, n``: pairs by their two words, or triples by their two pairs.

    Triples are counted where both pairs may be frequent by the marks in ``frequent_pairs``.
    """
    marks = None if frequent_pairs is None else texts.sparkSession.sparkContext.broadcast(frequent_pairs)

    def maybe_frequent(pair: np.ndarray) -> np.ndarray:
        bit = pair & np.uint64(_MARKS - 1)
        return (marks.value[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads, tails, size = [], [], 0
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for rows, data, offsets in text_slices(batch.column(1)):
                words = _Words(langs[rows], data, offsets)
                head, tail, within = words.hash[:-1], words.hash[1:], words.goes_on
                if marks is not None:
                    pair = _pair_key(head, tail)
                    within = within & maybe_frequent(pair)
                    head, tail, within = pair[:-1], pair[1:], within[1:] & within[:-1]
                heads.append(head[within])
                tails.append(tail[within])
                size += len(heads[-1])
                if size >= _WORDS_AT_ONCE:
                    yield _counted(heads, tails)
                    heads, tails, size = [], [], 0
        if size:
            yield _counted(heads, tails)

    return texts.mapInArrow(count, "head long, tail long, n long").groupBy("head", "tail").agg(F.sum("n").alias("a"))


def _marked(pairs: DataFrame) -> np.ndarray:
    """A table of fixed size with one bit set for every pair; a few others share a bit with one."""
    bit = F.col("key").bitwiseAND(F.lit(_MARKS - 1))
    rows = pairs.select(F.shiftright(bit, 6).alias("place"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
    found = rows.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    marks = np.zeros(_MARKS // 64, np.uint64)
    marks[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return marks


def _keys_of_pairs(head: pa.Array, tail: pa.Array) -> pa.Array:
    return _signed(_pair_key(head.to_numpy().view(np.uint64), tail.to_numpy().view(np.uint64)))


def _score(a: str, left: str, right: str) -> Column:
    """Millionths of ``a * a / (left * right)``, rounded down; products have up to 38 digits."""
    wide = "cast({} as decimal(19,0))".format
    return F.expr(f"({wide(a)} * {wide(a)} * 1000000) div ({wide(left)} * {wide(right)})")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = 10,
    top: int = 2000,
    covered_percent: int = 50,
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language that keep together best.

    Texts are split at ``.,;:!?`` and line ends into pieces, and those at blanks
    and tabs into words; A-Z count as a-z. A phrase with ``a`` occurrences within
    pieces, ``min_count`` at least, is cut in two parts with ``l`` and ``r``
    occurrences; the cut with the lowest ``score``, the whole millionths of
    ``a*a/(l*r)``, counts, the first of equal ones. A pair goes if a triple
    that holds it is a candidate and has ``covered_percent`` of its occurrences
    or more.

    Returns ``lang, rank, phrase, a, l, r, n, score``, by score, then ``a``, then
    the phrase's bytes; ``n`` counts the language's words. A null language is
    ``und``, as is one of that name; null and empty texts hold no words, and
    repeated rows count each time. Other columns play no part.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNDETERMINED))
    texts = docs.select(F.xxhash64(lang).alias("lang_key"), F.col(text_col).cast("string").alias("text"))
    languages = docs.select(lang.alias("lang")).distinct().withColumn("lang_key", F.xxhash64("lang"))

    counted = texts.mapInArrow(_count_words, "lang_key long, key long, word string, n long")
    counted = counted.groupBy("lang_key", "key", "word").agg(F.sum("n").alias("n"))
    counted = staged(counted.where(F.col("key").isNull() | (F.col("n") >= min_count)), "word-counts")
    words = counted.where("key is not null")
    totals = counted.where("key is null").select("lang_key", F.col("n").alias("total")).join(languages, "lang_key")

    pairs = staged(_phrase_counts(texts, None).where(F.col("a") >= min_count), "pair-counts")
    pairs = staged(_with_word_counts(pairs, words), "pairs")
    triples = staged(_phrase_counts(texts, _marked(pairs)).where(F.col("a") >= min_count), "triple-counts")
    triples = staged(_with_pair_counts(triples, pairs), "triples")

    wider = triples.select(F.col("head").alias("key"), "a").union(triples.select(F.col("tail").alias("key"), "a"))
    wider = wider.groupBy("key").agg(F.max("a").alias("wider"))
    covered = F.coalesce(F.col("wider") * 100 >= F.col("a") * covered_percent, F.lit(False))
    columns = ["lang_key", "phrase", "a", "l", "r", "score"]
    free = pairs.hint("merge").join(wider, "key", "left").where(~covered)
    free = free.withColumn("phrase", F.concat_ws(" ", "first", "last")).withColumn("score", _score("a", "l", "r"))

    best = Window.partitionBy("lang_key").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.select(*columns).union(triples.select(*columns))
    ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang_key").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )


def _with_word_counts(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs with their words and those words' counts, merged in first-word and last-word order."""
    first = words.select("lang_key", F.col("key").alias("head"), F.col("word").alias("first"), F.col("n").alias("l"))
    last = words.select(F.col("key").alias("tail"), F.col("word").alias("last"), F.col("n").alias("r"))
    merged = pairs.hint("merge").join(first, "head").hint("merge").join(last, "tail")
    return merged.withColumn("key", F.arrow_udf(_keys_of_pairs, "long")("head", "tail"))


def _with_pair_counts(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Triples with the counts of the parts of their weaker cut, merged in first-pair and last-pair order."""
    left = pairs.select(
        "lang_key",
        F.col("key").alias("head"),
        F.concat_ws(" ", "first", "last").alias("start"),
        F.col("l").alias("one"),
        F.col("a").alias("two"),
    )
    right = pairs.select(F.col("key").alias("tail"), "last", F.col("a").alias("last_two"), F.col("r").alias("last_one"))
    merged = triples.hint("merge").join(left, "head").hint("merge").join(right, "tail")
    scored = merged.withColumn("early", _score("a", "one", "last_two")).withColumn("late", _score("a", "two", "last_one"))
    early = F.col("early") <= F.col("late")
    return scored.select(
        "lang_key",
        "head",
        "tail",
        F.concat_ws(" ", "start", "last").alias("phrase"),
        "a",
        F.when(early, F.col("one")).otherwise(F.col("two")).alias("l"),
        F.when(early, F.col("last_two")).otherwise(F.col("last_one")).alias("r"),
        F.least("early", "late").alias("score"),
    )
