"""Ranked lexical search by Block-Max MaxScore, in exact integer scores.

Documents are cut into segments of a few thousand. A segment keeps, for every term
that a question asks for, its documents and counts in compressed blocks; beside each
block stand the greatest count and the shortest document in it, which bound what any
of its documents can score once the whole table's statistics are known.

For each question, the terms of a segment are ordered by their bounds. Those whose
bounds together stay below the score of the question's last place so far cannot lift
a document into the list alone: only the other, essential terms name candidates.
A candidate that cannot pass with the bound of the block that would hold it goes
before that block is decompressed. Every task keeps its best places per question over
all its segments, and these lists are merged.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.staging import staged
from roadwatch.llm.wordhash import text_slices, word_hashes

_SEPARATORS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

# Documents of a segment, about, and postings of a block.
SEGMENT_DOCS = 8192
BLOCK = 256
# Terms asked for at once: a megabyte goes to every task.
TERMS_AT_ONCE = 100_000

_SEGMENT = (
    "docs binary, lengths binary, terms binary, counts binary, starts binary,"
    " firsts binary, most binary, least binary, blocks array<binary>"
)


def _terms(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Hashes of the terms of texts and the texts' offsets, for a few texts at a time."""
    for rows, data, offsets in text_slices(texts):
        yield rows, *word_hashes(data, offsets, _SEPARATORS)


def _question_terms(questions: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item, term, times``: every term of a question with its repeats."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, terms, ends in _terms(batch.column(1)):
                item = batch.column(0).slice(rows.start, rows.stop - rows.start)
                yield pa.record_batch(
                    [item.take(pa.array(np.repeat(np.arange(len(item)), np.diff(ends)))), pa.array(terms.view(np.int64))],
                    names=["item", "term"],
                )

    texts = questions.select(F.col(id_col).cast("long").alias("item"), F.col(text_col).cast("string").alias("text"))
    found = texts.where("item is not null").distinct().mapInArrow(count, "item long, term long")
    return found.groupBy("item", "term").agg(F.count("*").alias("times"))


class _Builder:
    """Collects documents with their counts of the wanted terms and makes segments of them."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = vocabulary
        self.likely = np.zeros(1 << 20, bool)
        self.likely[vocabulary >> np.uint64(44)] = True
        self.clear()

    def clear(self) -> None:
        self.docs, self.lengths, self.keys, self.times, self.size = [], [], [], [], 0

    def add(self, docs: np.ndarray, terms: np.ndarray, ends: np.ndarray) -> None:
        maybe = np.flatnonzero(self.likely[terms >> np.uint64(44)])
        place = np.searchsorted(self.vocabulary, terms[maybe])
        place[place == len(self.vocabulary)] = 0
        right = self.vocabulary[place] == terms[maybe]
        doc = np.searchsorted(ends, maybe[right], side="right") - 1 + self.size
        keys, times = np.unique((place[right] << 32) | doc, return_counts=True)
        self.keys.append(keys)
        self.times.append(times)
        self.docs.append(docs)
        self.lengths.append(np.diff(ends))
        self.size += len(docs)

    def segment(self) -> pa.RecordBatch:
        """One row with all that was collected, documents in ascending order of their ids."""
        docs, lengths = np.concatenate(self.docs), np.concatenate(self.lengths)
        order = np.argsort(docs, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        keys, times = np.concatenate(self.keys), np.concatenate(self.times)
        keys = (keys >> 32 << 32) | place[keys & 0xFFFFFFFF]
        sort = np.argsort(keys)
        keys, times, lengths = keys[sort], times[sort].astype(np.int64), lengths[order]
        term, doc = keys >> 32, keys & 0xFFFFFFFF
        terms, first, counts = np.unique(term, return_index=True, return_counts=True)
        cuts = [np.arange(a, a + n, BLOCK) for a, n in zip(first.tolist(), counts.tolist())]
        starts = np.concatenate([[0], np.cumsum([len(c) for c in cuts])]).astype(np.int64)
        cuts = np.concatenate(cuts) if cuts else np.zeros(0, np.int64)
        ends = np.append(cuts[1:], len(keys))
        blocks = [
            zlib.compress(np.concatenate([np.diff(doc[a:b], prepend=doc[a]), times[a:b]]).astype(np.int32).tobytes(), 1)
            for a, b in zip(cuts.tolist(), ends.tolist())
        ]
        most = np.maximum.reduceat(times, cuts) if len(cuts) else cuts
        least = np.minimum.reduceat(lengths[doc], cuts) if len(cuts) else cuts
        columns = [docs[order], lengths, terms, counts, starts, doc[cuts], most, least]
        self.clear()
        return pa.record_batch(
            [pa.array([c.astype(np.int64).tobytes()], pa.binary()) for c in columns] + [pa.array([blocks], pa.list_(pa.binary()))],
            names=["docs", "lengths", "terms", "counts", "starts", "firsts", "most", "least", "blocks"],
        )


def _segments(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Segments of all documents with the postings of the terms in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = _Builder(shared.value)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, terms, ends in _terms(batch.column(1)):
                builder.add(ids[rows], terms, ends)
                if builder.size >= SEGMENT_DOCS:
                    yield builder.segment()
        if builder.size:
            yield builder.segment()

    return docs.mapInArrow(build, _SEGMENT)


def _statistics(segments: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents that hold each asked term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(terms, np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for lengths, names, counts in zip(*(batch.column(k).to_pylist() for k in range(3))):
                lengths = np.frombuffer(lengths, np.int64)
                total += [np.count_nonzero(lengths), lengths.sum()]
                found[np.frombuffer(names, np.int64)] += np.frombuffer(counts, np.int64)
        held = np.flatnonzero(found)
        keys, n = np.concatenate([[-2, -1], held]), np.concatenate([total, found[held]])
        yield pa.record_batch([pa.array(keys), pa.array(n)], names=["key", "n"])

    sums = segments.select("lengths", "terms", "counts").mapInArrow(count, "key long, n long")
    sums = sums.groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(terms + 2, np.int64)
    out[sums["key"].to_numpy() + 2] = sums["n"].to_numpy()
    return int(out[0]), int(out[1]), out[2:]


@dataclass
class _Questions:
    """Questions' terms by their places in the vocabulary, with weights; and the table's size."""

    items: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    documents: int
    words: int

    def norm(self, lengths: np.ndarray) -> np.ndarray:
        """What a document's length adds to the divisor of its scores."""
        return 12 * (75 + 25 * lengths * self.documents // max(self.words, 1))


def _part(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * times // (1000 * times + norm)


class _Segment:
    """A segment that decompresses a block when a search first asks for it."""

    def __init__(self, row: dict, questions: _Questions):
        read = {k: np.frombuffer(v, np.int64) for k, v in row.items() if k != "blocks"}
        self.docs, self.starts, self.firsts = read["docs"], read["starts"], read["firsts"]
        self.norm = questions.norm(read["lengths"])
        self.bounds = _part(read["most"], questions.norm(read["least"]))
        self.place = {t: k for k, t in enumerate(read["terms"].tolist())}
        self.packed = row["blocks"]
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what one weight of the term scores in each."""
        if k not in self.open:
            gaps, times = np.frombuffer(zlib.decompress(self.packed[k]), np.int32).astype(np.int64).reshape(2, -1)
            doc = self.firsts[k] + np.cumsum(gaps)
            self.open[k] = doc, _part(times, self.norm[doc])
        return self.open[k]


def _search(segment: _Segment, terms: list[int], weights: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a segment that score ``least`` or more for a question, and their scores."""
    lists = []
    for term, weight in zip(terms, weights):
        k = segment.place.get(term)
        if k is not None and weight:
            a, b = int(segment.starts[k]), int(segment.starts[k + 1])
            lists.append((weight * int(segment.bounds[a:b].max()), weight, a, b))
    lists.sort()
    below = np.cumsum([0] + [x[0] for x in lists]).tolist()
    idle = sum(total < least for total in below[1:])
    score = np.zeros(len(segment.docs), np.int64)
    for _, weight, a, b in lists[idle:]:
        for k in range(a, b):
            doc, part = segment.block(k)
            score[doc] += weight * part
    found = np.flatnonzero(score)
    score = score[found]
    for rest in range(idle - 1, -1, -1):
        _, weight, a, b = lists[rest]
        able = score + below[rest + 1] >= least
        found, score = found[able], score[able]
        block = a + np.searchsorted(segment.firsts[a:b], found, side="right") - 1
        bound = np.where(block >= a, segment.bounds[np.maximum(block, a)], 0)
        able = score + weight * bound + below[rest] >= least
        found, score, block = found[able], score[able], block[able]
        for k in np.unique(block[block >= a]).tolist():
            doc, part = segment.block(k)
            mine = np.flatnonzero(block == k)
            at = np.minimum(np.searchsorted(doc, found[mine]), len(doc) - 1)
            score[mine] += np.where(doc[at] == found[mine], weight * part[at], 0)
    able = score >= max(least, 1)
    return found[able], score[able]


def _best(segments: DataFrame, questions: _Questions, k: int) -> DataFrame:
    """The ``k`` best documents of each question in every task's segments."""
    shared = segments.sparkSession.sparkContext.broadcast(questions)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        asked = [
            (q.terms[a:b].tolist(), q.weights[a:b].tolist()) for a, b in zip(q.ends[:-1].tolist(), q.ends[1:].tolist())
        ]
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(asked)
        for batch in batches:
            for row in range(batch.num_rows):
                segment = _Segment(batch.slice(row, 1).to_pylist()[0], q)
                for item, (terms, weights) in enumerate(asked):
                    docs, scores = best[item]
                    found, score = _search(segment, terms, weights, int(scores[-1]) if len(scores) == k else 0)
                    if len(found):
                        docs, scores = np.concatenate([docs, segment.docs[found]]), np.concatenate([scores, score])
                        order = np.lexsort([docs, -scores])[:k]
                        best[item] = docs[order], scores[order]
        sizes = [len(docs) for docs, _ in best]
        columns = [np.repeat(q.items, sizes), *(np.concatenate([none, *(b[part] for b in best)]) for part in range(2))]
        yield pa.record_batch([pa.array(c) for c in columns], names=["item", "doc", "score"])

    return segments.mapInArrow(search, "item long, doc long, score long")


def ranked_documents(
    docs: DataFrame,
    questions: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` highest-scoring documents for every question: ``item, rank, doc, score``.

    Terms are runs of ASCII letters and digits and of all other than ASCII
    characters; A-Z count as a-z. With N documents that hold a term, L terms in
    them and ``df`` documents that hold a certain one, that term weighs
    ``floor(1000*ln((2N+2)/(2df+1)))``. It adds its weight times
    ``10^9*tf div (1000*tf+12*m)`` for every time that the question has it, ``m``
    being ``75 + 25*n*N div L`` for a document of ``n`` terms. Only scores above 0
    count; equal scores go by ascending id.

    Null and empty texts hold no terms. Rows without an id take no part; rows
    that repeat an id are found on their own.
    Questions without an id or a known term have no rows, and the texts of an id
    that repeats are joined, equal ones once. Questions are asked in groups of
    about ``TERMS_AT_ONCE`` terms, each of which reads the documents once.
    """
    asked = staged(_question_terms(questions, item_col, item_text_col), "question-terms")
    groups = max(1, math.ceil(asked.count() / TERMS_AT_ONCE))
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    texts = texts.where("doc is not null")
    found = None
    for group in range(groups):
        mine = asked.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).orderBy("item").toArrow()
        items, first = np.unique(mine["item"].to_numpy(), return_index=True)
        vocabulary, terms = np.unique(mine["term"].to_numpy().view(np.uint64), return_inverse=True)
        if not len(vocabulary):
            vocabulary = np.zeros(1, np.uint64)
        segments = staged(_segments(texts, vocabulary), "segments")
        documents, words, holding = _statistics(segments, len(vocabulary))
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()])
        weights = weight[terms] * mine["times"].to_numpy()
        group_questions = _Questions(items, np.append(first, len(terms)), terms, weights, documents, words)
        part = _best(segments, group_questions, k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "doc", "score")
