"""Near-duplicate documents by HyperMinHash sketches (Yu and Weber, 2017).

A document is the set of its distinct word shingles. Its sketch keeps, for each
of 256 buckets of the hash range, the least hash as a count of leading zeros
plus ten mantissa bits: 16 bits a bucket. Documents with equal sets share one
sketch from then on. Bands of registers are hash keys; each member of a key's
bucket is compared with one member picked as the bucket's hub, first by the
estimated similarity of the sketches, then by the full shingle sets. Where a
bucket still holds documents that are not connected, as those that share a common
passage, the rest of its links are found exactly: two sets that are similar
enough share one of their rarest shingles. So a bucket of any size loses no link,
and no bucket is expanded into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.components import connected_components
from roadwatch.llm.staging import staged
from roadwatch.llm.wordhash import distinct_in_texts, mix, shingle_hashes, text_slices, word_hashes

BUCKETS = 256
MANTISSA_BITS = 10
# Chance to miss a pair exactly at the threshold in every band.
MISS = 1e-6
# Two unrelated least hashes have equal leading-zero counts in 1 of 3 cases.
COLLISION = 1 / (3 * 2**MANTISSA_BITS)

# Size of the table that tells rare shingles from common ones: 8 MB.
RARITY_COUNTS = 1 << 20
# Bit masks that put the ids in different orders when a bucket picks its hub.
HUB_ORDERS = (0, 0x2AAAAAAAAAAAAAAA, 0x1999999999999999, 0x61C3C3C3C3C3C3C3)


def _fill_order() -> np.ndarray:
    """For each bucket, the rank in which it looks at the others when it is empty itself."""
    rng = np.random.default_rng(7)
    order = np.stack([rng.permutation(BUCKETS) for _ in range(BUCKETS)]).astype(np.uint16)
    return order


_FILL = _fill_order()


def registers(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sketches of sets of 64-bit hashes, given sorted: one row of 16-bit registers each.

    An empty bucket takes the register of the first filled one in its own fixed
    order, which keeps the chance that two sketches agree equal to the
    similarity of the sets. An empty set has registers of zero.
    """
    sets = len(offsets) - 1
    out = np.zeros((sets, BUCKETS), np.uint16)
    if not len(values):
        return out
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    bucket = (values >> np.uint64(56)).astype(np.int64)
    first = np.ones(len(values), bool)
    first[1:] = (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1])
    rest = (values[first] << np.uint64(8)) | np.uint64(1)
    zeros = (64 - np.frexp(rest.astype(np.float64))[1]).clip(0, 62).astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    out[owner[first], bucket[first]] = ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16) + 1
    for k in np.flatnonzero((out == 0).any(axis=1) & (np.diff(offsets) > 0)):
        row = out[k]
        filled, empty = np.flatnonzero(row), np.flatnonzero(row == 0)
        row[empty] = row[filled[_FILL[np.ix_(empty, filled)].argmin(axis=1)]]
    return out


def band_layout(threshold: float) -> tuple[int, int]:
    """Registers a band and bands, so that a pair at ``threshold`` is missed with a chance below ``MISS``."""
    for rows in range(8, 0, -1):
        bands = math.ceil(math.log(MISS) / math.log(1 - threshold**rows))
        if rows * bands <= BUCKETS:
            return rows, bands
    raise ValueError(f"no banding of {BUCKETS} registers finds pairs of similarity {threshold}")


def set_sketches(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """One row per document: ``id``, ``n_shingles``, ``set_key`` (128 bits of the set) and ``registers``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column(1)):
                values, ends = distinct_in_texts(*shingle_hashes(*word_hashes(data, offsets), shingle_words))
                key = np.zeros((len(ends) - 1, 2), np.uint64)
                for k, salt in enumerate((0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179)):
                    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(salt)), dtype=np.uint64)])
                    key[:, k] = total[ends[1:]] - total[ends[:-1]]
                yield pa.record_batch(
                    [
                        batch.column(0).slice(rows.start, rows.stop - rows.start),
                        pa.array(np.diff(ends)),
                        pa.array([k.tobytes() for k in key], pa.binary()),
                        pa.array([r.tobytes() for r in registers(values, ends)], pa.binary()),
                    ],
                    names=["id", "n_shingles", "set_key", "registers"],
                )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(sketch, "id long, n_shingles long, set_key binary, registers binary")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    min_percent: int = 80,
) -> DataFrame:
    """Group documents whose shingle sets overlap by ``min_percent`` or more of their union.

    Returns one row per document: ``id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether
    the document is that one). A document with fewer words than a shingle has
    its whole sequence as its one shingle; one without words or text has none
    and is linked with nothing. Repeated rows of an id answer alike; where they
    differ in text, the smallest text stands for the id in comparisons. A null
    id joins no group but that of its equal sets.
    """
    sketches = staged(set_sketches(docs, id_col, text_col, shingle_words), "sketches")
    filled = sketches.where("n_shingles > 0")
    sets = filled.groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.min("registers").alias("registers")
    )
    sets = staged(sets.where("id is not null"), "sets")
    buckets = staged(_shared_buckets(sets, min_percent / 100), "buckets")
    members = staged(_members(buckets, sets, docs, id_col, text_col), "members")

    to_hub = buckets.where("id <> hub").select(F.least("hub", "id").alias("a"), F.greatest("hub", "id").alias("b"))
    links = staged(_confirmed(to_hub.distinct(), members, shingle_words, min_percent), "links")
    groups = connected_components(links)
    rest = _open_pairs(buckets, groups, members, shingle_words, min_percent)
    rest = staged(_confirmed(rest, members, shingle_words, min_percent), "links")
    if not rest.isEmpty():
        groups = connected_components(links.union(rest))

    of_set = (
        sets.join(groups, sets.id == groups.node, "left")
        .select("set_key", F.coalesce("component", "id").alias("component_id"))
    )
    answers = filled.join(of_set, "set_key", "left").select("id", "n_shingles", "component_id")
    empty = sketches.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return answers.union(empty).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def _shared_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Members of every band bucket that holds more than one set, with the bucket's hub.

    Buckets look for their hub in one of a few orders of the ids, so that a
    document in the bounds of a large group meets several members of it.
    """
    rows, bands = band_layout(threshold)
    keys = [
        F.xxhash64(F.lit(k), F.substring("registers", k * rows * 2 + 1, rows * 2)) for k in range(bands)
    ]
    members = sets.select("id", "n", F.explode(F.array(*keys)).alias("bucket"))
    order = F.get(F.array(*map(F.lit, HUB_ORDERS)), F.pmod("bucket", F.lit(len(HUB_ORDERS))).cast("int"))
    hubs = members.groupBy("bucket").agg(
        F.min(F.col("id").bitwiseXOR(order)).bitwiseXOR(order).alias("hub"), F.min("id").alias("low"), F.max("id").alias("high")
    )
    return members.join(hubs.where("low < high").select("bucket", "hub"), "bucket")


def _members(buckets: DataFrame, sets: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Sketch and text of every document that shares a bucket with another."""
    ids = staged(buckets.select("id").distinct(), "members")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.join(ids, "id").groupBy("id").agg(F.min("text").alias("text"))
    return sets.select("id", "n", "registers").join(texts, "id")


def _open_pairs(
    buckets: DataFrame, groups: DataFrame, members: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Pairs still in different groups that may be linked, among members of buckets with pairs not yet compared.

    Every set is put in one order, rare shingles first. Of ``n`` shingles, a
    similar set must share one of the first ``n - ceil(n * min_percent / 100) + 1``,
    and from the first one they share, enough must be left to share.
    Rarity is read from a table of counts of fixed size; shingles that share a
    count only make the order less sharp.
    """
    placed = buckets.where("id <> hub").join(groups, buckets.id == groups.node, "left")
    placed = placed.select("bucket", "id", F.coalesce("component", "id").alias("component"))
    mixed = (
        placed.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("bucket")
    )
    open_ = placed.join(mixed, "bucket").select("id", "component").distinct()
    texts = staged(members.select("id", "n", "text").join(open_, "id"), "open")

    counts = np.zeros(RARITY_COUNTS, np.int64)
    found = texts.select("text").mapInArrow(_shingle_counts(shingle_words), "place int, n long")
    found = found.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    counts = texts.sparkSession.sparkContext.broadcast(counts)

    rare = texts.select("id", "text").mapInArrow(_rarest(counts, shingle_words, min_percent), "id long, shingle long, at long")
    rare = staged(rare.join(texts.select("id", "n", "component"), "id"), "rare")
    a, b = rare.alias("a"), rare.alias("b")
    shared = F.least(F.expr("a.n - a.at"), F.expr("b.n - b.at"))
    enough = shared * (100 + min_percent) >= (F.col("a.n") + F.col("b.n")) * min_percent
    apart = (F.col("a.shingle") == F.col("b.shingle")) & F.expr("a.component < b.component") & enough
    return a.join(b, apart).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def _text_sets(column: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The set of shingle hashes of each text, in ascending order."""
    for _, data, offsets in text_slices(column):
        values, ends = distinct_in_texts(*shingle_hashes(*word_hashes(data, offsets), shingle_words))
        yield from (values[s:e] for s, e in zip(ends[:-1], ends[1:]))


def _shingle_counts(shingle_words: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_COUNTS, np.int64)
        for batch in batches:
            for values in _text_sets(batch.column(0), shingle_words):
                np.add.at(total, (values % np.uint64(RARITY_COUNTS)).astype(np.int64), 1)
        filled = np.flatnonzero(total)
        yield pa.record_batch([pa.array(filled.astype(np.int32)), pa.array(total[filled])], names=["place", "n"])

    return count


def _rarest(counts: Broadcast, shingle_words: int, min_percent: int):
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for values in _text_sets(batch.column(1), shingle_words):
                order = np.argsort(counts.value[(values % np.uint64(RARITY_COUNTS)).astype(np.int64)], kind="stable")
                chosen.append(values[order[: len(values) + (-len(values) * min_percent) // 100 + 1]])
            ids = batch.column(0).to_numpy()[: len(chosen)]
            yield pa.record_batch(
                [
                    pa.array(np.repeat(ids, [len(c) for c in chosen])),
                    pa.array(np.concatenate([np.zeros(0, np.uint64), *chosen]).view(np.int64)),
                    pa.array(np.concatenate([np.zeros(0, np.int64), *(np.arange(len(c)) for c in chosen)])),
                ],
                names=["id", "shingle", "at"],
            )

    return rarest


def _confirmed(pairs: DataFrame, members: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    sketch, text = members.select("id", "n", "registers"), members.select("id", "text")
    both = (
        pairs.join(sketch.toDF("a", "n_a", "registers_a"), "a")
        .join(sketch.toDF("b", "n_b", "registers_b"), "b")
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * min_percent)
    )
    likely = staged(both.mapInArrow(_estimated(min_percent / 100), "a long, b long"), "candidates")
    return (
        likely.join(text.toDF("a", "text_a"), "a")
        .join(text.toDF("b", "text_b"), "b")
        .mapInArrow(_verified(shingle_words, min_percent), "a long, b long")
    )


def _estimated(threshold: float):
    """Keep pairs whose estimated similarity, plus six standard errors, reaches the threshold."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(k) for k, name in enumerate(batch.schema.names)}
            a, b = (
                np.frombuffer(b"".join(columns[f"registers_{s}"].to_pylist()), np.uint16).reshape(-1, BUCKETS)
                for s in "ab"
            )
            equal = (a == b).mean(axis=1)
            estimate = (equal - COLLISION) / (1 - COLLISION)
            smaller = np.minimum(columns["n_a"].to_numpy(), columns["n_b"].to_numpy())
            error = np.sqrt(threshold * (1 - threshold) / np.minimum(smaller, BUCKETS) * 2)
            near = pa.array(estimate + 6 * error >= threshold)
            yield pa.record_batch([columns["a"].filter(near), columns["b"].filter(near)], names=["a", "b"])

    return keep


def _verified(shingle_words: int, min_percent: int):
    """Keep pairs whose full sets meet the threshold, in whole numbers."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(k) for k, name in enumerate(batch.schema.names)}
            near = []
            for x, y in zip(_text_sets(columns["text_a"], shingle_words), _text_sets(columns["text_b"], shingle_words)):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                near.append(100 * shared >= min_percent * (len(x) + len(y) - shared))
            near = pa.array(near, pa.bool_())
            yield pa.record_batch([columns["a"].filter(near), columns["b"].filter(near)], names=["a", "b"])

    return keep
