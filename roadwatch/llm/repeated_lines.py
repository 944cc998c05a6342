"""Lines that repeat across documents, with small differences too.

A line is its words: case, ASCII punctuation and white space do not count. Equal
lines are one from the start. Changing a word changes at most two of a line's word
pairs, so of two similar lines' rarest pairs, one more than the allowed changes can
reach, at least one is shared, at nearly the same place. Lines meet by these pairs,
packed into few rows. Those whose words, counted in a few bins, differ too much are
dropped; the rest are verified by their word edit distance. Links make groups, and the
first occurrence in a group stays. Where very many lines share a pair, each is compared
with some of them first, and then only with lines it is not yet connected to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.components import connected_components
from roadwatch.llm.staging import staged
from roadwatch.llm.wordhash import mix, text_slices, word_hashes

# Size of the table that tells rare words from common ones: 8 MB.
RARITY_COUNTS = 1 << 20
# Lines are looked up in a filter of so many bits when they are spelled out: 16 MB.
ASKED_BITS = 1 << 27
# A line's words are counted in so many bins.
BINS = 32
# Word pairs that meet in one task, roughly.
PAIRS_PER_BUCKET = 1_000_000
# So many of the lines that share a word pair are compared with each of them at first.
CLOSE_LINES = 50
# Pairs of lines compared at once; bounds a task's memory.
_COMPARED = 1 << 21
# Where a rare word pair stands. Numbers of words end at MOST; a pair that stands at several places has place MOST.
MOST = 0xFFFF
_PLACE = np.dtype([("pair", "<u4"), ("line", "<i8"), ("words", "<u2"), ("place", "<u2")])
# Words are compared as characters from beyond the basic plane: a million, so that unequal ones rarely meet.
_FIRST_CHARACTER = np.uint64(0x10000)
_CHARACTERS = np.uint64(0x100000)
_PARTS_WORDS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of the lines with words: text, number in it, hash, number of words; and the hashes of all words."""
    starts = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets[:-1][np.diff(offsets) > 0])
    starts = starts[starts < len(data)]
    hashes, ends = word_hashes(data, np.append(starts, len(data)), _PARTS_WORDS)
    filled = np.flatnonzero(np.diff(ends))
    doc = np.searchsorted(offsets, starts, side="right") - 1
    number = np.arange(len(starts)) - np.searchsorted(starts, offsets[doc]) if len(starts) else starts
    count = np.diff(ends)[filled]
    place = np.arange(len(hashes)) - np.repeat(ends[filled], count)
    order = mix(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    line = np.add.reduceat(order, ends[filled]) if len(filled) else order
    return doc[filled], number[filled].astype(np.int32), mix(line).view(np.int64), count, hashes


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.where("doc_id is not null and text is not null")


def line_prints(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0), ``line`` (a hash of its words), ``words``, ``bins`` (their numbers) of lines with words."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, data, offsets in text_slices(batch.column(1)):
                doc, number, line, count, hashes = _lines(data, offsets)
                columns = [pa.array(x) for x in (ids[rows][doc], number, line, count)]
                columns.append(_packed(_binned(hashes, count), np.arange(len(line) + 1) * BINS))
                yield pa.record_batch(columns, names=["doc_id", "line_no", "line", "words", "bins"])

    return _texts(docs, id_col, text_col).mapInArrow(prints, "doc_id long, line_no int, line long, words long, bins binary")


def _packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Byte strings cut out of an array's bytes."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values.tobytes())])


def _binned(hashes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """How many of each line's words fall into each bin, 255 at most."""
    place = np.repeat(np.arange(len(count)) * BINS, count) + (hashes >> np.uint64(8)).astype(np.int64) % BINS
    return np.minimum(np.bincount(place, minlength=len(count) * BINS), 255).astype(np.uint8)


def _word_pairs(hashes: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line's pairs of neighbouring words, its two ends included, and the line of each."""
    ends = np.cumsum(count)
    before, after = np.insert(hashes, ends - count, 0), np.insert(hashes, ends, 0)
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + after), np.repeat(np.arange(len(count)), count + 1)


def _rarity(counts: np.ndarray, hashes: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word pair of the lines, how common its words are, and whether one of them occurs nowhere else."""
    ends = np.cumsum(count)
    often = counts[(hashes % np.uint64(RARITY_COUNTS)).astype(np.int64)].astype(float)
    most = float(counts.max())
    before, after = np.insert(often, ends - count, most), np.insert(often, ends, most)
    return before * after, np.minimum(before, after) <= 1


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(RARITY_COUNTS, np.int64)
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            hashes, _ = word_hashes(data, offsets, _PARTS_WORDS)
            total += np.bincount((hashes % np.uint64(RARITY_COUNTS)).astype(np.int64), minlength=RARITY_COUNTS)
    filled = np.flatnonzero(total)
    yield pa.record_batch([pa.array(filled.astype(np.int32)), pa.array(total[filled])], names=["place", "n"])


def _rarest_pairs(counts: Broadcast, buckets: int, min_words: int, least: float):
    """Each line's rarest word pairs, one more than the allowed changes can reach, packed by bucket."""

    def places(text: tuple) -> tuple[np.ndarray, np.ndarray]:
        _, data, offsets = text
        _, _, line, count, hashes = _lines(data, offsets)
        pairs, owner = _word_pairs(hashes, count)
        place = np.arange(len(pairs)) - (np.cumsum(count + 1) - count - 1)[owner]
        wanted = np.zeros(len(line), bool)
        wanted[np.unique(line, return_index=True)[1]] = True
        wanted = (wanted & (count >= min_words))[owner]
        often, single = _rarity(counts.value, hashes, count)
        pairs, owner, often, single, place = (x[wanted] for x in (pairs, owner, often, single, place))
        # A float's first bits order rarity in steps of an eighth; the pair's own bits settle the rest.
        order = np.argsort((often.view(np.uint64) >> np.uint64(49)) - np.uint64(1023 << 3) << np.uint64(54) | pairs >> np.uint64(10))
        order = order[np.argsort(owner[order].astype(np.min_scalar_type(len(line))), kind="stable")]
        pairs, owner, single, place = (x[order] for x in (pairs, owner, single, place))
        fresh = np.ones(len(pairs) + 1, bool)
        fresh[1:-1] = (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1])
        place = np.where(fresh[1:], np.minimum(place, MOST), MOST)
        pairs, owner, single, place = (x[fresh[:-1]] for x in (pairs, owner, single, place))
        rank = np.arange(len(pairs)) - np.searchsorted(owner, owner)
        # A longer line may differ in more words, but the words it adds take one pair each, not two.
        chosen = rank <= np.floor(2 * (1 - least) * count[owner] + 1e-9)
        # No other line has a pair with a word that occurs once.
        chosen &= ~single
        pairs, owner = pairs[chosen], owner[chosen]
        found = np.empty(len(pairs), _PLACE)
        found["pair"], found["line"], found["place"] = pairs >> np.uint64(32), line[owner], place[chosen]
        found["words"] = np.minimum(count[owner], MOST)
        return found, ((pairs & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.uint16)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [places(text) for text in text_slices(batch.column(0))]
            if parts:
                found, bucket = (np.concatenate(x) for x in zip(*parts))
                order = np.argsort(bucket, kind="stable")
                filled, size = np.unique(bucket, return_counts=True)
                packed = _packed(found[order], np.append(0, np.cumsum(size)) * _PLACE.itemsize)
                yield pa.record_batch([pa.array(filled.astype(np.int32)), packed], names=["bucket", "places"])

    return rarest


def _may_be_similar(x: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Whether the shared pair's places leave room for few enough changed words before and after it."""
    words, place = x["words"].astype(np.int32), x["place"].astype(np.int32)
    most = np.maximum(words[a], words[b])
    before, total = place[a] - place[b], words[a] - words[b]
    moved = np.where(np.maximum(place[a], place[b]) < MOST, np.abs(before) + np.abs(total - before), np.abs(total))
    return (x["line"][a] != x["line"][b]) & ((moved <= np.floor(most * (1 - least) + 1e-9)) | (most == MOST))


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Each pair of lines once, the lesser one first."""
    a, b = np.minimum(a, b), np.maximum(a, b)
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    fresh = np.ones(len(a), bool)
    fresh[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return pa.table({"a": a[fresh], "b": b[fresh]})


def _close_lines(least: float):
    """Pairs of lines that share a word pair; where too many share one, also each of these, as ``a`` alone."""

    def close(table: pa.Table) -> pa.Table:
        found = np.frombuffer(b"".join(table["places"].to_pylist()), _PLACE)
        order = found["pair"].astype(np.int64) << 32 | found["line"] & 0xFFFFFFFF
        found = found[np.argsort(order)]
        # Copies of a line are one.
        changed = [found[name][1:] != found[name][:-1] for name in ("pair", "line", "place")]
        found = found[np.append(True, changed[0] | changed[1] | changed[2])]
        starts = np.flatnonzero(np.append(True, found["pair"][1:] != found["pair"][:-1]))
        size = np.diff(np.append(starts, len(found)))
        size = np.repeat(size, size)
        found, size = found[size > 1], size[size > 1]
        x = {name: np.ascontiguousarray(found[name]) for name in _PLACE.names}
        first, second = [x["line"][:0]], [x["line"][:0]]
        for step in range(1, CLOSE_LINES + 1):
            a = np.flatnonzero(x["pair"][step:] == x["pair"][:-step])
            if not len(a):
                break
            a = a[_may_be_similar(x, a, a + step, least)]
            first.append(x["line"][a])
            second.append(x["line"][a + step])
        crowd = size > CLOSE_LINES + 1
        block = x["pair"][crowd].astype(np.int64) | table["bucket"][0].as_py() << 32
        crowded = {"a": x["line"][crowd], "block": block, "words": x["words"][crowd].astype(np.int32), "place": x["place"][crowd].astype(np.int32)}
        both = pa.concat_tables([_pairs(np.concatenate(first), np.concatenate(second)), pa.table(crowded)], promote_options="default")
        return both.select(["a", "b", "block", "words", "place"])

    return close


def _across_groups(least: float):
    """Pairs of lines that share a word pair, but are in different groups."""

    def across(table: pa.Table) -> pa.Table:
        x = {name: table[name].to_numpy() for name in ("line", "block", "words", "place", "group")}
        order = np.lexsort((x["group"], x["block"]))
        x = {name: values[order] for name, values in x.items()}
        last = np.append(x["block"][1:] != x["block"][:-1], True)
        block_end = np.flatnonzero(last)[np.cumsum(last) - last] + 1
        last |= np.append(x["group"][1:] != x["group"][:-1], True)
        group_end = np.flatnonzero(last)[np.cumsum(last) - last] + 1
        # Each line meets those of the later groups in its block.
        others = block_end - group_end
        part = np.cumsum(others) // _COMPARED
        first, second = [x["line"][:0]], [x["line"][:0]]
        for lines in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
            n = others[lines]
            a = np.repeat(lines, n)
            b = group_end[a] + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
            similar = _may_be_similar(x, a, b, least)
            first.append(x["line"][a[similar]])
            second.append(x["line"][b[similar]])
        return _pairs(np.concatenate(first), np.concatenate(second))

    return across


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Every occurrence of a line after the first of its group.

    Columns: ``doc_id``, ``line_no``, ``kept_doc_id``, ``kept_line_no``, in order of
    ids, then lines. Lines under ``min_words`` words repeat only if their words are
    equal; lines without words never do. Null ids and texts have no lines. For a
    ``min_similarity`` above 2/3, no similar pair is missed.
    """
    prints = staged(line_prints(docs, id_col, text_col), "lines")
    lines = staged(
        prints.groupBy("line").agg(
            F.min(F.struct("doc_id", "line_no")).alias("first"),
            F.count("*").alias("times"),
            F.min("words").alias("words"),
            F.min("bins").alias("bins"),
        ),
        "distinct-lines",
    )
    texts = _texts(docs, id_col, text_col).select("text")
    close = staged(_lines_with_close_ones(texts, min_words, min_similarity), "close-lines")
    likely = close.where("b is not null").select("a", "b").distinct()
    likely = staged(_with_like_bins(likely, lines, min_similarity), "likely-links")
    # One link a line joins most groups; the others are only needed between groups.
    links = staged(_similar(likely.groupBy("b").agg(F.min("a").alias("a")), texts, min_similarity), "line-links")
    groups = connected_components(links)
    crowded = _with_like_bins(_crowded_pairs(close, groups, min_similarity), lines, min_similarity)
    rest = staged(_between_groups(likely, groups).union(crowded).distinct(), "likely-links")
    if not rest.isEmpty():
        groups = connected_components(links.union(_similar(rest, texts, min_similarity)))
    placed = lines.join(groups, lines.line == groups.node, "left").select(
        "line", "first", "times", F.coalesce("component", "line").alias("group")
    )
    kept = placed.groupBy("group").agg(F.min("first").alias("kept"), F.sum("times").alias("n")).where("n > 1")
    repeated = placed.join(kept, "group").select("line", "kept")
    return (
        prints.join(repeated, "line")
        .where(F.struct("doc_id", "line_no") != F.col("kept"))
        .select("doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"))
    )


def without_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their repeated lines."""
    gone = repeated.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line_no").alias("_gone"))
    lines = F.filter(F.split(text_col, "\n"), lambda _, k: ~F.array_contains("_gone", k))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(lines, "\n"))
    return docs.join(gone, F.col(id_col) == F.col("_doc"), "left").withColumn(text_col, text).select(docs.columns)


def _lines_with_close_ones(texts: DataFrame, min_words: int, least: float) -> DataFrame:
    """What ``_close_lines`` finds in all texts."""
    counts = np.zeros(RARITY_COUNTS, np.int64)
    found = texts.mapInArrow(_word_counts, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(counts)
    buckets = min(int(counts.sum() * 2 * (1 - least)) // PAIRS_PER_BUCKET + 1, 1 << 16)
    places = texts.mapInArrow(_rarest_pairs(shared, buckets, min_words, least), "bucket int, places binary")
    return places.groupBy("bucket").applyInArrow(_close_lines(least), "a long, b long, block long, words int, place int")


def _with_like_bins(pairs: DataFrame, lines: DataFrame, least: float) -> DataFrame:
    """The pairs whose words fall into the bins alike; changing a word changes two counts by one."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).astype(np.int16) for name in ("x", "y"))
            apart = np.abs(x - y).reshape(-1, BINS).sum(axis=1)
            edits = np.floor(batch["words"].to_numpy() * (1 - least) + 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(apart <= 2 * edits))

    known = lines.select("line", "words", "bins")
    both = pairs.join(known.toDF("a", "m", "x"), "a").join(known.toDF("b", "n", "y"), "b")
    return both.select("a", "b", F.greatest("m", "n").alias("words"), "x", "y").mapInArrow(alike, "a long, b long")


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs of lines that are not in one group."""
    placed = pairs.join(groups.toDF("a", "c"), "a", "left").join(groups.toDF("b", "d"), "b", "left")
    return placed.where("coalesce(c, a) <> coalesce(d, b)").select("a", "b")


def _crowded_pairs(close: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Pairs of lines of different groups that share a word pair with very many."""
    crowded = close.where("b is null").join(groups, F.col("a") == F.col("node"), "left")
    crowded = crowded.select(F.col("a").alias("line"), "block", "words", "place", F.coalesce("component", "a").alias("group"))
    return crowded.groupBy(F.shiftright("block", 32).alias("bucket")).applyInArrow(_across_groups(least), "a long, b long").distinct()


def _spellings(near: DataFrame, texts: DataFrame) -> DataFrame:
    """``line``, ``spelling``: each near line, and a few others, with one character for every word."""
    bit = F.col("line").bitwiseAND(F.lit(ASKED_BITS - 1))
    asked = near.groupBy(F.shiftright(bit, 6).alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, int(line & 63))")).alias("bits")).toArrow()
    bits = np.zeros(ASKED_BITS >> 6, np.int64)
    bits[asked["place"].to_numpy()] = asked["bits"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                _, _, line, count, hashes = _lines(data, offsets)
                chosen = np.unique(line, return_index=True)[1]
                bit = line[chosen] & (ASKED_BITS - 1)
                chosen = chosen[shared.value[bit >> 6] >> (bit & 63) & 1 == 1]
                characters = (hashes % _CHARACTERS + _FIRST_CHARACTER).astype("<u4")
                ends = np.cumsum(count)
                spellings = [characters[ends[k] - count[k] : ends[k]].tobytes().decode("utf-32-le") for k in chosen]
                yield pa.record_batch([pa.array(line[chosen]), pa.array(spellings, pa.string())], names=["line", "spelling"])

    return texts.mapInArrow(spelled, "line long, spelling string").dropDuplicates(["line"])


def _similar(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs whose words are nearly the same, in order."""
    near = pairs.select(F.explode(F.array("a", "b")).alias("line"))
    spellings = staged(_spellings(near, texts), "line-spellings")
    both = pairs.join(spellings.toDF("a", "x"), "a").join(spellings.toDF("b", "y"), "b")
    edits = f"int(floor(greatest(length(x), length(y)) * {1 - least} + 1e-9D))"
    return both.where(f"levenshtein(x, y, {edits}) >= 0").select("a", "b")
