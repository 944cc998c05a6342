"""Token-id files: one Zstandard frame a document, with a shared dictionary and an offset index.

A folder holds ``dictionary/``, trained on the id arrays of a bounded sample, and
``tokens/``, files of segments in ascending document order. A segment is

    magic "TOKSEG01" | dictionary hash u64 | documents u64 | index | frames

where the index has, for each document, its id (i64), token count (i64) and the
end of its frame (u64, counted from the first frame). All numbers are
little-endian; a frame holds the ids as u32. A short document is read by its own
frame alone. Files are written by Spark's committer, so lost executors leave no
half-written ones; a line feed follows each segment.
"""

from __future__ import annotations

import re
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadwatch.llm.pieces import LETTERS_AND_MARKS, PieceMemory, definition_of, loaded
from roadwatch.llm.staging import staged
from roadwatch.llm.wordhash import text_slices

MAGIC = b"TOKSEG01"
HEADER = struct.Struct("<8sQQ")
# Documents and ids of each that the dictionary is trained on, and its size.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_IDS = 2_000
DICTIONARY_BYTES = 1 << 16
# Compressed bytes after which a segment ends, and text bytes a file is planned for.
SEGMENT_BYTES = 1 << 19
FILE_TEXT_BYTES = 16 << 20


# The one letter whose lower case is two characters, a letter and a mark, which may be one
# token with a mark behind it.
_TWO_IN_LOWER_CASE = "İ"
# A stop or comma behind another mark, with which it may be one token.
_STACKED = re.compile(r"(?:[^\w ]|_)[.,]\s")


class IdEncoder:
    """Token ids of texts, for tokenizers that drop white space and never join words over it."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.pieces = PieceMemory(self.encoded)
        self.folds_case = tokenizer.encode("A", add_special_tokens=False).ids == tokenizer.encode("a", add_special_tokens=False).ids

    def encoded(self, piece: str) -> bytes:
        if piece.isascii() and piece.isalpha():  # one word, which needs no normalisation but for its case
            if self.folds_case and not piece.islower():
                return self.pieces[piece.lower()]
            return array("I", [token.id for token in self.tokenizer.model.tokenize(piece)]).tobytes()
        marked = _TWO_IN_LOWER_CASE not in piece and LETTERS_AND_MARKS.fullmatch(piece)
        if marked:
            return self.pieces[marked[1]] + self.pieces[marked[2]]
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        text = text.replace("\n", " ")
        if _TWO_IN_LOWER_CASE not in text and not _STACKED.search(text):  # stops and commas are words of their own, so words with and without are one
            text = text.replace(", ", " , ").replace(". ", " . ")
        return b"".join(map(self.pieces.__getitem__, text.split(" ")))


def dictionary_hash(dictionary: bytes) -> int:
    return zlib.crc32(dictionary) | len(dictionary) << 32


def train_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary for the sampled id arrays; few samples serve as it stand."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all documents and write them to a new ``folder``, ``end_id`` after each.

    A null text is empty and has the end id alone. Rows with equal ids follow one
    another. The tokenizer must drop white space.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(definition_of(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    total = rows.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("size")).first()

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(IdEncoder, definition.value)
        for batch in batches:
            ids = [i[: 4 * SAMPLE_IDS] for i in map(encoder.ids, batch.column(0).to_pylist())]
            yield pa.record_batch([pa.array(ids, pa.binary())], names=["ids"])

    part = F.pmod(F.xxhash64(F.lit("dictionary"), "id"), F.lit(max(total["n"] // SAMPLE_DOCUMENTS, 1))) == 0
    samples = rows.where(part).select(F.substring("text", 1, 8 * SAMPLE_IDS).alias("text"))
    trained = train_dictionary([r["ids"] for r in samples.mapInArrow(sampled, "ids binary").collect()])
    _write_bytes(spark.createDataFrame([(trained,)], "content binary"), f"{folder}/dictionary")
    dictionary = spark.sparkContext.broadcast(trained)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(IdEncoder, definition.value)
        compress = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary.value)).compress
        index, frames, size = [], [], 0
        for batch in batches:
            for part, _, _ in text_slices(batch.column(1)):
                length = part.stop - part.start
                texts = batch.column(1).slice(part.start, length).to_pylist()
                for doc, ids in zip(batch.column(0).slice(part.start, length).to_pylist(), map(encoder.ids, texts)):
                    ids += end
                    frames.append(compress(ids))
                    size += len(frames[-1])
                    index.append((doc if doc is not None else NO_ID, len(ids) // 4, size))
                if size >= SEGMENT_BYTES:
                    yield _segment(dictionary.value, index, frames)
                    index, frames, size = [], [], 0
        if index:
            yield _segment(dictionary.value, index, frames)

    files = max(-(-(total["size"] or 0) // FILE_TEXT_BYTES), spark.sparkContext.defaultParallelism)
    ordered = rows.repartitionByRange(int(files), "id").sortWithinPartitions("id", "text")
    _write_bytes(ordered.mapInArrow(segments, "content binary"), f"{folder}/tokens")


# Stands for a null document id in an index.
NO_ID = -(2**63)


def _segment(dictionary: bytes, index: list[tuple[int, int, int]], frames: list[bytes]) -> pa.RecordBatch:
    head = HEADER.pack(MAGIC, dictionary_hash(dictionary), len(index))
    content = head + np.array(index, "<i8").tobytes() + b"".join(frames)
    return pa.record_batch([pa.array([content], pa.binary())], names=["content"])


def _write_bytes(contents: DataFrame, folder: str) -> None:
    """Write the rows' bytes as they are, a line feed after each, one file per partition."""
    contents.select(F.col("content").cast("string")).write.option("compression", "none").text(folder)


def read_segments(content: bytes) -> Iterator[tuple[int, np.ndarray, memoryview]]:
    """The segments of a file: dictionary hash, index rows (id, tokens, frame end), frames."""
    at = 0
    while at < len(content):
        magic, dictionary, documents = HEADER.unpack_from(content, at)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at += HEADER.size
        index = np.frombuffer(content, "<i8", documents * 3, at).reshape(-1, 3)
        at += index.nbytes
        frames = memoryview(content)[at : at + int(index[-1, 2])]
        yield dictionary, index, frames
        at += len(frames) + 1


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all documents: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids`` (binary, u32)."""
    content = spark.read.format("binaryFile").load(f"{folder}/dictionary").where("length > 0").first()["content"]
    dictionary = spark.sparkContext.broadcast(bytes(content[:-1]))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = zstandard.ZstdCompressionDict(dictionary.value)
        decompress = zstandard.ZstdDecompressor(dict_data=data).decompress
        for batch in batches:
            for path, file in zip(batch.column(0).to_pylist(), batch.column(1)):
                before = 0
                for key, index, frames in read_segments(file.as_buffer().to_pybytes()):
                    if key != dictionary_hash(dictionary.value):
                        raise ValueError(f"{path} was written with another dictionary")
                    ends = index[:, 2].tolist()
                    ids = [decompress(frames[a:b]) for a, b in zip([0, *ends], ends)]
                    starts = before + np.concatenate([[0], np.cumsum(index[:, 1])])
                    before = int(starts[-1])
                    yield pa.record_batch(
                        [
                            pa.array([path] * len(ids), pa.string()),
                            pa.array(index[:, 0], mask=index[:, 0] == NO_ID),
                            pa.array(starts[:-1]),
                            pa.array(index[:, 1]),
                            pa.array(ids, pa.binary()),
                        ],
                        names=["file", "doc_id", "start", "n_tokens", "ids"],
                    )

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [sum(int(i[:, 1].sum()) for _, i, _ in read_segments(f.as_buffer().to_pybytes())) for f in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(tokens, pa.int64())], names=["file", "tokens"])

    files = spark.read.format("binaryFile").load(f"{folder}/tokens").where("length > 0").select("path", "content")
    # Files are numbered in document order; there is one row for each.
    before = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged(files.mapInArrow(sizes, "file string, tokens long"), "token-offsets")
    offsets = offsets.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    found = files.mapInArrow(documents, "file string, doc_id long, start long, n_tokens long, ids binary")
    return found.join(offsets, "file").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
