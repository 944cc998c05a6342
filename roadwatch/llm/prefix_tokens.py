"""Exact token counts of every prefix of a text, for byte-level BPE tokenizers.

The encoding of a prefix ends in exactly one token, and it is the only token of
the vocabulary that ends there and can follow the last token of the shorter
prefix. So one pass over a word gives the counts of all its prefixes. A text's
counts are kept as one signed byte per character: the change that it makes. Sums
over them answer how many tokens a cut text has and how much text fits a budget,
without encoding anything again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadwatch.llm.pieces import LETTERS_AND_MARKS, PieceMemory, definition_of, loaded
from roadwatch.llm.wordhash import text_slices

# White space next to a space: the words of such a text are not just one space apart.
_WIDE_GAP = re.compile(r"\s | \s|^ | $")
_WORD_START = re.compile(r"(?<=\S)(?= \S)")
# Contractions whose first two characters alone are two words.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
# Letters below this one take one or two bytes.
LATIN_END = "\u0250"


def _byte_alphabet() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


BYTES = _byte_alphabet()
SPACE = BYTES[0x20]
PAIRS_KEPT = 500_000
# Words that begin alike share the work on so many bytes.
SHARED_START = 7


def _steps(counts: list[int]) -> bytes:
    return bytes([(b - a) & 255 for a, b in zip([0, *counts], counts)])


class PrefixCounter:
    """Changes of the token count at each character, for texts of one tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.vocabulary))
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.follows: dict[tuple[str, str], bool] = {}
        self.starts: dict[str, tuple[list[int], list[str]]] = {}
        self.first = PieceMemory(self.piece_changes)
        self.later = PieceMemory(self.later_changes)

    def changes(self, text: str) -> bytes:
        """One signed byte per character of the text."""
        if _WIDE_GAP.search(text):
            return b"".join(map(self.first.__getitem__, _WORD_START.split(text)))
        head, *rest = text.split(" ")
        return self.first[head] + b"".join(map(self.later.__getitem__, rest))

    def later_changes(self, piece: str) -> bytes:
        """Changes of a piece that follows a space, the space included.

        Pieces fall apart where the tokenizer always parts words: at a single line
        break, and between letters and the marks behind them. Latin words need no
        further look at their characters' classes.
        """
        before, gap, line = piece.partition("\n")
        if gap and before and line and not before[-1].isspace() and not line[0].isspace():
            return self.later[before] + b"\x01" + self.line_changes(line)
        marked = LETTERS_AND_MARKS.fullmatch(piece)
        if marked:
            return self.later[marked[1]] + self.first[marked[2]]
        if piece.isalpha() and max(piece) < LATIN_END:
            return self.latin_changes(piece)
        return self.piece_changes(" " + piece)

    def line_changes(self, line: str) -> bytes:
        """Changes of a piece at the start of a line."""
        marked = LETTERS_AND_MARKS.fullmatch(line)
        return self.first[marked[1]] + self.first[marked[2]] if marked else self.first[line]

    def latin_changes(self, piece: str) -> bytes:
        if piece.isascii():
            return _steps(self.word_counts(SPACE + piece))
        counts, end, at = self.word_counts(SPACE + "".join(BYTES[b] for b in piece.encode())), 0, []
        for character in " " + piece:
            end += 1 if character < "\x80" else 2
            at.append(counts[end - 1])
        return _steps(at)

    def piece_changes(self, piece: str) -> bytes:
        return _steps(self.piece_counts(piece))

    def piece_counts(self, piece: str) -> list[int]:
        """Tokens of each prefix of a piece; a complete special string is one token."""
        counts, start, before = [], 0, 0
        for found in self.special.finditer(piece):
            part = self.plain_counts(piece[start : found.end()])
            length = found.start() - start
            before_special = before + (part[length - 1] if length else 0)
            counts += [before + c for c in part[:-1]] + [before_special + 1]
            start, before = found.end(), before_special + 1
        return counts + [before + c for c in self.plain_counts(piece[start:])]

    def plain_counts(self, text: str) -> list[int]:
        """Tokens of each prefix of a text without special strings."""
        counts, before, gap, before_gap = [], 0, "", 0
        for word, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text) if text else ():
            plain = text[start:end]
            own = self.word_counts(word)
            if len(word) != len(plain):
                ends = np.cumsum([len(c.encode("utf-8", "surrogatepass")) for c in plain])
                own = [own[e - 1] for e in ends.tolist()]
            if plain in _LONG_CONTRACTIONS:
                own[1] = 2
            here = [before + c for c in own]
            if gap and plain[0].isspace():
                # Cut here, the white space is one run; only the next character splits its last one off.
                both = self.tokenizer.pre_tokenizer.pre_tokenize_str(gap + plain[0])
                here[0] = before_gap + sum(self.word_counts(w)[-1] for w, _ in both)
            gap, before_gap = (plain, before) if plain.isspace() else ("", 0)
            before += own[-1]
            counts += here
        return counts

    def word_counts(self, word: str) -> list[int]:
        """Tokens of each prefix of a word in the tokenizer's byte alphabet."""
        if len(word) <= SHARED_START:
            return self.extended([0], [""], word)[0][1:]
        begin = word[:SHARED_START]
        known = self.starts.get(begin)
        if known is None:
            if len(self.starts) >= PAIRS_KEPT:
                self.starts.clear()
            known = self.starts[begin] = self.extended([0], [""], begin)
        return self.extended(known[0][:], known[1][:], word)[0][1:]

    def extended(self, counts: list[int], last: list[str], word: str) -> tuple[list[int], list[str]]:
        """Carry the counts and last tokens of a word's first prefixes on to its end."""
        vocabulary, follows = self.vocabulary, self.follows
        for end in range(len(counts), len(word) + 1):
            low = end - self.longest if end > self.longest else 0
            for start in range(end - 1, low - 1, -1):
                token = word[start:end]
                if token in vocabulary:
                    pair = (last[start], token)
                    if follows[pair] if pair in follows else self.can_follow(*pair):
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
        return counts, last

    def can_follow(self, left: str, token: str) -> bool:
        """Whether the two tokens stay as they are when encoded together."""
        tokens = [t.value for t in self.tokenizer.model.tokenize(left + token)]
        answer = tokens == ([left, token] if left else [token])
        if len(self.follows) < PAIRS_KEPT:
            self.follows[left, token] = answer
        return answer


def prefix_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``token_changes``.

    Counts are those of the tokenizer without added start or end tokens. A null
    text counts as empty. Nothing is truncated.
    """
    definition = docs.sparkSession.sparkContext.broadcast(definition_of(tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = loaded(PrefixCounter, definition.value)
        for batch in batches:
            for rows, _, offsets in text_slices(batch.column(1)):
                texts = batch.column(1).slice(rows.start, rows.stop - rows.start).to_pylist()
                changes = [counter.changes(t) if t else b"" for t in texts]
                totals = [int(np.frombuffer(c, np.int8).sum(dtype=np.int64)) for c in changes]
                yield pa.record_batch(
                    [
                        batch.column(0).slice(rows.start, len(texts)),
                        pa.array(np.diff(offsets)),
                        pa.array(totals, pa.int64()),
                        pa.array(changes, pa.binary()),
                    ],
                    names=["doc_id", "n_bytes", "n_tokens", "token_changes"],
                )

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, token_changes binary")


def tokens_of_prefix(token_changes: Column, characters: Column) -> Column:
    """Tokens of the first so many characters of a text."""

    @F.arrow_udf("long")
    def count(changes: pa.Array, lengths: pa.Array) -> pa.Array:
        pairs = zip(changes, lengths.to_pylist())
        return pa.array([int(_counts(c)[:n].sum(dtype=np.int64)) for c, n in pairs], pa.int64())

    return count(token_changes, characters)


def characters_within(token_changes: Column, budget: int) -> Column:
    """Length of the longest prefix of a text that has at most ``budget`` tokens."""

    @F.arrow_udf("long")
    def longest(changes: pa.Array) -> pa.Array:
        out = []
        for change in changes:
            fits = np.flatnonzero(np.cumsum(_counts(change), dtype=np.int32) <= budget)
            out.append(int(fits[-1]) + 1 if len(fits) else 0)
        return pa.array(out, pa.int64())

    return longest(token_changes)


def _counts(change: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(change.as_buffer() or b"", np.int8)
