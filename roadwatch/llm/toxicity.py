"""Toxicity by abusive words, misspelled ones too, weighed by their surroundings.

The lexicon is learned from labelled texts: word beginnings that toxic texts hold far
more often than others. Its trie is intersected with Levenshtein automata into one
table of states, which reads all words of a text side by side, one letter a step, and
leaves most of them after a few letters.

What a match means is learned as well, for every entry and kind of match: a near miss
that is an ordinary word of clean texts counts for nothing. The words around a match
raise or lower it, and so do quotation marks: who quotes an insult need not mean it.
A logistic curve over the matches of a text gives its score.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.staging import staged

# Kinds of match, best first: the word begins with the entry; the whole word is within
# the allowed edits of it; the word's beginning is.
EXACT, NEAR, NEAR_START = range(3)
KINDS = 3

SHORTEST, LONGEST = 3, 12
# Lengths of entries from which a word may differ by one edit, its beginning may, and a
# word may by two.
NEAR_FROM, NEAR_START_FROM, TWO_EDITS_FROM = 4, 6, 9

# An entry tells toxic texts from clean ones by this part of what the best one does, at least.
LEAST_GAIN = 0.05

# Words on each side of a match that say how it is meant.
CONTEXT_WORDS = 5
QUOTES = "\"“”„«»‹›"
QUOTED = "\""
# What is known of quotations before any label: toxic and clean texts with a quoted match.
QUOTED_PRIOR = (1.0, 9.0)

_LETTERS_AT_ONCE = 4_000_000


def _letter_table() -> np.ndarray:
    """Which code points are letters or digits."""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


_tables: dict[str, np.ndarray] = {}


def _words(texts: list[str | None]) -> Iterator[tuple[int, int, str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of a few texts at a time.

    Yields the range of texts, their joined lower-case letters as a string and as
    code points, and the start, end and text of every word.
    """
    if "letter" not in _tables:
        _tables["letter"] = _letter_table()
    first = 0
    while first < len(texts):
        held, size = [], 0
        while first + len(held) < len(texts) and (not held or size < _LETTERS_AT_ONCE):
            held.append((texts[first + len(held)] or "").lower())
            size += len(held[-1]) + 1
        joined = "\n".join(held)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = np.concatenate([[False], _tables["letter"][points], [False]])
        start = np.flatnonzero(inside[1:] & ~inside[:-1])
        end = np.flatnonzero(inside[:-1] & ~inside[1:])
        ends = np.cumsum([len(t) + 1 for t in held])
        yield first, first + len(held), joined, points, start, end, np.searchsorted(ends, start, side="right")
        first += len(held)


@dataclass
class Automaton:
    """All words near a lexicon's entries: a table of states by letter classes."""

    letters: np.ndarray
    step: np.ndarray
    entry: np.ndarray
    kind: np.ndarray
    last: np.ndarray

    def classes(self, points: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        return np.where(self.letters[place] == points, place, len(self.letters))

    def matches(self, points: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words that match an entry, with their entries and kinds of match."""
        if len(self.letters) == 0 or len(start) == 0:
            none = np.zeros(0, np.int64)
            return none, none, none
        kinds = self.classes(points)
        final = np.zeros(len(start), np.int64)
        word, state, at = np.arange(len(start)), np.full(len(start), 1), start
        while len(word):
            state = self.step[state, kinds[at]]
            at = at + 1
            done = (at == end[word]) | self.last[state]
            final[word[done]] = state[done]
            word, state, at = word[~done], state[~done], at[~done]
        hit = np.flatnonzero(self.entry[final] >= 0)
        return hit, self.entry[final[hit]], self.kind[final[hit]]


def edits_allowed(entry: str) -> int:
    return 0 if len(entry) < NEAR_FROM else 1 if len(entry) < TWO_EDITS_FROM else 2


def build_automaton(entries: list[str]) -> Automaton:
    """One deterministic automaton for the trie of ``entries`` and the allowed edits of each.

    Its states are sets of places in the trie with the edits spent so far, and the
    best match of a beginning seen yet. State 0 has left the trie; state 1 starts.
    """
    children: list[dict[str, int]] = [{}]
    ending: dict[int, int] = {}
    allowed = [0]
    for k, entry in enumerate(entries):
        node = 0
        for letter in entry:
            allowed[node] = max(allowed[node], edits_allowed(entry))
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
                allowed.append(0)
            node = children[node][letter]
        allowed[node] = max(allowed[node], edits_allowed(entry))
        ending[node] = k

    def closed(places: dict[int, int], seen: tuple[int, int] | None):
        """Adds places reached by leaving out letters of an entry, and notes entries that a word has begun with."""
        queue = list(places.items())
        while queue:
            node, spent = queue.pop()
            for child in children[node].values():
                if spent + 1 <= allowed[child] and places.get(child, 9) > spent + 1:
                    places[child] = spent + 1
                    queue.append((child, spent + 1))
        for node, spent in places.items():
            k = ending.get(node)
            if k is None or spent > edits_allowed(entries[k]):
                continue
            if spent == 0:
                return frozenset(), (EXACT, k)
            if len(entries[k]) >= NEAR_START_FROM and spent == 1:
                seen = min(seen or (NEAR_START, k), (NEAR_START, k))
        return frozenset(places.items()), seen

    def moved(state, letter: str | None):
        places: dict[int, int] = {}
        for node, spent in state[0]:
            if spent + 1 <= allowed[node]:
                places[node] = min(places.get(node, 9), spent + 1)
            for name, child in children[node].items():
                cost = spent + (name != letter)
                if cost <= allowed[child]:
                    places[child] = min(places.get(child, 9), cost)
        return closed(places, state[1])

    letters = sorted({c for e in entries for c in e})
    start = closed({0: 0}, None)
    number = {(frozenset(), None): 0, start: 1}
    states, rows = [(frozenset(), None), start], []
    for state in states:
        if not state[0]:
            rows.append([number[state]] * (len(letters) + 1))
            continue
        near = {name for node, _ in state[0] for name in children[node]}
        other = moved(state, None)
        row = []
        for letter in [*letters, None]:
            following = moved(state, letter) if letter in near else other
            if following not in number:
                number[following] = len(states)
                states.append(following)
            row.append(number[following])
        rows.append(row)

    entry, kind = np.full(len(states), -1), np.zeros(len(states), np.int64)
    for n, (places, seen) in enumerate(states):
        whole = [(spent, ending[node]) for node, spent in places if node in ending and spent <= edits_allowed(entries[ending[node]])]
        best = (NEAR, min(whole)[1]) if whole else seen
        if seen and seen[0] == EXACT:
            best = seen
        if best and n != 1:
            kind[n], entry[n] = best
    return Automaton(
        np.array([ord(c) for c in letters], np.uint32),
        np.array(rows, np.int32),
        entry,
        kind,
        np.array([not places for places, _ in states]),
    )


@dataclass
class ToxicityModel:
    """A lexicon with the weights of its matches and of their surroundings."""

    entries: list[str]
    automaton: Automaton
    weights: np.ndarray
    context: dict[str, float] = field(default_factory=dict)
    curve: np.ndarray = field(default_factory=lambda: np.array([-2.0, 0.0, 0.0, 0.0]))

    def found(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, list[str]]]:
        """Every match: text, entry, kind, and the words around it, with a mark if it is quoted."""
        for first, _, joined, points, start, end, text in _words(texts):
            for word, entry, kind in zip(*(x.tolist() for x in self.automaton.matches(points, start, end))):
                a = max(word - CONTEXT_WORDS, int(np.searchsorted(text, text[word])))
                b = min(word + CONTEXT_WORDS + 1, int(np.searchsorted(text, text[word], side="right")))
                around = [joined[start[k] : end[k]] for k in range(a, b) if k != word]
                before, after = joined[start[a] : start[word]], joined[end[word] : end[b - 1] + 1]
                if sum(c in QUOTES for c in before) % 2 and any(c in QUOTES for c in after):
                    around.append(QUOTED)
                yield first + int(text[word]), entry, kind, around

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: 1, the strongest match, all matches, and their share of the text's words."""
        strongest, total = np.zeros(len(texts)), np.zeros(len(texts))
        for text, entry, kind, around in self.found(texts):
            meant = self.weights[entry, kind] + sum(self.context.get(w, 0.0) for w in set(around))
            strongest[text] = max(strongest[text], meant)
            total[text] += max(meant, 0.0)
        length = np.array([len(t or "") for t in texts])
        return np.column_stack([np.ones(len(texts)), strongest, np.log1p(total), total / (length / 50 + 1)])

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.curve, -30, 30)))


def _beginnings(rows: DataFrame) -> DataFrame:
    """``start, toxic, clean``: texts of either label with a word that begins so."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).to_pylist()
            seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
            for label, text in zip(labels, batch.column(1).to_pylist()):
                words = {joined[a:b] for _, _, joined, _, s, e, _ in _words([text]) for a, b in zip(s.tolist(), e.tolist())}
                for start in {w[:k] for w in words for k in range(SHORTEST, min(len(w), LONGEST) + 1)}:
                    seen[start][1 - label] += 1
            counts = np.array(list(seen.values()), np.int64).reshape(-1, 2)
            yield pa.record_batch(
                [pa.array(list(seen), pa.string()), pa.array(counts[:, 0]), pa.array(counts[:, 1])],
                names=["start", "toxic", "clean"],
            )

    found = rows.mapInArrow(read, "start string, toxic long, clean long")
    return found.groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _lexicon(rows: DataFrame, toxic: int, clean: int, entries: int) -> list[str]:
    """The beginnings whose share of toxic texts is least likely a matter of chance.

    Of beginnings that continue each other only the most telling stays, the longest
    of equal ones.
    """
    total = toxic + clean

    def surprise(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    t, c = F.col("toxic"), F.col("clean")
    both = t + c
    gain = 2 * (
        surprise(t, both * toxic / total)
        + surprise(c, both * clean / total)
        + surprise(toxic - t, (total - both) * toxic / total)
        + surprise(clean - c, (total - both) * clean / total)
    )
    telling = _beginnings(rows).where((t >= 3) & (t * clean > c * toxic * 3)).withColumn("gain", F.round(gain, 6))
    best = telling.where("gain > 12").orderBy(F.desc("gain"), F.desc(F.length("start")), "start").limit(20 * entries)
    found = best.collect()
    chosen: list[str] = []
    for row in found:
        if row.gain < found[0].gain * LEAST_GAIN or len(chosen) == entries:
            break
        if not any(row.start.startswith(x) or x.startswith(row.start) for x in chosen):
            chosen.append(row.start)
    return chosen


def _match_counts(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """Texts of either label with a match: by ``entry`` and ``kind``, or by a ``word`` near one."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            seen = set()
            for text, entry, kind, around in shared.value.found(texts):
                seen.add((text, entry, kind, None))
                seen.update((text, -1, -1, w) for w in around)
            yield pa.record_batch(
                [
                    pa.array([e for _, e, _, _ in seen], pa.int32()),
                    pa.array([k for _, _, k, _ in seen], pa.int32()),
                    pa.array([w for *_, w in seen], pa.string()),
                    pa.array([labels[t] for t, *_ in seen], pa.int32()),
                ],
                names=["entry", "kind", "word", "label"],
            )

    found = rows.mapInArrow(read, "entry int, kind int, word string, label int")
    return found.groupBy("entry", "kind", "word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))


def _log_odds(toxic: float, clean: float) -> float:
    return float(np.log(toxic / clean))


def _fitted_curve(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a slight pull to 0, by Newton's steps."""
    weights = np.zeros(features.shape[1])
    pull = np.diag([1e-3, *[0.1] * (features.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - pull @ weights
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + pull, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    texts: int = 20_000,
    entries: int = 100,
    context: int = 2_000,
) -> ToxicityModel:
    """Fit the model on the texts of about ``texts`` labelled ids.

    The sample is drawn by a hash of the id, so reruns agree; its size bounds what is
    sent to the scan of the texts. Labels other than 0 and 1 and null ids teach
    nothing. An id or text that repeats teaches once, and is toxic if any of its labels
    says so. ``entries`` bounds the lexicon and ``context`` the words around matches
    that are told apart. Without texts of both labels every score is low.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    share = min(1.0, texts / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64(F.lit("toxicity sample"), "id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    read = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = read.join(F.broadcast(drawn), "id").groupBy("text").agg(F.max("label").alias("label"))
    rows = staged(rows.select("label", "text"), "labelled-texts")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    chosen = _lexicon(rows, toxic, clean, entries) if toxic and clean else []
    model = ToxicityModel(chosen, build_automaton(chosen), np.zeros((max(len(chosen), 1), KINDS)))
    if chosen:
        _weigh(model, rows, toxic, clean, context)
        found = _features(rows, model).toArrow()
        features = np.column_stack([found[f"f{k}"].to_numpy() for k in range(4)])
        model.curve = _fitted_curve(features, found["label"].to_numpy())
    return model


def _weigh(model: ToxicityModel, rows: DataFrame, toxic: int, clean: int, context: int) -> None:
    """Set what matches and the words around them say, against texts and matches at large."""
    counts = _match_counts(rows, model)
    base = _log_odds(toxic, clean)
    seen = np.zeros((len(model.entries), KINDS, 2))
    for r in counts.where("word is null").collect():
        seen[r.entry, r.kind] = r.toxic, r.clean
    for entry in range(len(model.entries)):
        exact = (seen[entry, EXACT] + [0.5, 0.5]) / (seen[entry, EXACT].sum() + 1)
        for kind in range(KINDS):
            # A kind of match that was hardly seen is taken for what an exact one means.
            known = seen[entry, kind] + (0.5 if kind == EXACT else 2 * exact)
            model.weights[entry, kind] = max(_log_odds(*known) - base, 0.0)
    matched = seen.sum(axis=(0, 1)) + 1
    common = counts.where("word is not null").orderBy(F.desc(F.col("toxic") + F.col("clean")), "word").limit(context)
    near = {r.word: (r.toxic, r.clean) for r in common.collect()}
    usual = matched / matched.sum()
    for word, (t, c) in near.items():
        model.context[word] = _log_odds(t + 20 * usual[0], c + 20 * usual[1]) - _log_odds(*usual)
    t, c = near.get(QUOTED, (0, 0))
    model.context[QUOTED] = _log_odds(t + QUOTED_PRIOR[0], c + QUOTED_PRIOR[1])


def _features(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = shared.value.features(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), *map(pa.array, features.T)], names=["label", "f0", "f1", "f2", "f3"])

    return rows.mapInArrow(read, "label int, f0 double, f1 double, f2 double, f3 double")


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The score from 0 to 1 of each whole text; null counts as empty, which holds no match."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()))

    return F.arrow_udf(score, "double")(text.cast("string"))
