"""Toxicity scores: the automaton against plain edit distances, the model on texts it did not see.

All texts and insults are made up for the test.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.llm.toxicity import (
    EXACT,
    NEAR,
    NEAR_START,
    NEAR_START_FROM,
    _words,
    build_automaton,
    edits_allowed,
    toxicity,
    train_toxicity_model,
)

INSULTS = ["blorkhead", "snivelwort", "grubber", "zonk"]


def _edits(entry, word):
    """Edits from ``entry`` to every beginning of ``word``."""
    row = list(range(len(word) + 1))
    for k, a in enumerate(entry, 1):
        last, row = row, [k]
        for j, b in enumerate(word, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return row


def _kind(entries, word):
    starts = {e: _edits(e, word) for e in entries}
    if any(word.startswith(e) for e in entries):
        return EXACT
    if any(row[-1] <= edits_allowed(e) for e, row in starts.items()):
        return NEAR
    if any(len(e) >= NEAR_START_FROM and min(row) <= 1 for e, row in starts.items()):
        return NEAR_START
    return None


def test_automaton_finds_all_words_within_the_allowed_edits():
    rng = random.Random(2)
    entries = ["abcabcabca", "abcb", "bcaab", "cab", "ccabbac"]
    words = ["".join(rng.choices("abcé", [5, 5, 5, 1], k=rng.randint(1, 13))) for _ in range(3000)]
    for word in list(entries):
        for _ in range(200):
            letters = list(word + "".join(rng.choices("abcx", k=rng.choice([0, 0, 2]))))
            for _ in range(rng.randint(0, 2)):
                letters[rng.randrange(len(letters))] = rng.choice(["", "a", "b", "x", "ca"])
            words.append("".join(letters) or "a")
    [(_, _, joined, points, start, end, _)] = _words([" ".join(words)])
    hit, entry, kind = build_automaton(entries).matches(points, start, end)
    found = {words[w]: k for w, k in zip(hit.tolist(), kind.tolist())}
    assert found == {w: _kind(entries, w) for w in words if _kind(entries, w) is not None}
    for w, e in zip(hit.tolist(), entry.tolist()):
        assert min(_edits(entries[e], words[w])) <= max(edits_allowed(entries[e]), 1)


@pytest.fixture(scope="module")
def model(spark):
    return _trained(spark, _labelled(1, 600))


def _trained(spark, rows):
    docs = [(k, text, "x", 1) for k, (text, _, _) in enumerate(rows)]
    labels = [(k, toxic, "x") for k, (_, toxic, _) in enumerate(rows)] + [(None, 1, "x"), (10**6, 1, "x")]
    return train_toxicity_model(
        spark.createDataFrame(docs, "doc_id long, text string, id string, label int"),
        spark.createDataFrame(labels + labels[:9], "doc_id long, toxic int, text string"),
    )


def _labelled(seed, n):
    rng = random.Random(seed)
    plain = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(400)] + ["you", "are", "rubber"]
    rows = []
    for k in range(n):
        words = rng.choices(plain, k=rng.randint(5, 80))
        if k % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "", "s"]))
        rows.append((" ".join(words), int(k % 5 == 0), "x"))
    return rows + [(None, 0, "x"), ("", None, "x"), ("odd label", 7, "x")]


def test_unseen_texts_are_told_apart(spark, model):
    rows = [r for r in _labelled(2, 400) if r[1] in (0, 1)]
    scored = spark.createDataFrame(rows, "text string, toxic int, score string").withColumn("p", toxicity(model, F.col("text")))
    answers = [(r.toxic, r.p) for r in scored.collect()]
    assert all(0 <= p <= 1 for _, p in answers)
    assert np.mean([(p >= 0.5) == t for t, p in answers]) > 0.98


def test_misspelled_insults_count_and_their_look_alikes_do_not(model):
    rest = "mate lora sine tall"
    wrong, plain, known = model.score([f"{rest} blorkhaed snivelw0rt {rest}", f"{rest} rubber rubber {rest}", rest])
    assert wrong > 0.5 > plain
    assert known < 0.1


def test_a_quoted_insult_weighs_less(model):
    meant, quoted = model.score(["sine mate zonk lora tall", 'sine "mate zonk lora" tall'])
    assert quoted < meant


def test_odd_texts_have_a_score(spark, model):
    texts = [None, "", "\n", "zonk", "İ" * 9, "lora " * 200_000 + "grubber", "\U0001f600"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    scores = [r[0] for r in frame.select(toxicity(model, F.col("text"))).collect()]
    assert len(scores) == len(texts) and scores[0] == scores[1] == scores[2] < 0.5 < scores[3]


@pytest.mark.parametrize("rows", [[], [("fine", 0, "")], [("zonk", 1, "")], [("a", None, "")]])
def test_without_both_labels_nothing_is_toxic(spark, rows):
    model = _trained(spark, rows)
    assert model.score(["zonk", None]).max() < 0.5
