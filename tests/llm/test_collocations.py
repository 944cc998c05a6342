"""Collocations against a plain count of every phrase, on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadwatch.llm.collocations import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def _expected(rows, min_count, top, covered_percent):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in (1, 2, 3):
                counts[lang].update(tuple(found[k : k + size]) for k in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in candidates.items():
            wider = (b for q, b in candidates.items() if len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:]))
            if any(100 * b >= covered_percent * a for b in wider):
                continue
            cuts = [(1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["new", "York", "city", "the", "of", "état", "Ätna", "a", "İx", "12"]
    texts = []
    for _ in range(150):
        picked = [w for _ in range(rng.randint(1, 30)) for w in rng.choice([["new", "York"], ["new", "York", "city"], *[[w] for w in words]])]
        texts.append("".join(w + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  ", "\r\n"]) for w in picked))
    texts += [None, "", " \t ", "...", "a " * 5000, "no-break space " * 12] + [texts[0]] * 15
    return [([None, "en", "de", "und"][k % 4], t) for k, t in enumerate(texts)]


@pytest.mark.parametrize("min_count,top,covered", [(10, 2000, 50), (3, 7, 90)])
def test_phrases_match_a_plain_count(spark, rows, min_count, top, covered):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    docs = docs.withColumn("key", F.lit(1)).withColumn("score", F.lit("x")).withColumn("n", F.lit(None).cast("int"))
    found = collocations(docs, min_count=min_count, top=top, covered_percent=covered)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == _expected(rows, min_count, top, covered)


def test_counts_beyond_64_bits_stay_exact(spark):
    from roadwatch.llm.collocations import _score

    a, left, right = 3_000_000_017, 5_000_000_029, 4_000_000_007
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(_score("a", "l", "r")).first()
    assert row[0] == 1000000 * a * a // (left * right)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
