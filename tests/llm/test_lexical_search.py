"""Ranked search against scores worked out for every document, on small made-up rows."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadwatch.llm import lexical_search
from roadwatch.llm.lexical_search import ranked_documents


def _terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def _expected(docs, questions, k):
    counts = [(d, Counter(_terms(t))) for d, t in docs]
    documents = sum(bool(c) for _, c in counts)
    words = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in questions:
        scored = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * documents // max(words, 1)
            score = 0
            for term in _terms(text):
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * m))
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def _rows(seed, n):
    rng = random.Random(seed)
    words = ["the", "of", *("".join(rng.choices("abcdé", k=rng.randint(1, 4))) for _ in range(150))]
    weights = [60, 40, *(1 + 20 / (k + 1) for k in range(150))]
    docs = [" ".join(rng.choices(words, weights, k=rng.choice([1, 5, 30, 200]))) for _ in range(n)]
    docs += [docs[0]] * 40 + [None, "", "...", "The THE the-the", "b " * 3000]
    questions = [" ".join(rng.choices(words, weights, k=rng.randint(1, 12))) for _ in range(25)]
    questions += [None, "", "neverseen", docs[0], "the"]
    ids = rng.sample(range(-500, 5000), len(docs))
    return list(zip(ids, docs)), list(enumerate(questions))


@pytest.mark.parametrize("segment,block,k", [(8192, 256, 20), (64, 4, 3), (50, 16, 20)])
def test_best_documents_match_all_scores(spark, monkeypatch, segment, block, k):
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCS", segment)
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    docs, questions = _rows(k + segment, 600)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(questions, "item_id int, text string")
    table = table.withColumn("score", F.lit("x")).withColumn("item", F.lit(1)).withColumn("rank", F.lit(0))
    found = ranked_documents(table, asked.union(asked.limit(3)), k=k)
    assert found.columns == ["item", "rank", "doc", "score"]
    assert sorted(map(tuple, found.collect())) == _expected(docs, questions, k)


def test_questions_in_several_groups_have_the_same_answers(spark, monkeypatch):
    docs, questions = _rows(1, 100)
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 40)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = ranked_documents(table, spark.createDataFrame(questions, "item_id int, text string"))
    assert sorted(map(tuple, found.collect())) == _expected(docs, questions, 20)


def test_blocks_that_cannot_matter_stay_packed():
    """A segment opens no block of a frequent term for documents that are beaten anyway."""
    import numpy as np
    import pyarrow as pa

    vocabulary = np.sort(np.random.default_rng(1).integers(0, 2**63, 2, dtype=np.uint64))
    builder = lexical_search._Builder(vocabulary)
    terms = np.concatenate([[vocabulary[0]] * (9 if k == 700 else 1) + [vocabulary[1]] * (k % 2000 == 700) for k in range(2000)])
    lengths = [(9 if k == 700 else 1) + (k % 2000 == 700) for k in range(2000)]
    builder.add(np.arange(2000), terms.astype(np.uint64), np.concatenate([[0], np.cumsum(lengths)]))
    row = pa.Table.from_batches([builder.segment()]).to_pylist()[0]
    none = np.zeros(0, np.int64)
    segment = lexical_search._Segment(row, lexical_search._Questions(none, none, none, none, 2000, sum(lengths)))
    found, score = lexical_search._search(segment, [0, 1], [1, 5000], 2_000_000)
    assert found.tolist() == [700] and score[0] > 2_000_000
    assert len(segment.open) == 2 and len(segment.packed) == 9


def test_empty_tables_find_nothing(spark):
    docs, questions = _rows(2, 5)
    some = spark.createDataFrame(docs, "doc_id long, text string")
    asked = spark.createDataFrame(questions, "item_id int, text string")
    assert ranked_documents(some.where("false"), asked).count() == 0
    assert ranked_documents(some, asked.where("false")).count() == 0
