"""Corpus operators against brute force, the tokenizer library and exact round trips, on small made-up rows."""

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roadwatch.llm import components, decontaminate, mixing
from roadwatch.llm.components import connected_components
from roadwatch.llm.language import detected, train_language_model
from roadwatch.llm.near_duplicates import near_duplicates
from roadwatch.llm.neighbours import Settings, nearest_neighbours, neighbour_graph, search_graph
from roadwatch.llm.prefix_tokens import PrefixCounter, characters_within, prefix_tokens, tokens_of_prefix
from roadwatch.llm.repeated_lines import _lines_with_close_ones, repeated_lines, without_lines
from roadwatch.llm.sharding import shuffled_shards
from roadwatch.llm.staging import Rewritten
from roadwatch.llm.token_files import IdEncoder, read_token_files, write_token_files
from roadwatch.llm.url_reputation import ALLOW, BLOCK, host_reputation, judged_pages

DOCS = "doc_id long, text string, lang string, source string, shard string"


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with exact and near copies, null, empty and long ones, and a clashing column."""
    rng = random.Random(3)
    texts = [_words(rng, rng.randint(1, 60)) for _ in range(60)]
    for k in range(25):
        words = texts[k].split()
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), texts[k].upper()]
    texts += [None, "", "  \n\t ", "12 34", _words(rng, 20_000)]
    rows = [(k, t, "en" if k % 2 else None, [None, "a", "B", "é"][k % 4], "old") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def _shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + n]) for k in range(max(len(words) - n + 1, min(len(words), 1)))}


@pytest.mark.parametrize("length,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, length, percent):
    sets = {r.doc_id: _shingles(r.text, length) for r in docs.collect()}
    group = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    got = near_duplicates(docs, shingle_words=length, min_percent=percent).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        k: (len(sets[k]), g, g == k) for k, g in group.items()
    }
    assert len(got) == len(sets)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 130)}}


def test_components_of_random_links_match_a_plain_search(spark):
    rng = random.Random(12)
    links = [(rng.randrange(3_000), rng.randrange(3_000)) for _ in range(1_300)]
    links += [(5_000, k) for k in range(0, 900, 2)] + [(k, 6_000) for k in range(1, 900, 2)]  # a least and a greatest hub
    group = {k: k for link in links for k in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {k: g for k, g in group.items() if k != g} and len(found) == len({r.node for r in found})


def test_rounds_of_components_have_small_plans(spark, monkeypatch):
    joins = []

    class Watched(Rewritten):
        def staged(self, df):
            joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
            return super().staged(df)

    monkeypatch.setattr(components, "Rewritten", Watched)
    links = spark.createDataFrame([(k, k + 1) for k in range(9)], "a long, b long")
    assert {r.component for r in connected_components(links).collect()} == {0}
    assert 0 < max(joins) <= 4


def test_language_of_odd_and_ordinary_texts(spark):
    rng = random.Random(1)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=6)) for _ in range(20))
    rows = [(k, make("abcde") if k % 2 else make("vwxyzé"), "x1" if k % 2 else "x2") for k in range(80)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, make("abcde")), (2, make("VWXYZ")), (3, None), (4, "12 !?"), (5, "")], "k int, text string")
    got = {r.k: r.p for r in asked.select("k", detected(model, F.col("text")).alias("p")).collect()}
    assert [got[k].lang for k in range(1, 6)] == ["x1", "x2", "und", "und", "und"]
    assert got[1].score > 0.9 and got[3].score == 0
    empty = train_language_model(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert empty.score(["abc"])[0] == ["und"]


def test_every_labelled_text_counts_in_a_language(spark):
    n = 45_000
    model = train_language_model(spark.range(n).selectExpr("id doc_id", "'ab' text", "'x' lang"))
    # Each text has five n-grams: three pairs and two triples.
    assert np.exp(model.log_probability.max()) == pytest.approx((n + 0.5) / (5 * n + model.log_probability.size / 2))


def test_texts_unlike_all_labelled_languages_are_dropped(spark):
    # Made-up languages of a few syllables each; one has no labels, and one text is random letters.
    rng = random.Random(6)
    make = lambda parts: " ".join("".join(rng.choices(parts.split(), k=3)) for _ in range(60))
    known, foreign = ("ba de li mo nu ra", "sch ung ein ter ach ost"), "kju vyx wuq zyp fjo"
    rows = [(k, make(known[k % 2]), "xy"[k % 2]) for k in range(60)] + [(60, make(known[0]), None), (61, make(foreign), None)]
    rows += [(62, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=400)), None), (63, "12 34", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == set(range(61))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()} == set(range(63))


def test_shards_are_gapless_and_at_most_one_apart(docs):
    rows = docs.union(docs.limit(5))
    got = shuffled_shards(rows, 7).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == rows.count() and got[0].asDict().keys() == {*docs.columns, "slot"}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {(r.doc_id, r.shard, r.slot) for r in got} == {(r.doc_id, r.shard, r.slot) for r in shuffled_shards(rows, 7).collect()}
    assert shuffled_shards(docs.limit(0), 7).count() == 0


def test_targets_are_capped_and_excess_is_shared_again():
    assert mixing.capped_targets([10, 100, 100], [3, 1, 2], 1.0, 2) == pytest.approx([20, 190 / 3, 380 / 3])
    assert mixing.capped_targets([0, 5], [3, 1], 1.5, 2) == [0, 7.5]


def test_mix_takes_each_source_near_its_target(docs):
    sized = docs.select(F.col("doc_id").alias("id"), "source", mixing.word_count(F.col("text")).alias("size"))
    plan = mixing.plan_mix(sized, shards=4)
    taken = mixing.mixed(sized, plan, id_col="id").select("doc.*").groupBy("id", "source").agg(F.sum("size").alias("n"), F.count("*").alias("times"))
    sizes = {r.id: r.size for r in sized.collect()}
    rows = taken.collect()
    assert max(r.times for r in rows) <= 2
    for source in plan.sources.collect():
        words = sum(r.n for r in rows if r.source == source.source)
        largest = max(sizes[r.doc_id] for r in docs.collect() if r.source == source.source)
        assert abs(words - source.target) <= largest


def test_reparameterised_items_are_found_and_prose_is_not(spark):
    # Made-up questions; the first document asks the first one with other names and numbers.
    item = "yesterday evening Ada drove 12 km to the market and then Ada paid 5 dollars for three ripe melons"
    other = item.replace("Ada", "Max").replace("12", "7").replace("5", "80")
    mixed_up = item.replace("Ada drove", "Max drove")
    rows = [(1, "before that " + other + " and left"), (2, item), (3, mixed_up), (4, "prose about melons and markets"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (8, "short one"), (7, None)], "item_id long, text string")
    found = decontaminate.benchmark_leaks(docs, benchmark)
    assert {(r.doc_id, r.item_id): r.verbatim for r in found.collect()} == {(1, 9): False, (2, 9): True, (3, 9): True}
    assert {r.doc_id for r in decontaminate.without_leaks(docs, found).collect()} == {4, 5, 6}


def _leaks(spark, items, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, benchmark).collect()}


def test_copies_of_items_are_found_in_any_case(spark):
    # Made-up item with commas and names in every window of eight words.
    item = "we saw Ada, of Rome, and Max, of Bonn, near Kiel, where Eve, of Oslo, sold 12 km of rope"
    assert _leaks(spark, [item], [item.upper(), item.lower(), item, "we saw nobody"]) == {(0, 0), (1, 0), (2, 0)}


def test_names_that_begin_sentences_are_slots(spark):
    # Made-up question, asked again with another name and other numbers.
    item = (
        "Ada has 12 red apples at home. Ada gives 3 apples to her friend. "
        "Ada then buys 7 more apples. How many apples are left?"
    )
    other = item.replace("Ada", "Max").replace("12", "31").replace("3 apples", "5 apples").replace("7", "9")
    assert _leaks(spark, [item], [other, "Max has 5 apples."]) == {(0, 0)}


def test_one_odd_slot_does_not_clear_a_long_copy(spark):
    # Made-up question in which one of two equal numbers was changed.
    item = "the first train leaves at 9 and needs two hours to reach the coast while the slow one also leaves at 9 but stops in every village on its way"
    assert _leaks(spark, [item], [item.replace("at 9 but", "at 8 but")]) == {(0, 0)}


def test_short_items_and_number_tables_match_by_value(spark):
    # Made-up arithmetic and a made-up table of numbers.
    items = ["What is 17 times 23?", "3 1 4 1 5 9 2 6 5 3 5 8 9 7 9 3"]
    texts = [f"so {items[0]} he asked", f"digits: {items[1]} and on", "What is 18 times 23?", "2 7 1 8 2 8 1 8 2 8 4 5 9 0 4 5"]
    assert _leaks(spark, items, texts) == {(0, 0), (1, 1)}


def test_items_of_a_few_words_match_whole_documents_only(spark):
    # Made-up answers; the second is a common word.
    texts = ["yes, we saw the green hills", "Yes.", "yes", "in the north", "walk in the north wind"]
    assert _leaks(spark, ["Yes", "In the north", "We saw the green hills"], texts) == {(0, 2), (1, 0), (2, 0), (3, 1)}


def test_every_prefix_has_the_librarys_token_count():
    tokenizer = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    counter = PrefixCounter(tokenizer)
    rng = random.Random(5)
    parts = ["the", "ing", " ", "  ", "\n", "'re", "'s", "'", "é", "日本", "1", ".,", "!!", "<|endoftext|>", "<|end", "\t", "😀", "_"]
    for _ in range(400):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        counts = np.cumsum(np.frombuffer(counter.changes(text), np.int8)).tolist()
        assert counts == [len(tokenizer.encode(text[: k + 1], add_special_tokens=False).ids) for k in range(len(text))]


def test_token_counts_answer_budgets(docs):
    counts = prefix_tokens(docs, _tokenizer("byte_bpe_50k.json")).withColumn("cut", characters_within(F.col("token_changes"), 10))
    counts = counts.withColumn("at_cut", tokens_of_prefix(F.col("token_changes"), F.col("cut")))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    tokenizer = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    for r in counts.collect():
        assert r.n_tokens == len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert r.n_bytes == len(texts[r.doc_id].encode()) and r.at_cut <= 10


def test_token_ids_of_any_text_are_the_library_s():
    tokenizer = Tokenizer.from_file(_tokenizer("word_bpe_49k.json"))
    encoder, rng = IdEncoder(tokenizer), random.Random(8)
    parts = list("aBzİıßÉé12 .,;!_-'<>") + [" ", ", ", ". ", "\n", "\u0307", "\u0301", "TATİLİ", "the", "中", "\U0001f600", "ǅ", "\u00a0", "\t"]
    texts = ["YAZ TATİLİ, ve", "İ.", "İ, İ. i\u0307, x"] + ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(30_000)]
    for text in texts:
        assert np.frombuffer(encoder.ids(text), np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_pipeline_keeps_columns_of_any_name(spark, scratch):
    rng = random.Random(6)
    rows = [(k, _words(rng, 40), "en", "ab"[k % 2], *"uvwxyz") for k in range(60)]
    names = ["first", "last", "pass", "mix_shard", "draw", "doc"]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, rows[7][1])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    shards = corpus_pipeline.run(spark, scratch)
    assert shards.columns == [*docs.columns, "shard", "slot"]
    found = shards.collect()
    assert found and all(tuple(r)[:10] == rows[r.doc_id] for r in found)
    assert 7 not in {r.doc_id for r in found}


def test_token_files_round_trip(spark, docs, scratch):
    write_token_files(docs, f"{scratch}/out", _tokenizer("word_bpe_49k.json"), end_id=1)
    got = read_token_files(spark, f"{scratch}/out").orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(_tokenizer("word_bpe_49k.json")), 0
    for r, doc in zip(got, docs.orderBy("doc_id").collect(), strict=True):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.start, r.n_tokens) == (doc.doc_id, start, len(ids))
        assert zlib.crc32(r.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.standard_normal((300, 8))]
    vectors[10:40] = [vectors[10]] * 30
    vectors += [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id % 10 = 0"), k=5)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got.collect()}
    for q in range(0, 300, 10):
        d = np.linalg.norm(np.array(vectors[:300]) - np.array(vectors[q]), axis=1)
        d[q] = np.inf
        best = sorted(range(300), key=lambda k: (d[k], k))[:5]
        assert [found[q, k + 1][0] for k in range(5)] == best
        assert [found[q, k + 1][1] for k in range(5)] == pytest.approx(d[best].tolist())
    assert len(found) == 150


def test_descent_finds_neighbours_that_sort_orders_miss(spark):
    class Small(Settings):
        neighbours, linked_back, orders, block = 10, 10, 2, 16  # one order alone has no links between blocks

    class Unimproved(Small):
        settled = 1

    vectors = np.random.default_rng(5).standard_normal((2_000, 8))
    nodes = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "id long, vector array<double>")
    d = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    np.fill_diagonal(d, np.inf)
    best = np.argsort(d, axis=1)[:, :10]

    def recall(settings):
        graph = {r.id: [x.id for x in r.near] for r in neighbour_graph(nodes, settings).collect()}
        assert len(graph) == 2_000 and all(len(set(near)) == 10 and k not in near for k, near in graph.items())
        return np.mean([len(set(graph[k]) & set(best[k])) / 10 for k in graph])

    assert recall(Unimproved) < 0.5 and recall(Small) > 0.9


def test_a_row_stored_twice_is_one_neighbour(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [1.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id = 0"), k=3).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(1, 1, 1.0), (2, 2, 3.0)]


def test_a_search_goes_on_until_no_nearer_nodes_turn_up(spark):
    class Narrow(Settings):
        pool, steps, width, entries = 4, 1, 1, 1

    nodes = spark.createDataFrame([(k, [float(k)]) for k in range(24)], "id long, vector array<double>").coalesce(1)
    graph = nodes.select("id", F.array(F.struct(F.lit(1.0).alias("d"), (F.col("id") + 1).alias("id"))).alias("near")).where("id < 23")
    asked = spark.createDataFrame([(100, [-1.0], None), (101, [24.0], None)], "query_id long, vector array<double>, node long")
    found = search_graph(graph, nodes, asked.coalesce(1), Narrow, nearest=1).groupBy("query_id").agg(F.min("d").alias("d"))
    assert {r.query_id: r.d for r in found.collect()} == {100: 1.0, 101: 1.0}


def test_repeated_lines_go_and_first_ones_stay(spark):
    rng = random.Random(8)
    line = _words(rng, 60)
    near = line.replace(line.split()[30], line.split()[30] + "x")
    rows = [(1, f"{line}\nalone here"), (2, f"own words\n{line.upper()}!\n\n"), (3, "own, words"), (4, None), (5, ""), (6, near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_lines(docs)
    got = {(r.doc_id, r.line_no): (r.kept_doc_id, r.kept_line_no) for r in found.collect()}
    assert got == {(2, 1): (1, 0), (3, 0): (2, 0), (6, 0): (1, 0)}
    left = {r.doc_id: r.text for r in without_lines(docs, found).collect()}
    assert left[1] == rows[0][1] and left[2] == "own words\n\n" and left[3] == "" and left[4] is None


def _word_edits(x, y):
    """Words to insert, delete or replace to turn one list into the other."""
    row = list(range(len(y) + 1))
    for k, word in enumerate(x, 1):
        above, row = row, [k]
        for j, other in enumerate(y):
            row.append(min(above[j + 1] + 1, row[j] + 1, above[j] + (word != other)))
    return row[-1]


def test_similar_lines_of_any_length_are_found(spark):
    rng, lines = random.Random(4), []
    for n in range(5, 41):
        words = _words(rng, n).split()
        lines.append(words)
        for edits in (1, n // 5, n // 5 + 1):
            other = list(words)
            for k in rng.sample(range(n), edits):
                other[k] = "changed" + str(rng.random())[2:]
            lines.append(other)
        lines.append(words[: n // 2] + ["added"] + words[n // 2 :])
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id: r.kept_doc_id for r in repeated_lines(docs).collect()}
    assert got == _kept_lines(lines)


def _kept_lines(lines):
    """The first line of its group for each other one, by comparing all pairs."""
    group = list(range(len(lines)))
    for a, b in combinations(range(len(lines)), 2):
        x, y = lines[a], lines[b]
        longest = max(len(x), len(y))
        if 5 * abs(len(x) - len(y)) <= longest and 5 * _word_edits(x, y) <= longest:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {k: g for k, g in enumerate(group) if k != g}


def test_similar_lines_are_found_among_many_that_share_a_phrase(spark, monkeypatch):
    monkeypatch.setattr("roadwatch.llm.repeated_lines.CLOSE_LINES", 2)
    rng, lines = random.Random(6), []
    for _ in range(60):
        words = [*rng.choices("abcdefghijkl", k=4), "rare", "phrase", *rng.choices("abcdefghijkl", k=4)]
        other = list(words)
        other[rng.choice((0, 1, 8, 9))] = "m"
        lines += [words, other]
    rng.shuffle(lines)
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id: r.kept_doc_id for r in repeated_lines(docs).collect()}
    assert got == _kept_lines(lines)


def test_lines_without_similar_ones_are_not_compared(spark):
    rng = random.Random(7)
    texts = ["\n".join(_words(rng, 30) for _ in range(20)) for _ in range(20)]
    near = texts[0].split("\n")[3].split()
    near[7] = "changed"
    docs = spark.createDataFrame([(t,) for t in [*texts, " ".join(near)]], "text string")
    assert _lines_with_close_ones(docs, 5, 0.8).count() == 1


def test_rules_and_reputation_of_hosts(spark):
    rates = (("a.bad.com", 60, 60), ("b.bad.com", 2, 2), ("good.org", 80, 0), ("new.good.org", 0, 0))
    rows = [(f"http://{h}/p", int(k < bad)) for h, n, bad in rates for k in range(n)]
    rows += [("HTTPS://New.Good.org/x?y", None), ("http://good.org/no/1", None), (None, 1), ("plain", None)]
    pages = spark.createDataFrame(rows, "url string, bad int")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged_pages(pages, {"org/no/": BLOCK, "good.org/": ALLOW}).collect()}
    assert got["http://a.bad.com/p"] == ("a.bad.com", "/p", None, BLOCK)
    assert got["http://good.org/no/1"] == ("good.org", "/no/1", "good.org/", ALLOW)
    assert got["HTTPS://New.Good.org/x?y"] == ("new.good.org", "/x", "good.org/", ALLOW)
    assert got[None] == ("", "", None, ALLOW) and got["plain"] == ("", "", None, ALLOW)
    assert host_reputation(pages.limit(0).select(F.col("url").alias("host"), "bad")).count() == 0


def test_reputation_matches_a_plain_computation(spark):
    rng = random.Random(9)
    domains = {f"{name}.{suffix}": suffix for name in ("aa", "bb", "cc") for suffix in ("com", "co.uk", "org.uk", "uk")}
    above = {f"h{k}.{d}": (d, s) for d, s in domains.items() for k in range(4)} | {"10.0.0.7": ("10.0.0.7", "7")}
    rows = [(h, int(rng.random() < len(d) / 12)) for h, (d, _) in above.items() for _ in range(rng.randint(0, 30))]
    counts = {h: (sum(x == h for x, _ in rows), sum(b for x, b in rows if x == h)) for h in above}

    def summed(counts, parent):
        groups = {}
        for name, (n, k) in counts.items():
            m, j = groups.get(parent[name], (0, 0))
            groups[parent[name]] = (m + n, j + k)
        return groups

    def shrunk(counts, prior):
        excess = sum((k - n * prior[g]) ** 2 - n * prior[g] * (1 - prior[g]) for g, (n, k) in counts.items())
        between = excess / sum(n * (n - 1) * prior[g] * (1 - prior[g]) for g, (n, k) in counts.items())
        strength = 1 / min(max(between, 1e-3), 0.999) - 1
        return {g: (k + strength * prior[g]) / (n + strength) for g, (n, k) in counts.items()}

    to_domain, to_suffix = {h: d for h, (d, _) in above.items()}, {d: s for d, s in above.values()}
    by_domain = summed(counts, to_domain)
    by_suffix = summed(by_domain, to_suffix)
    overall = (sum(b for _, b in rows) + 0.5) / (len(rows) + 1)
    suffixes = shrunk(by_suffix, dict.fromkeys(by_suffix, overall))
    domains = shrunk(by_domain, {d: suffixes[to_suffix[d]] for d in by_domain})
    hosts = shrunk(counts, {h: domains[to_domain[h]] for h in counts})
    table = spark.createDataFrame(rows + [(h, None) for h in above], "host string, bad int")
    got = {r.host: (r.labelled, r.rate) for r in host_reputation(table).collect()}
    assert {h: n for h, (n, _) in got.items()} == {h: n for h, (n, _) in counts.items()}
    assert {h: rate for h, (_, rate) in got.items()} == pytest.approx(hosts)


def test_all_ports_of_a_host_share_its_reputation(spark):
    rows = [("http://bad.com:8080/p", 1)] * 40 + [("http://good.org/p", 0)] * 40 + [("http://bad.com/q", None)]
    got = judged_pages(spark.createDataFrame(rows, "url string, bad int"), {}).distinct().collect()
    assert {(r.host, r.verdict) for r in got} == {("bad.com:8080", BLOCK), ("good.org", ALLOW), ("bad.com", BLOCK)}


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(none).count() == 0
    assert repeated_lines(none).count() == 0
    assert decontaminate.benchmark_leaks(none, benchmark).count() == 0
    assert prefix_tokens(none, _tokenizer("byte_bpe_50k.json")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(vectors, vectors).count() == 0
    sized = spark.createDataFrame([], "id long, source string, size long")
    assert mixing.mixed(sized, mixing.plan_mix(sized), id_col="id").count() == 0
