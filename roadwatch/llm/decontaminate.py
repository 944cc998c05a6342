"""Find benchmark items inside documents, re-parameterised ones included.

Numbers, units and names are typed slots, so "Ada paid 12 km" and "Max paid 7 km"
have one template. Which words are names shows in their capitals only, so texts
are read in several forms, from one without names to one in which every
capitalised word is a slot. Windows of words in each form are hashed and joined
between documents and benchmark. Wherever one matches, the whole item is laid
beside the document and compared word by word: equal words match whatever their
case, and a changed slot matches if its value is replaced alike elsewhere. All
steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.staging import staged

# Kinds of slots. A capital is a capitalised word that may be a name or begin a sentence.
NUMBER, UNIT, NAME, CAPITAL = "0", "1", "2", "3"
# Forms of a text: the kinds below the form are placeholders, all other words are literal.
LITERAL, NUMBERS, NAMES, CAPITALS = "0", "2", "3", "4"
# Unit words that count as a slot after a number.
UNITS = (
    "km|m|cm|mm|miles?|feet|ft|inch(?:es)?|kg|g|mg|lbs?|pounds?|tons?|l|ml|lit(?:er|re)s?|gallons?"
    "|s|sec(?:onds?)?|min(?:utes?)?|h|hours?|days?|weeks?|months?|years?|mph|kmh|percent|dollars?|euros?|cents?"
)
# Marks around a slot's value, so that it survives until the text is cut into words.
OPEN, CLOSE = "\u0001", "\u0002"
# Benchmarks of up to so many windows (8 bytes of hash and two numbers each) are broadcast.
BROADCAST_WINDOWS = 1_000_000


def slotted_words(text: Column) -> Column:
    """A text as an array of lower-case words; a slot has its kind and a mark before its value.

    A name is a capitalised word that follows a lower-case word or a comma.
    """

    def slot(kind: str, value: str) -> str:
        return f" {kind}{OPEN}{value}{CLOSE} "

    text = F.translate(text.cast("string"), OPEN + CLOSE, "  ")
    text = F.regexp_replace(text, r"\d+(?:[.,:/]\d+)*", slot(NUMBER, "$0"))
    after_number = rf"(?<={CLOSE} )[\s-]*((?i:{UNITS}))(?![\p{{L}}\p{{N}}])"
    text = F.regexp_replace(text, after_number, slot(UNIT, "$1"))
    text = F.regexp_replace(text, r"(?<=[\p{Ll},] )\p{Lu}\p{L}*", slot(NAME, "$0"))
    text = F.regexp_replace(text, rf"(?<![\p{{L}}{OPEN}])\p{{Lu}}\p{{L}}*", slot(CAPITAL, "$0"))
    return F.regexp_extract_all(F.lower(text), F.lit(rf"[0-3]{OPEN}[^{CLOSE}]*|\p{{L}}+"), F.lit(0))


def _in_form(word: Column, form: str) -> Column:
    """The word's placeholder or value. Slots sort by their kind, before all other words."""
    kind = F.least(F.substring(word, 1, 1), F.lit(NAME))
    return F.when(word < form, kind).otherwise(F.substring_index(word, OPEN, -1))


def _window_hashes(words: str, form: str, length: int) -> Column:
    """The hash of each run of ``length`` words in one form."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (length - 1))
        return F.when(F.size(hashes) >= length, F.transform(starts, lambda k: F.xxhash64(F.slice(hashes, k, length))))

    return _once(F.transform(words, lambda w: F.xxhash64(_in_form(w, form))), windows)


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once a row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _item_windows(items: DataFrame, words: int) -> DataFrame:
    """``item_id``, ``item_at``, ``window``, ``form``, ``length`` of the windows to look for.

    A window with more slots than other words would match too much as a template,
    so it is literal, as are items shorter than a window.
    """

    def windows(form: str, length: int, fit: Column, wanted) -> DataFrame:
        hashes = F.posexplode(_window_hashes("words", form, length)).alias("item_at", "window")
        text = F.filter(F.slice("words", F.col("item_at") + 1, length), lambda w: w >= F.greatest(F.lit(form), F.lit(NUMBERS)))
        rows = items.where(fit).select("item_id", "words", hashes).where(wanted(F.size(text)))
        return rows.select("item_id", "item_at", "window", F.lit(form).alias("form"), F.lit(length).alias("length"))

    whole = F.size("words") >= words
    found = [windows(form, words, whole, lambda text: text * 2 >= words) for form in (NUMBERS, NAMES, CAPITALS)]
    for length in range(1, words + 1):
        whole = F.size("words") >= words if length == words else F.size("words") == length
        found.append(windows(LITERAL, length, whole, lambda text: text * 2 < words if length == words else text >= 0))
    return reduce(DataFrame.union, found)


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    words: int = 8,
    min_words: int = 13,
    phrase_words: int = 4,
) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: ``doc_id``, ``item_id``, ``matched_words`` (words of the item in
    matching windows), ``item_words`` and ``verbatim`` (whether all matched words
    are the item's own). An item counts as found from ``min_words`` matched words
    on, or all its words if it has fewer. Items of fewer than ``words`` words and
    windows of slots mostly match only with the item's own values. Items of fewer
    than ``phrase_words`` words, such as "Yes", say nothing inside a text: they are
    found only where a document holds no other words. Null and empty
    texts match nothing. Rows that repeat an id count together.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), slotted_words(F.col(item_text_col)).alias("words"))
    items = staged(items.distinct(), "items")
    item_windows = staged(_item_windows(items, words).distinct(), "benchmark")
    wanted = sorted((r["length"], r["form"]) for r in item_windows.select("length", "form").distinct().collect())
    item_windows = item_windows.select("item_id", "item_at", "window").distinct()
    if item_windows.count() <= BROADCAST_WINDOWS:
        item_windows = F.broadcast(item_windows)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    cut = texts.select("doc_id", slotted_words(F.col("text")).alias("words"))
    none = F.array().cast("array<bigint>")
    hashes = [_window_hashes("words", form, length) for length, form in wanted]
    hashes = [h if n >= phrase_words else F.when(F.size("words") == n, h) for h, (n, _) in zip(hashes, wanted)]
    hashes = [F.coalesce(h, none) for h in hashes] or [none]
    names = [f"h{k}" for k in range(len(hashes))]
    zipped = F.arrays_zip(*[h.alias(name) for h, name in zip(hashes, names)])
    windows = cut.select("doc_id", F.posexplode(zipped).alias("at", "h"))
    # Forms that agree on a window give one hash.
    windows = windows.select("doc_id", "at", F.explode(F.array_distinct(F.array(*[F.col("h")[n] for n in names]))).alias("window"))
    places = windows.join(item_windows, "window").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
    places = staged(places.distinct(), "places")

    found = texts.join(places.select("doc_id").distinct(), "doc_id", "left_semi")
    found = found.select("doc_id", slotted_words(F.col("text")).alias("doc_words")).distinct()
    matches = (
        places.join(found, "doc_id")
        .join(items, "item_id")
        .select("doc_id", "item_id", F.size("words").alias("item_words"), _once(_pairs(), lambda p: _matched(p, words)).alias("match"))
    )
    return (
        matches.where(F.size("match.places") > 0)
        .groupBy("doc_id", "item_id", "item_words")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("match.places")))).cast("long").alias("matched_words"),
            F.bool_and("match.verbatim").alias("verbatim"),
        )
        .where(F.col("matched_words") >= F.least(F.lit(min_words), "item_words"))
        .select("doc_id", "item_id", "matched_words", F.col("item_words").cast("long"), "verbatim")
    )


def without_leaks(docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents in which no benchmark item was found."""
    return docs.join(leaks.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_anti").select(docs.columns)


def _pairs() -> Column:
    """Each word of the item with the document's word at the same place."""

    def pair(word: Column, k: Column) -> Column:
        other = F.get("doc_words", k + F.col("shift"))
        item, doc = _in_form(word, LITERAL), F.coalesce(_in_form(other, LITERAL), F.lit(""))
        return F.struct(
            item.alias("item"),
            doc.alias("doc"),
            (item == doc).alias("same"),
            ((item == doc) | F.coalesce(_in_form(word, CAPITALS) == _in_form(other, CAPITALS), F.lit(False))).alias("fits"),
            (word < CAPITALS).alias("slot"),
            ((item == doc) & (word >= NAMES)).alias("text"),
        )

    return F.transform("words", pair)


def _matched(pairs: Column, words: int) -> Column:
    """``places`` of the item's words in matching windows, and whether they are ``verbatim``.

    Where a value of the item has several values in the document, the one in the most
    windows holds, and windows with another changed value do not match.
    """
    length = F.least(F.size(pairs), F.lit(words))

    def window(k: Column) -> Column:
        return F.slice(pairs, k + 1, length)

    def fits(k: Column) -> Column:
        enough = F.size(F.filter(window(k), lambda p: p["text"])) * 2 >= length
        return F.forall(window(k), lambda p: p["fits"]) & (enough | F.forall(window(k), lambda p: p["same"]))

    def replaced(starts: Column) -> Column:
        slots = F.flatten(F.transform(starts, lambda k: F.filter(window(k), lambda p: p["slot"])))
        return F.transform(slots, lambda p: F.struct(p["item"].alias("item"), p["doc"].alias("doc")))

    def ranked(slots: Column) -> Column:
        def rank(s: Column) -> Column:
            times = F.size(F.filter(slots, lambda t: t == s))
            return F.struct(s["item"].alias("item"), F.struct(times, s["item"] == s["doc"], s["doc"].alias("doc")).alias("rank"))

        return F.transform(F.array_distinct(slots), rank)

    def odd_ones(ranks: Column) -> Column:
        beaten = F.filter(ranks, lambda r: F.exists(ranks, lambda o: (o["item"] == r["item"]) & (o["rank"] > r["rank"])))
        return F.filter(beaten, lambda r: r["item"] != r["rank"]["doc"])

    def kept(starts: Column, odd: Column) -> Column:
        def is_odd(p: Column) -> Column:
            return F.exists(odd, lambda r: (r["item"] == p["item"]) & (r["rank"]["doc"] == p["doc"]))

        return F.filter(starts, lambda k: ~F.exists(window(k), is_odd))

    def result(starts: Column) -> Column:
        return F.struct(
            F.array_distinct(F.flatten(F.transform(starts, lambda k: F.sequence(k, k + length - 1)))).alias("places"),
            F.forall(starts, lambda k: F.forall(window(k), lambda p: p["same"])).alias("verbatim"),
        )

    def consistent(starts: Column) -> Column:
        odd = _once(_once(replaced(starts), ranked), odd_ones)
        return _once(_once(odd, lambda o: kept(starts, o)), result)

    return _once(F.filter(F.sequence(F.lit(0), F.size(pairs) - length), fits), consistent)
