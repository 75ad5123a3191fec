"""Find documents that hold benchmark questions, also with other numbers, names or units put in.

Texts are turned into templates: every number, name and unit becomes a typed
placeholder. Windows of template words of the corpus and of the benchmark are
joined by hash. What fills the placeholders then has to correspond: where the
question names a thing twice, the document must do so too, and where it names
two things, the document may not name one.

Some windows are mostly placeholders and would fit any text full of names or
numbers; those must agree word for word. Questions shorter than a window are
matched as a whole. Documents are read in one way only; the benchmark, which is
small, is also read as it would look inside a sentence or in lower case.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

WINDOW = 10
LEAST_PLAIN = 6  # a window with fewer words that are no placeholders has to agree word for word
MAX_BROADCAST_WINDOWS = 500_000  # about 100 MB; a larger benchmark is joined by a shuffle
# Units of measure and money, singular and plural, as separate words.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds ounce ounces ton tons "
         "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
         "month months year years cent cents dollar dollars euro euros percent degree degrees mph kmh").split()
NUMBER, NAME, UNIT = "0number", "0name", "0unit"  # no other word of a template has a digit


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often a function inside refers to it."""
    return F.transform(F.array(value), use)[0]


def words_and_template(text: Column, names: bool = True) -> Column:
    """Struct of two arrays of equal length: ``plain`` words without punctuation, and the ``template``.

    A word with a digit is a number; with ``names``, another word with a capital letter is a name.
    """
    cut = lambda t: F.filter(F.split(F.regexp_replace(t, r"[^\p{L}\p{M}\p{N}\s]+", ""), r"\s+"), lambda w: w != "")
    is_number = lambda w: w.contains("0")  # with every digit written as 0, no word needs a pattern of its own

    def template(plain: Column, cased: Column) -> Column:
        def typed(w: Column, i: Column) -> Column:
            kind = F.when(is_number(w), NUMBER).when(is_number(F.get(cased, i - 1)) & plain[i].isin(UNITS), UNIT)
            return (kind.when(w != plain[i], NAME) if names else kind).otherwise(plain[i])

        return F.transform(cased, typed)

    both = F.struct(cut(F.lower(text)).alias("plain"), cut(F.regexp_replace(text, r"\p{N}", "0")).alias("cased"))
    return _once(both, lambda w: F.struct(w["plain"].alias("plain"), template(w["plain"], w["cased"]).alias("template")))


def _is_slot(word: Column) -> Column:
    return word.isin(NUMBER, NAME, UNIT)


def _windows(words: Column, sizes: list[int]) -> Column:
    """For each size the hashes of all windows: of their templates, or of their very words where few are plain."""
    def hashed_template(template: Column, plain: Column) -> Column:  # placeholders are below zero, words are not
        return F.transform(template, lambda t, i: F.when(_is_slot(t), F.lit(-1) - F.length(t)).otherwise(plain[i]))

    def of_size(w: Column, size: int) -> Column:
        def key(i: Column) -> Column:
            very_words = F.xxhash64(F.slice(w["plain"], i, size))
            if size < LEAST_PLAIN:
                return very_words
            template = F.slice(w["template"], i, size)
            most = F.sort_array(template)[size - LEAST_PLAIN]  # below zero if too many are placeholders
            return F.when(most < 0, very_words).otherwise(F.xxhash64(template))

        starts = F.when(F.size(w["plain"]) >= size, F.sequence(F.lit(1), F.size(w["plain"]) - size + 1))
        return F.coalesce(F.transform(starts, key), F.array())

    hashed = _once(words, lambda w: _once(
        F.transform(w["plain"], lambda p: F.shiftrightunsigned(F.xxhash64(p), 1)),
        lambda plain: F.struct(plain.alias("plain"), hashed_template(w["template"], plain).alias("template"))))
    return _once(hashed, lambda w: F.array(*[of_size(w, size) for size in sizes]))


def _compared(words: Column, at: Column, size: Column) -> Column:
    """The window's ``template`` and ``plain`` words; the template is the plain words themselves if few are plain."""
    plain, template = F.slice(words["plain"], at + 1, size), F.slice(words["template"], at + 1, size)
    enough = F.size(F.filter(template, lambda w: ~_is_slot(w))) >= LEAST_PLAIN
    return F.struct(F.when(enough, template).otherwise(plain).alias("template"), plain.alias("plain"))


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``hash``, ``size``, ``item_id``, ``plain`` and ``template`` words of each window, in all readings of the items.

    An item of fewer than ``size`` words is one window.
    """
    text = F.col("text")
    first = F.regexp_extract(text, r"^\s*\S*", 0)
    inside = F.concat(F.lower(first), F.substring(text, F.length(first) + 1, F.length(text)))
    readings = F.array(words_and_template(text), words_and_template(inside), words_and_template(text, names=False),
                       F.transform(F.array(words_and_template(text)["plain"]), lambda p: F.struct(
                           p.alias("plain"), p.alias("template")))[0])
    read = stored(benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", F.explode(readings).alias("w"))
                  .withColumn("size", F.least(F.size("w.plain"), F.lit(size))).filter("size > 0"), "benchmark-readings")
    sizes = [r["size"] for r in read.select("size").distinct().collect()]  # at most ``size`` numbers
    parts = [read.filter(F.col("size") == n).select("item_id", "w", "size", F.posexplode(_windows(F.col("w"), [n])[0]).alias("at", "hash"))
             for n in sizes or [size]]
    return reduce(DataFrame.union, parts).select(
        "hash", "size", "item_id", _compared(F.col("w"), F.col("at"), F.col("size")).alias("c")
    ).select("hash", "size", "item_id", "c.plain", "c.template").distinct()


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """One row per document and benchmark item that share a window of template words with consistent slots.

    Returns ``doc_id``, ``item_id``, ``n_windows`` (shared windows), ``first_word``
    (position of the first, from 0) and ``verbatim`` (some window has the very
    words of the item). An item of fewer than ``size`` words has to be there as
    a whole, so one of a single word is found wherever that word stands. Items
    and documents without words, null texts and null ids match nothing; an empty
    table on either side gives no rows; rows that repeat a doc_id are taken as
    repeats of one document. Further columns are not read.
    """
    known = stored(benchmark_windows(benchmark, size), "benchmark-windows")
    few = known.count() <= MAX_BROADCAST_WINDOWS
    sizes = [r["size"] for r in known.select("size").distinct().collect()] or [size]
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    hashes = texts.select("doc_id", F.explode(_windows(words_and_template(F.col("text")), sizes)).alias("w")).select(
        "doc_id", F.posexplode("w").alias("at", "hash"))
    hits = hashes.join(F.broadcast(known) if few else known, "hash").distinct()
    lists = hits.groupBy(F.col("doc_id").alias("hit_id")).agg(
        F.collect_list(F.struct("at", "size", "item_id", "plain", "template")).alias("hits"))
    found = (texts.join(lists, F.col("doc_id") == F.col("hit_id"))
             .select("doc_id", F.explode(_once(words_and_template(F.col("text")), lambda w: F.transform(
                 "hits", lambda h: F.struct(
                     h["at"].alias("at"), h["item_id"].alias("item_id"), h["plain"].alias("theirs"),
                     h["template"].alias("template"), _compared(w, h["at"], h["size"]).alias("c"))))).alias("h"))
             .select("doc_id", "h.*").withColumn("ours", F.col("c.plain")))
    pairs = F.filter(F.arrays_zip("template", "theirs", "ours"), lambda p: _is_slot(p["template"]))
    different = lambda field: F.size(F.array_distinct(F.transform("pairs", lambda p: p[field])))
    return (found.filter(F.col("template") == F.col("c.template")).withColumn("pairs", pairs)
            .filter((F.size(F.array_distinct("pairs")) == different("theirs"))
                    & (different("theirs") == different("ours")))
            .groupBy("doc_id", "item_id").agg(F.countDistinct("at").alias("n_windows"), F.min("at").alias("first_word"),
                                              F.max(F.col("ours") == F.col("theirs")).alias("verbatim")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no benchmark item's template."""
    return docs.join(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
