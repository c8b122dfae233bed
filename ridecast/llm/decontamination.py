"""Benchmark items that occur in documents, also with other numbers, names or units.

Numbers, units and names become typed placeholders, so that a question and its
re-parameterised copy have the same template.  Neighbouring names or numbers
are one value ("New York").  Templates are compared by hashed windows of words:
every window of the benchmark against those of the documents.  Windows that are
mostly placeholders would match anything, so their plain words are compared.

Windows that agree are lined up per document and item.  Each word that one of
them adds or drops moves the rest, so neighbouring places count together.  An
item counts as found if enough of it agrees and its slots are consistent:
wherever the item repeats a value, the document repeats the value that stands
in its place.  Items with few windows are also looked up word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.llm.storage import stored

WINDOW = 8
#: Documents are first searched for shorter runs, from every third word on.
STRIDE = 3
#: Items with fewer words than this, after joining values, may lose half of their windows to the text around them.
FEW_WORDS = WINDOW + 3
#: An item of fewer words has to be all that a text says.
TELLING_WORDS = 3
#: Places of an item in a document that are so many words apart belong to one copy.
DRIFT = 8
#: Stands between the words of a value.
JOINT = "\x1f"
#: The benchmark's windows are broadcast up to this number (about 300 bytes each), and shuffled beyond it.
BROADCAST_WINDOWS = 200_000

UNITS = (
    "percent|dollars?|euros?|pounds?|cents?|miles?|feet|foot|inch(?:es)?|yards?|acres?|gallons?|ounces?|"
    "km|cm|mm|m|kg|mg|g|l|ml|kmh|mph|litres?|liters?|met(?:er|re)s?|kilomet(?:er|re)s?|grams?|kilograms?|tons?|"
    "seconds?|minutes?|hours?|days?|weeks?|months?|years?|degrees?"
)


def _words(text: Column) -> Column:
    return F.regexp_replace(text, r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def _values_joined(text: Column) -> Column:
    """The text with neighbouring names, and neighbouring numbers, as one word each."""
    text = F.regexp_replace(text, r" (?=\p{Lu}\p{Ll})(?<=[^.!?:; ] \p{Lu}\p{Ll}{1,30} )", JOINT)
    return F.regexp_replace(text, r" (?=\d)(?<=\d[^ .,;:!?]{0,30} )", JOINT)


def _bare(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"[.,;:!?\"()]+(?= |$)", ""))


def template(text: Column) -> Column:
    """The text with ``#`` for words from their first digit on, ``~`` for units after them and ``@`` for names.

    A name is a capitalised word inside a sentence.  The number of words stays;
    case and punctuation are dropped from the others.
    """
    text = F.regexp_replace(text, r"\d(?:[^ ]*[^ .,;:!?])?", "#")
    text = F.regexp_replace(text, rf"# (?i:{UNITS})\b", "# ~")
    # the last repetition never gives words back, so a name of thousands of words needs no deeper stack
    text = F.regexp_replace(text, rf"\p{{Lu}}(?<=[^.!?:; ] .)\p{{Ll}}+(?:{JOINT}\p{{Lu}}\p{{Ll}}+)*+", "@")
    return _bare(text)


def _runs(table: DataFrame, size: int, stride: int, *more: Column) -> DataFrame:
    """Runs of ``size`` words from every ``stride``-th word on: ``key``, ``at`` (the run's number), ``code`` and the words.

    The code is that of the template, or of the plain words if more than half a window are placeholders.
    """
    joined = table.where("key is not null and text is not null").select("key", _values_joined(_words(F.col("text"))).alias("text"))
    # a run starts where a word does; trying each letter of a very long last word would take time with its square
    run = F.lit(rf"(?<![^ ])(?=((?:[^ ]*+ ){{{size}}}))(?:[^ ]*+ ){{{stride}}}")
    cut = lambda words: F.regexp_extract_all(F.concat(words, F.lit(" ")), run, F.lit(1))
    both = joined.select("key", cut(template(F.col("text"))).alias("template_words"), cut(_bare(F.col("text"))).alias("plain_words"))
    runs = both.select("key", *more, F.posexplode(F.arrays_zip("template_words", "plain_words")).alias("at", "run")).select("*", "run.*").drop("run")
    values = F.length("template_words") - F.length(F.translate("template_words", "#~@", ""))
    return runs.withColumn("code", F.xxhash64(F.when(values > WINDOW // 2, F.col("plain_words")).otherwise(F.col("template_words"))))


def _lined_up(hits: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``share`` and ``changed`` of the item's best place in each document.

    ``hits`` has a row for each window of a document and one of an item that agree.
    """
    places = hits.groupBy("doc_id", "item_id", "windows", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("found"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs")
    )
    around = Window.partitionBy("doc_id", "item_id").orderBy("shift").rangeBetween(-DRIFT, DRIFT)
    near = places.withColumn("near", F.collect_list(F.struct("shift", "found", "pairs")).over(around))
    others = F.filter("near", lambda x: x["shift"] != F.col("shift"))
    nearest = F.array_sort(F.transform(others, lambda x: F.struct(F.abs(x["shift"] - F.col("shift")).alias("far"), x["found"].alias("found"), x["pairs"].alias("pairs"))))
    consistent = lambda pairs: F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["item"])))

    def add(known: Column, more: Column) -> Column:
        pairs = F.array_union(known["pairs"], more["pairs"])
        fits = (F.size(F.array_except(more["found"], known["found"])) > 0) & consistent(pairs)
        return F.when(fits, F.struct(F.array_union(known["found"], more["found"]).alias("found"), pairs.alias("pairs"))).otherwise(known)

    copies = near.where(consistent(F.col("pairs"))).withColumn("copy", F.aggregate(nearest, F.struct("found", "pairs"), add))
    # windows between two that agree count too if a single changed word keeps them apart
    found = F.array_sort("copy.found")
    steps = F.zip_with(F.slice(found, 2, F.size(found)), F.slice(found, 1, F.size(found) - 1), lambda b, a: F.when(b - a <= WINDOW + 1, b - a).otherwise(1))
    share = F.aggregate(steps, F.lit(1), lambda total, step: total + step) / F.col("windows")
    changed = F.size(F.filter("copy.pairs", lambda p: p["item"] != p["doc"])).cast("long")
    scored = copies.select("doc_id", "item_id", share.alias("share"), changed.alias("changed"))
    best = scored.groupBy("doc_id", "item_id").agg(F.max(F.struct("share", (-F.col("changed")).alias("same"))).alias("best"))
    return best.select("doc_id", "item_id", "best.share", (-F.col("best.same")).alias("changed"))


def _word_for_word(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Windows of ``size`` plain words that agree; both tables have ``key`` and ``text``."""
    def runs(table: DataFrame) -> DataFrame:
        table = table.select("key", F.filter(F.split(_bare(_words(F.col("text"))), " "), lambda word: word != "").alias("words"))
        window = lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice("words", at + 1, size)).alias("code"))
        starts = F.when(F.size("words") >= size, F.sequence(F.lit(0), F.size("words") - size))
        return table.select("key", F.size("words").alias("count"), F.inline(F.transform(starts, window)))

    items = runs(items).select(F.col("key").alias("item_id"), (F.col("count") - size + 1).alias("windows"), F.col("at").alias("item_at"), "code")
    pairs = F.array().cast("array<struct<item:string,doc:string>>")
    return runs(docs).select(F.col("key").alias("doc_id"), "at", "code").join(items, "code").withColumn("pairs", pairs)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id``, ``item_id``, ``share`` and ``changed``.

    ``share`` is the part of the item's windows that agree, at least
    ``least_share``; ``changed`` counts the item's values that are others in the
    document, 0 for a plain copy.  One row per document and item.  Items of fewer
    than 8 words are found word for word, wherever they stand; those of one or two
    words only where a text says nothing else.  Null texts and items without words
    match nothing.
    """
    docs = docs.select(F.col(doc_id).alias("key"), F.col(text).alias("text"))
    benchmark = benchmark.select(F.col(item_id).alias("key"), F.col(text).alias("text")).where("key is not null and text is not null")
    items = _runs(benchmark, WINDOW, 1, F.size("plain_words").alias("windows"))
    items = items.select(
        F.col("key").alias("item_id"), "windows", F.col("at").alias("item_at"), "code",
        F.split("template_words", " ").alias("slots"), F.split("plain_words", " ").alias("item_values"),
    )
    items = stored(items.distinct(), "benchmark-windows")
    small = F.broadcast if items.count() <= BROADCAST_WINDOWS else lambda table: table
    # every window holds one of the shorter runs, which choose the documents to compare at each word
    probes = _runs(benchmark, WINDOW - STRIDE + 1, 1).select("code").distinct()
    near = _runs(docs, WINDOW - STRIDE + 1, STRIDE).select("key", "code").join(small(probes), "code", "left_semi").select("key").distinct()
    near = stored(docs.join(near, "key", "left_semi"), "leak-candidates")
    hits = _runs(near, WINDOW, 1).withColumnRenamed("key", "doc_id").join(small(items), "code")
    placeholder = lambda word: F.substring(word, -1, 1).isin("#", "~", "@")
    slots = F.filter(F.arrays_zip("slots", "item_values", F.split("plain_words", " ").alias("values")), lambda x: placeholder(x["slots"]))
    # text around a copy can add words to its first and last value
    longer = lambda x: x["values"].startswith(F.concat(x["item_values"], F.lit(JOINT))) | x["values"].endswith(F.concat(F.lit(JOINT), x["item_values"]))
    pairs = F.transform(slots, lambda x: F.struct(x["item_values"].alias("item"), F.when(longer(x), x["item_values"]).otherwise(x["values"]).alias("doc")))
    found = _lined_up(hits.select("doc_id", "item_id", "windows", "at", "item_at", pairs.alias("pairs")))

    length = F.size(F.split(_values_joined(_words(F.col("text"))), " "))
    words = F.size(F.filter(F.split(_bare(_words(F.col("text"))), " "), lambda word: word != ""))
    few = benchmark.where(length < FEW_WORDS).select("key", "text", F.least(words, F.lit(WINDOW)).alias("size")).where("size > 0")
    for size in sorted(row["size"] for row in few.select("size").distinct().collect()):
        # one or two words are no leak inside a text, but a text that says nothing else is
        texts = docs if size >= TELLING_WORDS else docs.where(words == size)
        found = found.unionByName(_lined_up(_word_for_word(texts, few.where(F.col("size") == size), size)))
    best = found.where(F.col("share") >= least_share).groupBy("doc_id", "item_id").agg(F.max(F.struct("share", (-F.col("changed")).alias("same"))).alias("best"))
    return best.select("doc_id", "item_id", "best.share", (-F.col("best.same")).alias("changed"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents without those that hold a benchmark item; rows without id stay."""
    leaks = find_leaks(docs, benchmark, doc_id=doc_id).select(F.col("doc_id").alias("__leak")).distinct()
    return docs.join(leaks, docs[doc_id] == F.col("__leak"), "left_anti")


def leaked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark table, with the item and how much of it agrees."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
