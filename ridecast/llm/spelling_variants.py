"""Groups of words that are spelled nearly alike, found over a trie that is kept as a table.

Two words are near if one inserted, deleted or replaced letter makes them equal.
The trie is a table of edges from a prefix by a letter to the next one.  The search
keeps a frontier of states: a word, the place up to which it is read, and the
prefix that the rest of it would have to continue.  A first join with the edges
spends the one edit, by taking another letter than the word's or leaving one out;
each further join reads one letter of every state.  A state whose prefix belongs
to a single word is settled by comparing the two remainders, which ends most after
the first join; the others end at the latest with their word.

The edit lies in the second half of a word, or in that of its reversal.  So
both are searched, and no edit is tried near the root, where most branches are.

Very long words would fill the frontier with copies of themselves.  Pairs of them
are found by codes of what is left when one letter goes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.storage import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Ends every word in the trie; less than any letter.
END = " "
#: Words of more code points than this are not in the trie.
LONGEST = 64


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (a run of letters, A-Z lower-cased) and ``n``, how often it occurs in all texts."""
    found = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    # the case is changed once per spelling, not once per occurrence
    spelled = found.groupBy("word").agg(F.count("*").alias("n"))
    return spelled.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))


def _letter(text, place) -> "F.Column":
    return F.ascii(F.substring(text, place + 1, F.lit(1)))


def _rest(text, place) -> "F.Column":
    return F.substring(text, place + 1, F.length(text))


def _places(words: DataFrame) -> DataFrame:
    """Every word and its reversal at each place of its second half: the prefix before it, and the one with the next letter."""
    sides = words.select(F.posexplode(F.array(F.concat("word", F.lit(END)), F.concat(F.reverse("word"), F.lit(END)))).alias("back", "text"))
    last = F.length("text") - 1
    placed = sides.withColumn("place", F.explode(F.sequence(F.floor(last / 2).cast("int"), last)))
    node = lambda size: F.xxhash64("back", F.substring("text", F.lit(1), size))
    return placed.select("back", "text", "place", node(F.col("place")).alias("node"), node(F.col("place") + 1).alias("child"))


def _settled_or_open(states: DataFrame) -> DataFrame:
    """Drop the states whose prefix belongs to a single word with another remainder."""
    return states.where((F.col("words") > 1) | (_rest(F.col("only"), F.col("place") - F.col("skipped")) == _rest(F.col("text"), F.col("place"))))


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs among the words that are too long for the trie, or as long as it takes."""
    left_out = F.transform(F.sequence(F.lit(0), F.length("word")), lambda i: F.xxhash64(F.concat(F.substring("word", F.lit(1), i), F.substring(F.col("word"), i + 2, F.length("word")))))
    codes = words.where(F.length("word") >= LONGEST).select("word", F.explode(F.array_distinct(left_out)).alias("code"))
    return codes.join(codes.select("code", F.col("word").alias("other")), "code").where("word < other").select("word", "other")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``other`` of near words, both ways.  ``words`` holds each word once; words have two letters at least."""
    places = stored(_places(words.where(F.length("word") <= LONGEST)), "word-places")
    shared = places.groupBy("node").count().where("count > 1").select("node")
    places = stored(places.join(shared, "node", "left_semi"), "shared-places")
    edges = places.groupBy("node", _letter(F.col("text"), F.col("place")).alias("letter")).agg(
        F.min("child").alias("child"), F.count("*").alias("words"), F.min("text").alias("only")
    )
    edges = stored(edges, "trie-edges")

    here, following = _letter(F.col("text"), F.col("place")), _letter(F.col("text"), F.col("place") + 1)
    step = lambda taken, read, skipped: F.when(taken, F.struct((F.col("place") + read).alias("place"), F.lit(skipped).alias("skipped")))
    # of two words that differ in a letter, the one with the lesser finds the other
    edits = F.array(step(F.col("letter") > here, 1, 0), step((F.col("letter") == following) & (here != following), 2, 1))
    begun = places.select("back", "text", "place", "node").join(edges, "node").where((F.col("letter") > here) | (F.col("letter") == following))
    begun = begun.select("back", "text", "child", "words", "only", F.explode(edits).alias("edit")).where("edit is not null")
    states = stored(_settled_or_open(begun.select("back", "text", "edit.*", "child", "words", "only")), "trie-states")
    settled = []
    while True:
        settled.append(states.where("words = 1").select("back", "text", "only"))
        frontier = states.where("words > 1").select("back", "text", "place", "skipped", F.col("child").alias("node"), here.alias("letter"))
        if frontier.isEmpty():
            break
        read = frontier.join(edges, ["node", "letter"]).withColumn("place", F.col("place") + 1)
        states = stored(_settled_or_open(read.select("back", "text", "place", "skipped", "child", "words", "only")), "trie-states")
    plain = lambda x: F.when(F.col("back") == 1, F.reverse(F.rtrim(x))).otherwise(F.rtrim(x))
    pairs = reduce(DataFrame.unionByName, settled).select(plain(F.col("text")).alias("word"), plain(F.col("only")).alias("other"))
    # prefixes are compared by 64-bit codes, so the words themselves decide
    pairs = pairs.unionByName(_long_pairs(words)).where(F.levenshtein("word", "other", 1) == 1)
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other"))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last one, ``root``; each pass doubles the steps taken."""
    found = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(further, "root", "left_semi").isEmpty():
            return found
        found = stored(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 5, least_uses: int = 3, ratio: int = 2) -> DataFrame:
    """Every frequent word of the texts with the more frequent word that it is probably a variant of.

    Returns ``word``, ``n`` (its uses), ``n_near`` (near words), ``form``, the near word of
    most uses if these are at least ``ratio`` times as many (ties: the least by
    code points), ``form_n``, and ``root``, where the forms lead in the end, or the
    word itself.  Words have at least ``least_letters`` (2 or more) code points
    and ``least_uses`` uses.  Null and empty texts have no words.
    """
    words = stored(count_words(docs, text).where((F.length("word") >= least_letters) & (F.col("n") >= least_uses)), "words")
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
    rows = words.join(best, "word", "left").withColumn("form_n", -F.col("best.col1"))
    is_form = F.col("form_n") >= ratio * F.col("n")
    rows = stored(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")), "forms")
    roots = _roots(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
