"""Dropping lines that follow a template recurring across documents.

Lines are parsed by a tree of fixed depth, as log parsers do: first by their
number of words, then by their leading words one after another. Words with a
digit, ``@`` or ``/`` are variable fields wherever they stand, and so is all that
follows the last level. Each leaf is a template; leaves that several documents
share are boilerplate.

A field that holds plain words, such as a name, spreads its template over many
leaves. So lines are also gathered by stems, a few words at either end. Lines that
share a stem and enough further words at the same places follow a template, and
their other places are its fields. Every choice of places is counted, so a stem may
hold any number of templates beside lines that follow none. Those stay.

A long line is a passage: word for word, it recurs by chance nowhere, so two
texts are enough. Only different texts count anywhere: copies of one text say nothing
about its lines.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import read_table, stored

#: Levels of leading words. Lines of different prose don't share that many.
DEPTH = 8
#: Lines with fewer words say too little to tell a template from chance.
LEAST_WORDS = 3
LEAST_TEXTS = 3
#: Lines with so many words are passages, which recur from two texts on.
PASSAGE_WORDS = 50
PASSAGE_TEXTS = 2
FIELD = "<*>"
#: Words at a line's end that are compared beside its leading ones.
ENDING = 3
#: The least share of a line's compared places that its template holds.
LEAST_AGREED = 0.6


def _opened(words: Column) -> Column:
    """``words`` with those that are fields by their form replaced."""
    return F.transform(words, lambda word: F.when(word.rlike("[0-9@/]"), FIELD).otherwise(word))


def _recurring(lines: DataFrame, key: str, min_texts: int) -> DataFrame:
    """Values of ``key`` found in at least ``min_texts`` different texts."""
    return (lines.where(F.col(key).isNotNull()).groupBy(key, "text_key").agg(F.lit(1)).groupBy(key)
            .agg(F.count("*").alias("n_texts")).where(F.col("n_texts") >= min_texts).select(key))


def _patterns(lines: DataFrame, min_texts: int) -> DataFrame:
    """Distinct patterns of ``lines`` beside each stem that several share, with their texts.

    Equal lines stand for one another, so near copies of a document add little. No template
    needs more than ``min_texts`` texts of one pattern, and only so many are kept.
    """
    n_seen = F.size("seen")
    ends = F.array(*(
        F.struct(F.xxhash64("n_words", F.lit(end), words).alias("key"), F.lit(end == "start").alias("first"))
        for end, words in (("start", F.slice("seen", 1, 2)), ("end", F.slice("seen", -3, 3)))))
    stems = lines.where((F.col("n_words") > LEAST_WORDS) & F.col("leaf").isNotNull()).withColumn("stem", F.explode(ends))
    shared = (stems.groupBy("stem.key").agg(F.min("pattern").alias("low"), F.max("pattern").alias("high"))
              .where("low != high").select("key"))
    texts = (stems.select("stem.*", "pattern", "text_key", "seen").join(shared, "key")
             .groupBy("key", "pattern", "text_key").agg(F.first("first").alias("first"), F.first("seen").alias("seen"))
             .withColumn("nth", F.row_number().over(Window.partitionBy("key", "pattern").orderBy("text_key")))
             .where(F.col("nth") <= min_texts))
    own = F.when(F.col("first"), F.slice("seen", 1, 2)).otherwise(F.slice("seen", -3, 3))
    rest = F.when(F.col("first"), F.slice("seen", F.lit(3), n_seen)).otherwise(F.slice("seen", F.lit(1), n_seen - 3))
    n_worded = LEAST_WORDS - F.size(F.filter(own, lambda word: word != F.hash(F.lit(FIELD))))
    # A stem's own words agree by themselves and prove nothing, so at least one more place must agree.
    n_chosen = F.greatest(F.ceil(LEAST_AGREED * n_seen) - F.size(own), F.lit(1), n_worded).cast("int")
    return stored(texts.groupBy("key", "pattern").agg(F.first("first").alias("first"), F.first("seen").alias("seen"),
                                                      F.collect_list("text_key").alias("texts"))
                  .select("key", "pattern", "texts", n_chosen.alias("n_chosen"), n_worded.alias("n_worded"),
                          rest.alias("rest")), "line-patterns")


def _stem_templates(lines: DataFrame, min_texts: int) -> DataFrame:
    """The ``pattern`` of each of the ``lines`` that follow a template with plain words as fields.

    Every such template is found. It holds a stem and a choice of the line's other places, as few as
    a template needs. Only words that other patterns hold at their place beside the stem can be chosen.
    """
    patterns = _patterns(lines, min_texts)
    pattern = ["key", "pattern", "n_chosen", "n_worded"]
    words = (patterns.select(*pattern, F.size("texts").alias("n_texts"), F.posexplode("rest").alias("at", "word"))
             .withColumn("placed_word", F.xxhash64("key", "at", "word")))
    common = (words.groupBy("placed_word").agg(F.count("*").alias("n"), F.sum("n_texts").alias("n_texts"))
              .where((F.col("n") > 1) & (F.col("n_texts") >= min_texts)).select("placed_word"))
    able = (words.join(common, "placed_word").groupBy(*pattern)
            .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("able"))
            .where(F.size("able") >= F.col("n_chosen")).withColumn("n_able", F.size("able")))
    most = DEPTH + ENDING - 2
    choices = lines.sparkSession.createDataFrame(
        [(n, k, list(c)) for n in range(1, most + 1) for k in range(1, n + 1) for c in combinations(range(n), k)],
        "n_able int, n_chosen int, choice array<int>")
    taken = F.transform("choice", lambda i: F.col("able")[i])
    worded = F.size(F.filter("taken", lambda w: w["word"] != F.hash(F.lit(FIELD))))
    templates = stored(able.join(patterns.select("key", "pattern", "texts"), ["key", "pattern"])
                       .join(F.broadcast(choices), ["n_able", "n_chosen"]).withColumn("taken", taken)
                       .where(worded >= F.col("n_worded"))
                       .select("pattern", "texts", F.xxhash64("key", "taken").alias("template")), "line-templates")
    texts = templates.select("template", F.explode("texts").alias("text_key"))
    return templates.join(_recurring(texts, "template", min_texts), "template").select("pattern").distinct()


def drop_recurring_lines(docs: DataFrame, min_texts: int = LEAST_TEXTS, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Texts without the lines whose template occurs in ``min_texts`` different texts or more.

    Lines of 50 words or more also go if two texts hold them word for word.
    Returns one row per input row: ``doc_id``, ``text`` (null if it was),
    ``dropped_lines`` and ``dropped_words``. All occurrences go, so remove near
    copies of whole documents first: they share most lines. Lines of one or two
    words stay, and so do shorter lines of variable fields only. Exact copies count as one
    text, so they alone lose nothing. Rows without an id keep all their lines. Other
    columns are ignored; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("text_key"))
    first = _opened(F.slice(F.split(F.ltrim("line"), r"\s+", DEPTH + ENDING + 1), 1, DEPTH + ENDING))
    last = _opened(F.split(F.substring_index(F.trim("line"), " ", -ENDING), r"\s+"))
    seen = F.when(F.col("n_words") <= DEPTH + ENDING, F.col("first")).otherwise(F.concat("leading", last))
    lines = stored(
        rows.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .withColumn("n_words", F.regexp_count("line", F.lit(r"\S+"))).withColumn("first", first)
        .withColumn("leading", F.slice("first", 1, DEPTH))
        # Lines that can't follow a template get no leaf. Filtering them here would parse each line twice.
        .withColumn("worded", (F.col("n_words") >= LEAST_WORDS) & F.exists("leading", lambda word: word != FIELD))
        .select("doc_id", "text_key", "place", "n_words",
                F.when(F.col("worded"), F.xxhash64("n_words", "leading")).alias("leaf"),
                F.when(F.col("worded"), F.transform(seen, lambda word: F.hash(word))).alias("seen"),
                F.when(F.col("n_words") >= PASSAGE_WORDS, F.xxhash64(F.trim("line"))).alias("passage")),
        "line-leaves").withColumn("pattern", F.xxhash64("n_words", "seen"))
    place = ["doc_id", "text_key", "place", "n_words"]
    by_leaf = lines.join(_recurring(lines, "leaf", min_texts), "leaf").select(place)
    passages = lines.join(_recurring(lines, "passage", PASSAGE_TEXTS), "passage").select(place)
    by_stem = lines.join(_stem_templates(lines, min_texts), "pattern").select(place)
    dropped = (by_leaf.unionByName(passages).unionByName(by_stem).distinct()
               .groupBy("doc_id", "text_key")
               .agg(F.collect_list("place").alias("places"), F.sum("n_words").alias("dropped_words")))
    kept = F.filter(F.split("text", "\n"), lambda _, place: ~F.array_contains("places", place))
    untouched = F.col("places").isNull()
    return rows.join(dropped.hint("merge"), ["doc_id", "text_key"], "left").select(
        "doc_id", F.when(untouched, F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(untouched, 0).otherwise(F.size("places")).cast("long").alias("dropped_lines"),
        F.coalesce("dropped_words", F.lit(0)).alias("dropped_words"))


def drop_recurring_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` without its recurring lines."""
    return drop_recurring_lines(read_table(spark, tables_dir, "documents"))
