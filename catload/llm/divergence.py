"""Quality rules: does a text read like its language?

Two histograms of a document are compared with those of all documents of its
language: characters by class, and the language's commonest words. The measure
is the Jensen-Shannon distance (0: alike, 1: nothing in common). Short texts
have unsteady histograms, so each comparison has a least length. Plain counts
of symbols, repeated lines and repeated five-word passages come with it; texts
that are very short or largely repeat themselves fail before any comparison.

All of it is DataFrame expressions over whole texts. Documents without a
language are compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catload.llm.hot_keys import SMALL_GROUPS, join_groups
from catload.session import stored
from catload.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Fixed: the window hashes are put together from two, two and one words.
REPEAT_WINDOW = 5
#: Least words for the comparison of characters and of common words.
CLASS_MIN_WORDS = 10
COMMON_MIN_WORDS = 50
MAX_CLASS_DISTANCE = 0.25
MAX_COMMON_DISTANCE = 0.45
#: Commonest words of a language that have a bin of their own; all others share one.
COMMON_WORDS = 40

#: White space but the blank.
BREAKS = r"[\x09-\x0D]"
#: ASCII characters that are counted: all but white space, control characters and small letters.
COUNTED = r"[!-Z\[-`{-~]+"
CLASSES = ("upper", "digits", "marks", "symbols", "blanks", "others")


def _with_repeat_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: the words of ``w`` inside five-word windows that
    occur at least twice in the text. Each step is a column of its own, so that
    no step is worked out again for every element of the next."""
    # Hashes of two, four and then five words from each position on; those that run over the end are cut off.
    for name, left, right, ahead in (("h2", "w", "w", 1), ("h4", "h2", "h2", 2), ("h5", "h4", "w", 4)):
        rows = rows.withColumn(name, F.zip_with(left, F.slice(right, F.lit(ahead + 1), F.size(right)), lambda x, y: F.xxhash64(x, y)))
    rows = rows.withColumn("h", F.when(F.size("w") > REPEAT_WINDOW, F.slice("h5", F.lit(1), F.size("w") - REPEAT_WINDOW + 1)))
    placed = F.sort_array(F.transform("h", lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("h")) < F.size("h"), placed))
    twin = lambda x, i: (F.get("placed", i - 1)["h"] == x["h"]) | (F.get("placed", i + 1)["h"] == x["h"])
    rows = rows.withColumn("starts", F.sort_array(F.transform(F.filter("placed", lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x["i"])))
    step = lambda x, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get("starts", i + 1) - x, F.lit(REPEAT_WINDOW)))
    n = F.aggregate(F.transform("starts", step), F.lit(0), lambda a, x: a + x)
    return rows.withColumn("n_repeat_words", F.coalesce(n, F.lit(0)).cast("long")).drop("h2", "h4", "h5", "h", "placed", "starts")


def _part(p: Column, q: Column) -> Column:
    """One bin's contribution to the Jensen-Shannon divergence, in bits."""
    half = lambda a: F.when(a > 0, a * F.log2(2 * a / (p + q))).otherwise(F.lit(0.0))
    return (half(p) + half(q)) / 2


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.regexp_replace(text, BREAKS, " "), " "), "")


def language_words(texts: DataFrame) -> DataFrame:
    """One row per language of ``texts`` (lang, text): n_rows, its commonest words
    and their shares of all its words."""
    words = texts.select("lang", F.explode(_words("text")).alias("word"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    common = words.groupBy("lang", "word").agg(F.count("*").alias("n")).withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS)
    common = common.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("c"))
    totals = texts.groupBy("lang").agg(F.sum(F.size(_words("text"))).alias("all_words"), F.count("*").alias("n_rows"))
    share = F.transform("c.n", lambda n: n / F.col("all_words"))
    return totals.join(common, "lang", "left").select("lang", "n_rows", F.col("c.word").alias("common"), share.alias("shares"))


def _with_common_words(rows: DataFrame) -> DataFrame:
    """Compare the words of ``w`` with ``common``: add met (the divergence over the common
    words that the text has), p_sum and q_sum (their shares in text and language) and q_all."""
    rows = rows.withColumn("hits", F.filter("w", lambda x: F.array_contains("common", x)))
    rows = rows.withColumn("n_each", F.transform("common", lambda c: F.size("hits") - F.size(F.array_remove("hits", c))))
    total = lambda values: F.coalesce(F.aggregate(values, F.lit(0.0), lambda a, x: a + x), F.lit(0.0))
    where_met = lambda value: F.zip_with("n_each", "shares", lambda n, q: F.when(n > 0, value(n, q)).otherwise(F.lit(0.0)))
    return rows.withColumns({
        "met": total(where_met(lambda n, q: _part(n / F.size("w"), q))), "q_sum": total(where_met(lambda n, q: q)), "q_all": total(F.col("shares")),
        "p_sum": F.when(F.size("hits") > 0, F.size("hits") / F.size("w")).otherwise(F.lit(0.0)),
    })


def text_counts(rows: DataFrame) -> DataFrame:
    """doc_id, lang, the plain counts and the comparison of common words of every row of
    ``rows`` (doc_id, lang, text, and common and shares of its language)."""
    rows = rows.withColumn("w", _words("text")).withColumn("lines", F.filter(F.split("text", "\n"), lambda x: F.rlike(x, F.lit(r"[^\x09-\x0D\x20]"))))
    rows = _with_common_words(_with_repeat_words(rows)).withColumn("counted", F.array_join(F.regexp_extract_all("text", F.lit(COUNTED), F.lit(0)), ""))
    pattern = lambda p: F.regexp_count("counted", F.lit(p)).cast("long")
    return rows.select(
        "doc_id", "lang", F.size("w").cast("long").alias("n_words"), F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        pattern(r"[#*$%&|<>]").alias("n_symbols"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", "met", "p_sum", "q_sum", "q_all",
        F.length("text").cast("long").alias("n_chars"), pattern("[A-Z]").alias("upper"), pattern("[0-9]").alias("digits"), pattern(r"[!-\"'-),-/:;?@\[-`{}~]").alias("marks"),
    )


def divergence(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang; other columns are
    ignored): doc_id, the plain counts, base_failed, class_distance and
    common_distance (NULL below their least lengths), and kept."""
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    languages = stored(language_words(texts), "common-words")
    n_rows = languages.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
    # Words are compared where the text is read, so neither words nor texts are stored.
    known = join_groups(texts, languages, ["lang"], n_rows, "n_rows", SMALL_GROUPS // COMMON_WORDS)
    counts = stored(text_counts(known), "text-counts")

    blanks = F.col("n_chars") - F.col("word_chars")
    classes = counts.withColumn("symbols", F.col("n_symbols")).withColumn("blanks", blanks)
    classes = classes.withColumn("others", F.greatest(F.lit(0), F.col("n_chars") - F.col("upper") - F.col("digits") - F.col("marks") - F.col("symbols") - F.col("blanks")))
    means = classes.groupBy("lang").agg(*[F.sum(c).alias(f"{c}_all") for c in CLASSES], F.sum("n_chars").alias("chars_all"), F.count("*").alias("n_rows"))
    share = lambda c: _part(F.col(c) / F.greatest("n_chars", F.lit(1)), F.col(f"{c}_all") / F.greatest("chars_all", F.lit(1)))
    means = stored(means, "language-means")
    # Most rows may be in one language.
    scored = join_groups(classes, means, ["lang"], n_rows, "n_rows")
    # Common words that the text lacks, and all other words as one bin.
    rest = _part(F.greatest(F.lit(0.0), 1 - F.col("p_sum")), F.greatest(F.lit(0.0), 1 - F.col("q_all")))
    common_distance = F.sqrt(F.greatest(F.lit(0.0), F.col("met") + (F.col("q_all") - F.col("q_sum")) / 2 + rest))
    class_distance = F.sqrt(F.greatest(F.lit(0.0), sum((share(c) for c in CLASSES), F.lit(0.0))))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    out = scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.when(F.col("n_words") >= CLASS_MIN_WORDS, class_distance).alias("class_distance"),
        F.when(F.col("n_words") >= COMMON_MIN_WORDS, common_distance).alias("common_distance"),
    )
    far = (F.coalesce("class_distance", F.lit(0.0)) > MAX_CLASS_DISTANCE) | (F.coalesce("common_distance", F.lit(0.0)) > MAX_COMMON_DISTANCE)
    return out.withColumn("kept", ~F.col("base_failed") & ~far)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` with its counts and verdict."""
    found = divergence(read_table(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, "class_distance", "common_distance")
