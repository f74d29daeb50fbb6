"""Licence notices anywhere in documents, by word-bigram overlap with templates.

A text is normalised to lower-case words of letters and digits, so line breaks
and comment marks don't matter. A template of n bigrams is laid over every stretch
of n bigrams in the text (shorter at its end), and their likeness is the Dice
coefficient of both, repeats included.

Few stretches are ever compared. Texts below the size bound of a template can't match it. Of a
template's bigrams a match may lack only so many; of one more, its *anchors*, it
holds at least one. The rarest-looking bigrams are taken as anchors, and only documents
with an anchor go beyond the first look.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catload.llm.licence_templates import FAMILIES
from catload.sources.tables import read_table

MIN_DICE = 0.8
#: Matches of one family that begin within so many words are taken for one notice.
SAME_PLACE = 50
#: A window over positions has this length, whatever the template's size.
_SCALE = 1_000_000
_SEPARATORS = r"[\x00-/:-`{-\x7F]+"
#: Frequent English words; a bigram of them makes a poor anchor.
_FREQUENT = frozenset("a and any are as be by for in is it not of or that the this to under with you".split())

_TEMPLATE = "template int, family string, licence string, n_template int, max_missing int, known string, n_known int, anchor boolean"


def _template_bigrams(families: dict, min_dice: float) -> list[tuple]:
    """One row for each distinct bigram of each template. Templates of one word have none."""
    rows = []
    templates = [(family, *t) for family, ts in families.items() for t in ts]
    for i, (family, licence, text) in enumerate(templates):
        words = [w for w in re.split(_SEPARATORS, text.lower()) if w]
        counts = Counter(f"{a} {b}" for a, b in zip(words, words[1:]))
        n, covered = len(words) - 1, 0
        missing = int(n * (1 - min_dice / (2 - min_dice)) + 1e-9)
        for bigram in sorted(counts, key=lambda b: (sum(w in _FREQUENT for w in b.split()), -len(b), b)):
            rows.append((i, family, licence, n, missing, bigram, counts[bigram], covered <= missing))
            covered += counts[bigram]
    return rows


def _among(words: Column, bigrams: list[str]) -> Column:
    """Positions of the given bigrams in a list of words."""
    first = sorted({b.split()[0] for b in bigrams})
    bigram = lambda i: F.concat_ws(" ", F.get(words, i), F.get(words, i + 1))
    found = lambda i: F.when(F.get(words, i).isin(first), bigram(i).isin(bigrams)).otherwise(False)
    return F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - 2, F.lit(0))), found)


def _from_words(build) -> Column:
    """``build`` of the text's words, which are split once however often it uses them."""
    words = F.array_remove(F.split(F.lower("text"), _SEPARATORS), "")
    return F.get(F.transform(F.array(words), build), F.lit(0))


def find_licences(docs: DataFrame, families: dict = FAMILIES, min_dice: float = MIN_DICE) -> DataFrame:
    """doc_id, licence and dice (the best in the document) for every notice
    found in ``docs`` (doc_id, text; other columns are ignored). Rows with one doc_id count as one document.
    NULL and empty texts have none."""
    rows = _template_bigrams(families, min_dice)
    known = docs.sparkSession.createDataFrame(rows, _TEMPLATE)
    anchors, bigrams = sorted({r[5] for r in rows if r[7]}), sorted({r[5] for r in rows})

    candidates = docs.select("doc_id", "text").where(_from_words(lambda w: F.size(_among(w, anchors)) > 0))
    shared = _from_words(lambda w: F.transform(_among(w, bigrams), lambda i: F.struct(
        i.alias("at"), F.concat_ws(" ", F.get(w, i), F.get(w, i + 1)).alias("bigram"), (F.size(w) - 1).alias("n_text"))))
    hits = candidates.select("doc_id", F.xxhash64("text").alias("version"), F.explode(shared).alias("hit")).select("doc_id", "version", "hit.*")
    # The templates are a fixed list of a few thousand bigrams.
    hits = hits.join(F.broadcast(known), (F.col("bigram") == F.col("known")) & (F.col("n_text") >= F.col("n_template") - F.col("max_missing")))

    # Equal rows give equal hits; one of each is enough.
    text = ["doc_id", "version", "template"]
    hits = hits.dropDuplicates([*text, "at"])
    whole = Window.partitionBy(*text)
    hits = hits.withColumn("anchored", F.max("anchor").over(whole)).withColumn("n_hits", F.count("*").over(whole))
    hits = hits.where(F.col("anchored") & (F.col("n_hits") >= F.col("n_template") - F.col("max_missing")))

    # A bigram counts as often as the template has it: an occurrence is spare if
    # the stretch already holds that many before it.
    most = max((r[6] for r in rows), default=1)
    earlier = F.collect_list("at").over(Window.partitionBy(*text, "bigram").orderBy("at").rowsBetween(-most, -1))
    hits = hits.withColumn("spare_from", F.coalesce(F.get(earlier, F.size(earlier) - F.col("n_known")), F.lit(-1)))
    # Positions in units of the template's size make every stretch equally long.
    hits = hits.withColumn("place", F.floor(F.col("at").cast("bigint") * _SCALE / F.col("n_template")))
    longest = max((r[3] for r in rows), default=1)
    stretch = Window.partitionBy(*text).orderBy("place").rangeBetween(0, _SCALE - _SCALE // (2 * longest))
    n_shared = F.size(F.filter(F.collect_list("spare_from").over(stretch), lambda x: x < F.col("at")))
    length = F.least(F.col("n_template"), F.col("n_text") - F.col("at"))
    matches = hits.withColumn("dice", 2 * n_shared / (length + F.col("n_template"))).where(F.col("dice") >= min_dice)

    near = Window.partitionBy("doc_id", "version", "family").orderBy("at").rangeBetween(-SAME_PLACE, SAME_PLACE)
    closest = matches.withColumn("closest", F.max("dice").over(near)).where("dice = closest")
    return closest.groupBy("doc_id", "licence").agg(F.max("dice").alias("dice"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents``: doc_id, licences (sorted) and dice (the best match, or NULL)."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_licences(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("licence")).alias("licences"), F.max("dice").alias("dice"))
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), "dice")
