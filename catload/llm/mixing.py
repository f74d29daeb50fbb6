"""Mix documents so that each domain gets its target share of the tokens.

Documents belong to domains softly. A classifier learns from labelled texts how
likely each common word is in each domain, and gives every document a
probability for each domain (its posteriors). The rates at which documents
enter the mix are then fitted: nonnegative, and such that the tokens of all
documents, weighted by rate and posterior, add up to the targets.

The fit is a least-squares problem with one rate per document. Projected
gradient steps solve it: each step sums the domains' present totals over all
documents, and moves every rate against its share in the surplus, but not below
zero. A step is the same few numbers for every document, so the rates are not
stored; each document replays the steps taken so far. Everything runs as
DataFrame expressions; the driver only sees one number per domain, or pair of
domains.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catload.session import stored
from catload.sources.tables import read_table

#: Labelled documents that the classifier learns from, those with the least hash of doc_id first.
MAX_LABELLED = 20_000
MODEL_WORDS = 2_000
#: What lies between words: ASCII characters that are no letters.
BETWEEN = r"[\x00-@\[-`{-\x7F]+"
#: Longer words are rarely common ones, which tell languages apart.
MAX_LETTERS = 6
WHITE_SPACE = r"[\x09-\x0D\x20]+"
#: Words' worth of evidence that a text's average word counts for, so that posteriors stay soft.
EVIDENCE_WORDS = 20
#: Added to every share, so that a word or domain never met is unlikely, not impossible.
UNSEEN = 1e-5
MAX_STEPS = 40
TOLERANCE = 1e-4

#: Share of the mix's tokens for each language.
LANGUAGE_TARGETS = {"en": 0.55, "fr": 0.17, "de": 0.17, "es": 0.11}


def _words(text: str) -> Column:
    """The words of a whole text in lower case, and ''."""
    return F.array_append(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN), F.lit(""))


def word_model(labelled: DataFrame, domains: list[str]) -> tuple[DataFrame, list[float]]:
    """From ``labelled`` (text, domain) the commonest words, each with its
    log-probability in every domain (l0, l1, ...), and the domains' log-shares
    of the documents. Rows of other domains are ignored. The word '' says nothing."""
    of = range(len(domains))
    labelled = labelled.where(F.col("domain").isin(domains))
    shares = labelled.groupBy("domain").count().collect()
    n_docs = {r["domain"]: r["count"] / sum(x["count"] for x in shares) for r in shares}
    counts = stored(
        labelled.select("domain", F.explode(_words("text")).alias("word")).where(F.length("word").between(1, MAX_LETTERS))
        .groupBy("word").agg(*[F.count(F.when(F.col("domain") == domains[i], 1)).alias(f"c{i}") for i in of])
        .orderBy(F.desc(sum((F.col(f"c{i}") for i in of), F.lit(0))), "word").limit(MODEL_WORDS),
        "word-counts",
    )
    sums = counts.agg(*[F.sum(f"c{i}") for i in of]).first()
    model = counts.select("word", F.lit(1).alias("known"), *[F.log(F.col(f"c{i}") / F.lit(sums[i] or 1) + UNSEEN).alias(f"l{i}") for i in of])
    nothing = counts.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(0).alias("known"), *[F.lit(0.0).alias(f"l{i}") for i in of])
    return model.unionByName(nothing), [math.log(n_docs.get(d, 0.0) + UNSEEN) for d in domains]


def domain_posteriors(docs: DataFrame, model: DataFrame, log_shares: list[float]) -> DataFrame:
    """doc_id, n_tokens (words between white space) and posteriors (one per
    domain, adding up to 1) for every row of ``docs`` (doc_id, text). Texts
    without a known word get the domains' shares."""
    of = range(len(log_shares))
    n_tokens = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), WHITE_SPACE), "")).cast("long")
    # Counted before the words are spread over rows, or it would be counted for each of them.
    counted = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text", n_tokens.alias("n_tokens"))
    words = counted.select("row_id", "doc_id", "n_tokens", F.explode(_words("text")).alias("word"))
    # The model holds at most MODEL_WORDS + 1 rows.
    sums = words.join(F.broadcast(model), "word").groupBy("row_id").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_tokens").alias("n_tokens"), F.sum("known").alias("n_known"), *[F.sum(f"l{i}").alias(f"s{i}") for i in of]
    )
    evidence = F.least(F.lit(1.0), F.lit(EVIDENCE_WORDS) / F.greatest(F.col("n_known"), F.lit(1)))
    scores = sums.select("doc_id", "n_tokens", F.array(*[log_shares[i] + evidence * F.col(f"s{i}") for i in of]).alias("z"))
    powers = scores.select("doc_id", "n_tokens", F.transform("z", lambda x: F.exp(x - F.array_max("z"))).alias("e"))
    total = F.aggregate("e", F.lit(0.0), lambda a, x: a + x)
    return powers.select("doc_id", "n_tokens", F.transform("e", lambda x: x / total).alias("posteriors"))


def _rate(steps: list[np.ndarray]) -> Column:
    """A document's rate after the steps: 1 at first, never below zero."""
    if not steps:
        return F.lit(1.0)
    taken = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    move = lambda step: reduce(add, [step[k] * F.col("posteriors")[k] for k in range(len(steps[0]))])
    return F.aggregate(taken, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - move(step)))


def fit_rates(members: DataFrame, targets: list[float]) -> Column:
    """The rate column for ``members`` (n_tokens, posteriors) that brings the
    domains' expected token totals as close to ``targets`` as rates of at
    least zero can. A domain without documents keeps its gap."""
    k = len(targets)
    share = lambda i: F.col("posteriors")[i]
    gram = members.agg(*[F.sum(F.col("n_tokens") * share(i) * share(j)) for i in range(k) for j in range(k)]).first()
    gram = np.array([x or 0.0 for x in gram]).reshape(k, k)
    inverse = np.linalg.pinv(gram, rcond=1e-9)
    goal, steps, length = np.array(targets), [], 1.0

    def surplus(taken: list[np.ndarray]) -> np.ndarray:
        sums = members.select("n_tokens", "posteriors", _rate(taken).alias("rate")).agg(
            *[F.sum(F.col("n_tokens") * F.col("rate") * share(i)) for i in range(k)]
        ).first()
        return np.array([x or 0.0 for x in sums]) - goal

    gap, moved = surplus(steps), True
    while moved and length > 0.1 and len(steps) < MAX_STEPS and np.abs(gap).max() > TOLERANCE * max(goal.sum(), 1.0):
        tried = [*steps, length * (inverse @ gap)]
        after = surplus(tried)
        if np.linalg.norm(after) < np.linalg.norm(gap):
            moved = np.linalg.norm(after) < 0.99 * np.linalg.norm(gap)
            steps, gap = tried, after
        else:
            length /= 2
    return _rate(steps)


def _copies(rate: str) -> Column:
    """A rate rounded up or down by a hash of doc_id."""
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return F.floor(F.col(rate) + draw)


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], repeats: bool = True) -> DataFrame:
    """doc_id, n_tokens, posteriors, rate and copies for every row of ``docs``
    (doc_id, text; other columns are ignored).

    ``labelled`` has text and domain, ``weights`` the share of tokens each
    domain shall get. The mix is as long as ``docs``; without ``repeats`` it is
    as long as it can be with no document taken twice. ``copies`` is the rate
    rounded up or down by a hash of doc_id, so that it is right on average.
    Empty texts have no tokens and get the rate of an average document."""
    domains = sorted(weights)
    members = stored(domain_posteriors(docs, *word_model(labelled, domains)), "domain-posteriors")
    n_tokens = members.agg(F.sum("n_tokens")).first()[0] or 0
    scale = n_tokens / sum(weights.values())
    rated = members.withColumn("rate", fit_rates(members, [weights[d] * scale for d in domains]))
    if not repeats:
        highest = rated.agg(F.max("rate")).first()[0] or 1.0
        rated = rated.withColumn("rate", F.col("rate") / F.lit(highest))
    names = F.array(*map(F.lit, domains))
    return rated.select("doc_id", "n_tokens", F.map_from_arrays(names, "posteriors").alias("posteriors"), "rate", _copies("rate").alias("copies"))


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates for every row of ``documents`` that give each language its target
    share. Learns the languages from the documents that ``labels`` covers."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing_rates(docs, labelled_languages(docs, read_table(spark, tables_dir, "labels")), LANGUAGE_TARGETS)


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text and domain (the language) of documents that have a label, MAX_LABELLED at most."""
    known = labels.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    return docs.join(F.broadcast(known), "doc_id", "left_semi").select("text", F.col("lang").alias("domain"))


def take_mix(docs: DataFrame, labels: DataFrame, weights: Mapping[str, float] | None = None, repeats: bool = False) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with their columns. With
    ``repeats`` the mix is as long as ``docs``: rows of scarce languages come
    several times. Otherwise each comes at most once, and the scarcest language
    limits the mix. Rows with one doc_id are taken alike."""
    rates = mixing_rates(docs, labelled_languages(docs, labels), weights or LANGUAGE_TARGETS, repeats)
    if repeats:
        mean = F.coalesce(F.try_divide(F.sum(F.col("rate") * F.col("n_tokens")), F.sum("n_tokens")), F.avg("rate"))
        taken = rates.groupBy("doc_id").agg(mean.alias("rate")).select("doc_id", F.explode(F.array_repeat(F.lit(0), _copies("rate").cast("int")))).select("doc_id")
        return docs.join(taken, "doc_id").select(*docs.columns)
    return docs.join(rates.where("copies > 0").select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)
