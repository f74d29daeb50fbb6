"""From raw documents to token files, stage by stage.

Each stage takes (spark, docs, tables_dir), where ``docs`` is what the stage
before it kept, and returns a DataFrame. ``run`` writes every stage's result to
the session's shared folder and reads it back for the next one, so a lost
executor never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catload.llm import mixing, phrases, quality, simhash, token_files
from catload.session import stored
from catload.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage go."""
    return phrases.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix gives each language its share of the tokens: documents of scarce
    languages are repeated, and only those of languages over their share thinned."""
    return mixing.take_mix(docs, read_table(spark, tables_dir, "labels"), repeats=True)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of what is left; one row for each document in them."""
    return token_files.token_round_trip(docs)


STAGES = [
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("language mix", mix_languages),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
