"""Turn the ``documents`` table into packed training sequences, stage by stage.

Each stage takes the rows that the one before it kept, written as Parquet in between, so a run
can be resumed and a lost executor costs one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession

from logyard.llm import mixing, near_duplicates, packing, quality_classifier, quality_rules
from logyard.llm.tables import read_table, stored


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject texts that are too short, repetitive or full of symbols."""
    return quality_rules.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_low_scores(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the classifier, trained on the whole table's labels, scores as poor."""
    return quality_classifier.keep_good(docs, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents in proportion to its target, some of them twice."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokenized documents in sequences of full length."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", drop_rule_breakers),
    ("quality classifier", drop_low_scores),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
