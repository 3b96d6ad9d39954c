"""From raw documents to token ids: the steps that turn a crawl into training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.llm.decontaminate import drop_leaking
from reelstats.llm.jaccard_join import keep_one_of_each
from reelstats.llm.language_id import keep_identified
from reelstats.llm.repeated_text import without_repeats
from reelstats.llm.sentencepiece_codec import default_model_path, encode_texts
from reelstats.sources import read_tables
from reelstats.sources.tables import work_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, as they hold no letter."""
    return keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return keep_one_of_each(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document already holds."""
    return without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an evaluation item."""
    return drop_leaking(docs, *read_tables(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids that training reads."""
    return encode_texts(docs, default_model_path()).drop("decoded")


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_text),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Each stage's result is written to a new folder under the session's shared
    checkpoint folder and read again, so a lost executor never costs more than
    one stage.
    """
    (docs,) = read_tables(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
