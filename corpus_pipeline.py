"""Turn raw documents into a training corpus: the stages in order, each over all that the last one kept.

``STAGES`` lists (name, function) pairs. A function takes the session, the documents and the folder of
the other tables, and returns a DataFrame. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm import decontamination, languages, mixing, simhash, toxicity
from ledgerlake.llm.tables import read, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without any letter and set ``lang`` to the identified language."""
    found = languages.identify_languages(docs.select(F.struct(*docs.columns).alias("doc"), "text"), languages.learn_from(docs, left_out=None))
    kept = found.where(F.col("lang_pred") != languages.UNDETERMINED)
    return kept.select(*((F.col("lang_pred") if c == "lang" else F.col("doc")[c]).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.learn_toxicity(docs, read(spark, base_dir, "labels"))
    scored = toxicity.score_toxicity(docs.select(F.struct(*docs.columns).alias("doc"), "text"), model)
    return scored.where("score < 0.5").select(*(F.col("doc")[c].alias(c) for c in docs.columns))


def _with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, which also tells apart different texts under one ``doc_id`` or none."""
    return docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once. A missing id comes
    first; of different texts with the same id, any may stand for a group."""
    keyed = _with_key(docs)
    groups = simhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), words_in_shingle=4, bits=4)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    row = Window.partitionBy("_key").orderBy("lang", "source")
    return keyed.join(first, "_key", "left_semi").withColumn("_row", F.row_number().over(row)).where("_row = 1").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not."""
    return decontamination.drop_contaminated(docs, read(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Half of the tokens, mixed to the default shares. ``epoch`` counts the uses of a document;
    repeated rows are used together. A column of the documents named ``domain`` or ``epoch`` is replaced."""
    keyed = _with_key(docs)
    chosen = mixing.mix(keyed.withColumn("doc_id", F.col("_key")), mixing.source_group(F.col("source")), mixing.default_weights(spark))
    uses = chosen.select(F.col("doc_id").alias("_key"), "domain", "epoch").distinct()
    kept = keyed.drop("domain", "epoch")
    return kept.join(uses, "_key").drop("_key")


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``. Each result is written before the next stage."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), f"stage_{name}")
    return docs
