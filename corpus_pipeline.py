"""Documents made ready for training: cleaned, without near-copies and secrets, packed into sequences.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)``
and works on what the stage before it kept; all but the last return the
columns of ``docs``.  :func:`run` writes each stage's result to the checkpoint
folder and reads it again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcast.llm import byte_bpe, language, near_duplicates, packing, secrets, toxicity
from heatcast.session import scratch_path
from heatcast.sources.tables import read_table

#: A column name that no table is expected to have.
_FOUND = "_found_by_stage"


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear; the dictionaries are learned from all documents with a language."""
    dictionaries = language.learn_dictionaries(read_table(spark, data_dir, "documents"))
    found = docs.withColumn(_FOUND, language.identify_language("text", dictionaries))
    return found.where(F.col(_FOUND)["accepted"]).drop(_FOUND)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    model = toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return docs.withColumn(_FOUND, toxicity.toxicity_score("text", model)).where(F.col(_FOUND) < 0.5).drop(_FOUND)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    A document is known by its id and text together, so that different texts
    with one id, or without an id, are judged each on its own.
    """
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("said"))
    keyed = docs.withColumn(_FOUND, own)
    groups = near_duplicates.near_duplicate_groups(keyed, id_col=_FOUND)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(_FOUND)).distinct()
    return keyed.join(first, _FOUND, "left_semi").dropDuplicates([_FOUND]).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    ratios = secrets.fit_markov_models(secrets.labelled_tokens(docs))
    return docs.withColumn("text", secrets.mask_spans(F.col("text"), secrets.secret_spans(F.col("text"), ratios)))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, in pieces with their places in training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, byte_bpe.read_tokenizer(path))


STAGES = [
    ("language", keep_identified_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
