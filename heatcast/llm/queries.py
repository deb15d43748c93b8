"""The text operations applied to a folder of tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds
``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``, and works
on whole tables.  Those that use a tokenizer also take the folder of tokenizer
files, by default the one named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcast.llm import (byte_bpe, hard_negatives, infilling, language, near_duplicates, packing, quality, repeats, secrets,
                          toxicity, vector_search)
from heatcast.llm.sampling import remainder
from heatcast.sources.tables import read_table


def _tokenizer(folder: str | None, name: str) -> str:
    return byte_bpe.read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def pack_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2,048 tokens."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"),
                                    _tokenizer(tokenizer_dir, "byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = remainder("doc_id", 4) == 2
    dictionaries = language.learn_dictionaries(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), language.identify_language("text", dictionaries).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def encode_and_decode(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes that they decode to."""
    definition = _tokenizer(tokenizer_dir, "byte_bpe_50k.tiktoken")
    ids = read_table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode_text("text", definition).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(byte_bpe.decode_ids("ids", definition), 256).alias("decoded_sha256"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    documents = read_table(spark, data_dir, "documents")
    ratios = secrets.fit_markov_models(secrets.labelled_tokens(documents))
    found = documents.select("doc_id", secrets.secret_spans(F.col("text"), ratios).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = secrets.span_text(F.filter("spans", lambda s: s["kind"] != secrets.RANDOM))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(base, 256).alias("base_sha256"),
                        secrets.span_text(F.col("spans")).alias("spans"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its group of near-duplicates."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def check_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    documents = read_table(spark, data_dir, "documents")
    references = quality.learn_references(documents)
    return documents.select("doc_id", quality.assess_quality("text", references).alias("found")).select("doc_id", "found.*")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents is held out from training."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = remainder("doc_id", 5) == 0
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth id."""
    return vector_search.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut at lines and rearranged for infilling, with digests of the result and of the text restored from it."""
    found = infilling.fill_in_middle("text", "doc_id").alias("found")
    rows = read_table(spark, data_dir, "documents").select("doc_id", found).select("doc_id", "found.*")
    restored = infilling.restore_text(F.col("output"), F.col("form"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those that belong to repeats of earlier passages, and a digest of the others."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector.  One label in seven is taken for the next one, as mislabelled rows would be."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, label=label)
