"""From raw documents to token ids for training, stage by stage.

Every stage gets what the one before kept. All but the last return the columns
of ``documents``, so stages can be left out or run alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import fertility, mixing, pieces, secrets, signature_trees
from tickwright.llm.storage import stored


def _model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts that are too short, repeat themselves, or fit the vocabulary unlike others of their language."""
    return fertility.judge(docs, _model()).where("kept").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    return signature_trees.drop_near_copies(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials and keys by their kind; every document stays."""
    return secrets.redact(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Orders the documents so that any stretch holds the sources by their weights, the square roots of their sizes."""
    return mixing.mix(docs, mixing.natural_weights(docs)) if docs.head(1) else docs


def sentence_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes every text, with its next best segmentations for sampling; ``place`` orders the rows as the files of ``docs`` do."""
    file = F.col("_metadata.file_name")
    part = F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("long")
    placed = docs.select("*", F.struct(part.alias("part"), file.alias("file"), F.col("_metadata.row_index").alias("row")).alias("place"))
    placed = placed.repartitionByRange("place").sortWithinPartitions("place")
    return pieces.encode(placed, _model(), keep=["doc_id", "lang", "source", "place"])


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scans", secret_scans),
    ("source mix", source_mix),
    ("sentence pieces", sentence_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; each stage's result is written before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
