"""The text operators applied to the landed ``documents`` table; each takes the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import fertility, grammar, importance, merkle, mixing, phrases, pieces, secrets, signature_trees, suffix_arrays, super_kmers, toxicity
from tickwright.llm.storage import stored
from tickwright.session import fresh_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokeniser's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_fertility(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's base measures and whether its tokeniser fertility lies in its language's band."""
    judged = fertility.judge(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"), ["doc_id"])
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    more = ["n_tokens", "letters_per_token", "byte_share", "token_entropy"]
    return judged.select("doc_id", *(f"measures.{c}" for c in base), "base_failed", "kept", *(f"measures.{c}" for c in more))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and keys in every document, found by one automaton pass over its text."""
    return secrets.find_secrets(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; a fifth of the documents, by a checksum of the id, is held out from training."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out)), ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 35-word passages that occur anywhere else."""
    cut = super_kmers.drop_repeated_passages(documents(spark, folder))
    return cut.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "n_spans")


def repeated_byte_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte passages that occur earlier."""
    cut = suffix_arrays.drop_repeated_bytes(documents(spark, folder))
    return cut.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that share nine tenths of their three-word shingles, directly or through others."""
    return signature_trees.groups(documents(spark, folder), 3, 90).select("doc_id", "n_shingles", "component_id")


def grammar_compressed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the compressed id files, as read back from them."""
    path = fresh_dir(spark, "token-ids")
    grammar.write_ids(documents(spark, folder), path, tokenizer_file("word_bpe_49k.json"), end=2)
    return grammar.read_ids(spark, path, with_ids=False)


def merkle_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's hash tree, that of an edited text, and how alike they and the next document's are."""
    return merkle.compare_with_edits(documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's slot when sources are mixed by the square roots of their sizes."""
    docs = documents(spark, folder)
    if not docs.head(1):
        return docs.select("doc_id", "source", F.lit(0).cast("long").alias("mix_slot"), F.lit(0).cast("long").alias("mix_offset"))
    return mixing.place(docs, mixing.natural_weights(docs)).select("doc_id", "source", "mix_slot", "mix_offset")


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's best segmentations into pieces, and the digest of what the best decodes to."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = pieces.decode(pieces.encode(documents(spark, folder), model, keep=["doc_id"]), model)
    return decoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", "alternatives", F.sha2("decoded", 256).alias("decoded_sha256"))


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the ``benchmark`` texts by hashed words, and its rank in a draw of a tenth by it."""
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    return importance.resample(documents(spark, folder), target).select("doc_id", "n_features", "weight", "score", "rank")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two to four words that hold together most firmly, for each language of the documents."""
    return phrases.collocations(documents(spark, folder))
