"""Document fingerprints as hash trees over sections, paragraphs and sentences.

Every node's digest covers what lies below it, so equal roots mean equal texts
and a comparison only needs to follow branches that differ. Everything is built
from Spark's own functions.

A fingerprint reads ``root:section;section;...``. A section is
``paragraph,paragraph,...`` and a paragraph lists the first eight hexadecimal
digits of each sentence's digest, separated by spaces. Sections end at blank
lines, paragraphs at line ends; separators belong to what they end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.storage import stored

SECTION_END, PARAGRAPH_END, SENTENCE_END = r"(?<=\n\n)", r"(?<=\n)", r"(?<=[.!?] )"
SHOWN = 8
#: Stands for a missing id in the order of documents.
NO_ID = -(1 << 63)


def _pieces(text: Column, end: str) -> Column:
    return F.filter(F.split(text, end), lambda piece: piece != "")


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the fingerprint of a text column; a null text counts as empty."""
    digests = F.transform(
        _pieces(F.coalesce(text, F.lit("")), SECTION_END),
        lambda section: F.transform(
            _pieces(section, PARAGRAPH_END),
            lambda paragraph: F.transform(_pieces(paragraph, SENTENCE_END), lambda sentence: F.md5(sentence)),
        ),
    )
    leaves = F.col(f"_{name}")
    root = F.sha2(F.concat_ws("", F.transform(leaves, lambda s: F.md5(F.concat_ws("", F.transform(s, lambda p: F.md5(F.concat_ws("", p))))))), 256)
    shown = F.concat_ws(";", F.transform(leaves, lambda s: F.concat_ws(",", F.transform(s, lambda p: F.concat_ws(" ", F.transform(p, lambda d: F.left(d, F.lit(SHOWN))))))))
    return df.withColumn(f"_{name}", digests).withColumn(name, F.concat(root, F.lit(":"), shown)).drop(f"_{name}")


def _sentences(fingerprint: Column) -> Column:
    return F.array_distinct(F.split(F.element_at(F.split(fingerprint, ":"), 2), "[ ,;]"))


def likeness(a: Column, b: Column) -> Column:
    """The share of sentences that two fingerprints have in common: 1 for equal ones, 0 without any."""
    x, y = _sentences(a), _sentences(b)
    return F.when(a == b, 1.0).otherwise(2.0 * F.size(F.array_intersect(x, y)) / (F.size(x) + F.size(y)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions of the paragraphs, counted through all sections from 0, that differ or that only one text has."""
    x, y = (F.split(F.element_at(F.split(side, ":"), 2), "[,;]") for side in (a, b))
    differs = F.transform(F.arrays_zip(x.alias("x"), y.alias("y")), lambda pair, i: F.when(~pair["x"].eqNullSafe(pair["y"]), i))
    return F.when(a == b, F.array().cast("array<int>")).otherwise(F.filter(differs, lambda i: i.isNotNull()))


def successors(ids: DataFrame) -> DataFrame:
    """For each distinct ``id`` the next greater one as ``next``; the greatest is followed by the least.

    Ids are dealt out by range, and only each range's least id is seen together.
    """
    ranges = stored(ids.distinct().repartitionByRange("id").withColumn("range", F.spark_partition_id()))
    least = ranges.groupBy("range").agg(F.min("id").alias("least"))
    following = least.select("range", F.coalesce(F.lead("least").over(Window.orderBy("range")), F.min("least").over(Window.partitionBy(F.lit(1)))).alias("following"))
    inner = F.lead("id").over(Window.partitionBy("range").orderBy("id"))
    return ranges.withColumn("inner", inner).join(following, "range").select("id", F.coalesce("inner", "following").alias("next"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints every text, the text with its second half replaced from the next document, and their likeness.

    The last half of the characters, rounded down, gives way to as many from the
    beginning of the document with the next greater ``doc_id``, after the last
    that of the first. Rows without an id come first. Rows that repeat an id
    are each compared with the same next text, the least of those with its id.
    """
    text = F.coalesce("text", F.lit(""))
    own = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), text.alias("text"))
    order = successors(own.select("id"))
    halves = own.groupBy("id").agg(F.max(F.floor(F.char_length("text") / 2)).alias("half"))
    wanted = order.join(halves, "id").select(F.col("id").alias("to"), F.col("next").alias("id"), "half")
    sent = own.join(wanted, "id").select("to", F.left("text", F.col("half").cast("int")).alias("begin"), "text")
    sent = with_fingerprint(sent, "text", "next_fingerprint").groupBy("to").agg(F.min(F.struct("begin", "next_fingerprint")).alias("following"))
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.left("text", size - half), F.left("following.begin", half))
    both = own.join(sent.withColumnRenamed("to", "id"), "id").select("id", "text", size.cast("long").alias("n_chars"), "following.next_fingerprint", edited.alias("edited"))
    both = with_fingerprint(with_fingerprint(both, "text", "fingerprint"), "edited", "edited_fingerprint")
    return both.select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
