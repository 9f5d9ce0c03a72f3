"""From raw documents to packed training sequences.

Each stage of ``STAGES`` takes the documents that the one before left and gives
back documents; the last gives the pieces of packed sequences. Every row is a
document of its own, also where doc_ids repeat or are null. Further columns are
kept as they are, whatever their names; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digiscore.llm import ngram_join, packing, quality_rules, secret_scan, source_mixing
from digiscore.llm.common import mark_ids, staged, table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; a null, empty or blank text does not."""
    model = quality_rules.fit(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality_rules.judge(F.col("text"), *model)["kept"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each component of similar documents the one with the smallest id.

    Groups follow the usual terms for near duplicates: five-word shingles and a
    similarity of 0.8. A row without a doc_id is kept only if its whole component
    has none. Null, empty and blank texts are like no other and stay.
    """
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("doc")), "rows")
    groups = ngram_join.similar_documents(rows.select(F.col("row_id").alias("doc_id"), "doc.text"), n=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("row_id"), "component_id").join(rows.select("row_id", "doc.doc_id"), "row_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row_id")
    copies = staged(rows.select("row_id").join(kept, "row_id", "left_anti"), "copies")
    return mark_ids(rows, copies, "row_id", "is_copy").where("not is_copy").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret in a text replaced by a mark; null and empty texts stay as they are."""
    return secret_scan.masked(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many tokens as before, with sources, languages and topics at their target weights.

    Documents of rare kinds can come several times, those of frequent kinds can be
    left out, and so are texts without words. Copies are dealt out by hash, so that
    they do not follow each other in the packed sequences.
    """
    mixed = source_mixing.with_copies(docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("doc")))
    copies = mixed.select("doc", F.posexplode(F.array_repeat(F.lit(True), F.col("mixed.copies").cast("int"))).alias("copy", "is_drawn"))
    return copies.repartition(F.xxhash64("doc.doc_id", "doc.text", "copy")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, cut into sequences of equal length; a null text counts as an empty one."""
    return packing.pack(docs, packing.tokenizer_text())


STAGES = [
    ("quality rules", reject_low_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("secret scans", mask_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, each written and read again before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
