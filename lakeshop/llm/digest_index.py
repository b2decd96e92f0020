"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A delivery of documents
is reduced to one row per distinct text, compared with the index by a
sort-merge anti-join that reads the index in place, and what is new is
appended.  Only digests and ids travel; texts are read once and stay where
they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, length in code points and SHA-256 of each text.

    White space does not count: texts that differ only there have the same
    digest.  A NULL text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        F.length(whole).alias("n_chars"),
        F.sha2(F.regexp_replace(whole, WHITE_SPACE, ""), 256).alias("text_sha256"),
    )


class DigestIndex:
    """The texts known so far, one row each, kept as a bucketed table.

    ``buckets`` fixes the number of buckets when the table is first written;
    choose it for the size the index will reach (some 100 MB a bucket).
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int = 32):
        self.spark = spark
        self.table = table
        self.buckets = buckets

    def known(self) -> DataFrame | None:
        return self.spark.table(self.table) if self.spark.catalog.tableExists(self.table) else None

    def add(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """Deduplicate a delivery, append its new texts and say what stays.

        Returns one row per document: ``doc_id``, ``keep_id`` (the document
        that stays for this text), ``group_size`` (documents of this delivery
        with this text), ``kept`` and ``text_sha256``.  A text that an earlier
        delivery brought keeps the document recorded then.  Otherwise the
        longest original text stays, and of equally long ones the smallest id.
        Rows with the same id and text are each returned.  An empty delivery
        returns no rows and leaves the index as it was.
        """
        digests = materialize(text_digests(docs, doc_id, text))
        groups = materialize(
            digests.groupBy("text_sha256").agg(
                F.count("*").alias("group_size"),
                F.min(F.struct((-F.col("n_chars")).alias("longest"), "doc_id")).alias("best"))
            .select("text_sha256", "group_size", F.col("best.doc_id").alias("best_id")))
        known = self.known()
        if known is None:
            new, keep = groups, groups.withColumnRenamed("best_id", "keep_id")
        else:
            new = groups.join(known.hint("merge"), "text_sha256", "left_anti")
            keep = materialize(
                groups.join(known.hint("merge"), "text_sha256", "left")
                .select("text_sha256", "group_size", F.coalesce("keep_id", "best_id").alias("keep_id")))
        (new.select("text_sha256", F.col("best_id").alias("keep_id"))
         .repartition(self.buckets, "text_sha256")
         .write.mode("append").format("parquet")
         .bucketBy(self.buckets, "text_sha256").sortBy("text_sha256").saveAsTable(self.table))
        return digests.join(keep, "text_sha256").select(
            "doc_id", "keep_id", "group_size",
            F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")
