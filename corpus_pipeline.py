"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and
returns the documents that go on, with the columns of ``documents``; the last
returns the packed pieces.  ``run`` applies them to the ``documents`` table,
writing each result as Parquet and reading it again for the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.llm.byte_bpe import tokenizer_file
from lakeshop.llm.language_id import language_samples, predict_languages
from lakeshop.llm.line_dedup import drop_repeated_lines
from lakeshop.llm.packing import pack_documents
from lakeshop.llm.personal_data import redact_documents
from lakeshop.llm.simhash_groups import near_groups
from lakeshop.session import workspace
from lakeshop.sources.tables import load_table

# A text's own language replaces the stated one from this score on.
SURE = 0.99


def _sized(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` counted anew, if they have it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and set the language of the others by their text.

    A stated language stays where the text is too short to tell for sure.
    Without labelled documents to learn from, all stay as stated.  Of rows that
    share an id, all get the language that is surest.  Other columns may have any names.
    """
    worded = docs.where(F.col("text").rlike(r"\p{L}"))
    samples = language_samples(worded)
    if not samples:
        return worded
    found = (predict_languages(worded, samples)
             .groupBy("doc_id").agg(F.max(F.struct("score", "lang_pred")).alias("found")))
    rows = worded.select(F.struct("*").alias("row"))
    lang = F.when(F.col("found.score") >= SURE, F.col("found.lang_pred")).otherwise(F.coalesce("row.lang", "found.lang_pred"))
    return (rows.join(found, F.col("row.doc_id") == F.col("doc_id"), "left")
            .select(F.col("row").withField("lang", lang).alias("row")).select("row.*"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents that had no others.

    Other columns may have any names.
    """
    fewer = drop_repeated_lines(docs.select("doc_id", "text", F.struct("*").alias("row")))
    kept = fewer.where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    return _sized(kept.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*"))


def deduplicate_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_groups(docs, shingle_words=4, radius=4)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return _sized(redact_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences of one language each."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), apart="lang")


STAGES = [
    ("language ID", identify_language),
    ("line dedup", deduplicate_lines),
    ("SimHash near-dedup", deduplicate_documents),
    ("PII", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = workspace(spark, "pipeline-" + name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
