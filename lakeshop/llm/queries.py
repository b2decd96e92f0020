"""The text, page and vector jobs over a folder of tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.llm.byte_bpe import round_trip_documents, tokenizer_file
from lakeshop.llm.digest_index import DigestIndex
from lakeshop.llm.language_id import language_samples, predict_languages
from lakeshop.llm.line_dedup import drop_repeated_lines
from lakeshop.llm.main_text import extract_main_text
from lakeshop.llm.packing import pack_documents
from lakeshop.llm.personal_data import find_personal_data
from lakeshop.llm.quality_model import fit_quality, score_quality
from lakeshop.llm.simhash_groups import near_groups
from lakeshop.llm.topk_search import scaled_vectors, top_k
from lakeshop.llm.warc import archive_pages
from lakeshop.session import materialize
from lakeshop.sources.tables import load_table


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(load_table(spark, folder, "documents"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str):
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in ("email", "ip", "card", "phone")],
                        F.sha2(listed("exact"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and digests of its ids and of the decoded text."""
    converted = round_trip_documents(load_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return converted.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return drop_repeated_lines(load_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_dropped", "text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = materialize(scaled_vectors(load_table(spark, folder, "embeddings"), "vec_id", "embedding", 256))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, decided by a new digest index."""
    index = DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}")
    return index.add(load_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return pack_documents(load_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of four-word shingles and the groups within four bits."""
    groups = near_groups(load_table(spark, folder, "documents"), shingle_words=4, radius=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = load_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return (predict_languages(docs, language_samples(docs.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the archives it was written to."""
    return (archive_pages(spark, load_table(spark, folder, "pages")).where("is_last")
            .select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(load_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labelled ones."""
    docs = load_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(docs, load_table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
