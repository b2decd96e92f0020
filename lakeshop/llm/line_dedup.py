"""Fuzzy line deduplication across documents, in DataFrame operations only.

Lines are compared by their characters.  Equal lines are first reduced to one
row.  Each distinct line of five characters or more gets MinHash values over
all its five-character shingles, so that no text needs spaces.
Lines that agree in a band of values are candidates, and a pair counts if the
exact Jaccard similarity of the same shingles is at least ``SIMILARITY``.
Pairs whose shingle counts and parity bits prove them to be less similar are
left out before their texts are compared.  Union-find over these pairs gives
groups of lines, of which the first in document order stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.components import connected_components
from lakeshop.session import workspace

SIMILARITY = 0.8
SHINGLE = 5
SMALL_BUCKET = 16
# A pair of similarity s agrees in all values of a band with probability s ** 5, and so
# shares one of the 16 bands with 0.998 at 0.8.  With fewer values a band, large corpora
# have too many unlike lines that agree by chance.
BANDS, BAND_VALUES = 16, 5
ALL_SHINGLES = rf"(?s)(?=(.{{{SHINGLE}}}))"
PARITY_WORDS = 8
# With this many hashes a line, few of the 80 values stay unset.
LEAST_HASHES = 320


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it from there."""
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _lines(docs: DataFrame) -> DataFrame:
    """Every line, its place in the corpus and its digest.

    Empty lines separate paragraphs and are left out, also those of texts whose
    lines end in a carriage return.
    """
    place = F.col("doc_id").cast("decimal(20,0)") * F.lit(10_000_000_000).cast("decimal(11,0)") + F.col("line_no")
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(~F.col("line").isin("", "\r"))
            .select("doc_id", "line_no", "line", place.cast("decimal(32,0)").alias("place"),
                    F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")))


def _distinct_lines(lines: DataFrame) -> DataFrame:
    """One row for each distinct line: ``id``, digest, first place and copies."""
    grouped = lines.groupBy("h1", "h2").agg(F.min("place").alias("place"), F.count("*").alias("copies"))
    return _stored(grouped.withColumn("id", F.monotonically_increasing_id()), "distinct-lines")


def _signed(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """``id``, ``copies`` and each ``bucket`` of every distinct line that has shingles.

    The texts are dealt by place once and signed where they are.  The hash of a
    shingle says which of the line's values it may set, and each value is the
    least hash that falls to it.  Short lines hash their shingles several times
    over; a later round counts only where the earlier ones left a value unset.
    """
    place = "pmod(place, 10000000000BD)"
    first = distinct.select(F.expr(f"(place - {place}) div 10000000000BD").alias("doc_id"),
                            F.expr(f"CAST({place} AS int)").alias("line_no"), "id", "copies")
    # Four bytes a character, so that a shingle is cut out without looking for it.
    texts = (lines.where(F.length("line") >= SHINGLE).select("doc_id", "line_no", "line")
             .join(first.hint("merge"), ["doc_id", "line_no"])
             .select("doc_id", "line_no", "id", "copies", F.encode("line", "UTF-32").alias("points"))
             .withColumn("last", (F.length("points") / 4 - SHINGLE).cast("int")))
    rounds = F.ceil(F.lit(LEAST_HASHES) / (F.col("last") + 1)).cast("int")
    starts = (texts.select("*", F.explode(F.sequence(F.lit(0), rounds - 1)).alias("round"))
              .select("*", F.explode(F.sequence(F.lit(0), "last")).alias("at")))
    key = ["doc_id", "line_no", "id", "copies"]
    hashes = starts.select(*key, "round", F.xxhash64(
        "round", F.substring("points", F.col("at") * 4 + 1, F.lit(SHINGLE * 4))).alias("h"))
    # The lowest nine bits choose the value, the others are compared.
    n_value = F.shiftright(F.col("h").bitwiseAND(F.lit(511)) * (BANDS * BAND_VALUES), 9).cast("int")
    order = F.shiftrightunsigned("h", 10).bitwiseOR(F.shiftleft(F.col("round").cast("long"), 54))
    values = hashes.select(*key, n_value.alias("n_value"), order.alias("order")).select(
        *key, (F.col("n_value") % BANDS).alias("band"), F.expr(f"n_value div {BANDS}").alias("nth"), "order")
    banded = values.groupBy(*key, "band").agg(*[
        F.min(F.when(F.col("nth") == n, F.col("order"))).alias(f"value{n}") for n in range(BAND_VALUES)])
    bucket = F.xxhash64("band", *[F.coalesce(f"value{n}", F.lit(-1)) for n in range(BAND_VALUES)])
    return _stored(banded.select("id", "copies", bucket.alias("bucket")), "line-bands")


def _candidates(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs that share a band: all of small buckets, and members with their large bucket.

    A bucket's leader is its most copied line, which most others are likely to
    derive from.
    """
    shared = _stored(signed.groupBy("bucket").agg(F.count("*").alias("n"), F.max_by("id", "copies").alias("leader"))
                     .where("n > 1"), "shared-buckets")
    members = _stored(signed.drop("copies").join(shared, "bucket"), "line-buckets")
    small = members.where(F.col("n") <= SMALL_BUCKET).select("bucket", "id")
    pairs = (small.withColumnRenamed("id", "a").join(small.withColumnRenamed("id", "b"), "bucket")
             .where("a < b").select("a", "b"))
    return pairs, members.where(F.col("n") > SMALL_BUCKET)


def _marks(texts: DataFrame) -> DataFrame:
    """``id`` and ``marks``: the number of distinct shingles, ``size``, and their ``parity`` bits.

    Each shingle flips one of 512 bits, so two lines differ in at least as many
    shingles as bits.
    """
    shingles = F.array_distinct(F.regexp_extract_all("line", F.lit(ALL_SHINGLES), F.lit(1)))
    hashed = texts.select("id", F.explode(shingles).alias("shingle")).select("id", F.xxhash64("shingle").alias("h"))
    flipped = hashed.select("id", F.col("h").bitwiseAND(F.lit(PARITY_WORDS - 1)).alias("word"), F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftright("h", 8).bitwiseAND(F.lit(63)).cast("int")).alias("bit"))
    words = [F.bit_xor(F.when(F.col("word") == n, F.col("bit")).otherwise(0)).alias(f"word{n}") for n in range(PARITY_WORDS)]
    return flipped.groupBy("id").agg(F.count("*").cast("int").alias("size"), *words).select(
        "id", F.struct("size", F.array(*[f"word{n}" for n in range(PARITY_WORDS)]).alias("parity")).alias("marks"))


def _may_be_similar(x: str, y: str) -> Column:
    """False only for lines that are surely less than ``SIMILARITY`` alike.

    Of sets with similarity s, at most (1 - s) / (1 + s) of both sizes' sum differs.
    """
    most = (F.col(f"{x}.size") + F.col(f"{y}.size")) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    bits = sum((F.bit_count(F.col(f"{x}.parity")[n].bitwiseXOR(F.col(f"{y}.parity")[n])) for n in range(PARITY_WORDS)),
               F.lit(0))
    return (F.abs(F.col(f"{x}.size") - F.col(f"{y}.size")) <= most) & (bits <= most)


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs, with both numbers of shingles, whose lines' shingle sets have at least the wanted Jaccard similarity."""
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("x")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("line").alias("y")), "b"))
    x, y = (F.regexp_extract_all(side, F.lit(ALL_SHINGLES), F.lit(1)) for side in ("x", "y"))
    # shared / (n_x + n_y - shared) >= SIMILARITY, with the costly side written once
    shared = F.size(F.array_intersect(x, y)) * (1 + SIMILARITY)
    return both.where(shared >= SIMILARITY * (F.col("n_x") + F.col("n_y")) - 1e-6).select("a", "b")


def _similar_pairs(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Links that connect all similar lines that share a band.

    In a bucket of many lines each is compared with its leader.  Lines that no
    link connects with the leader are then compared with the bucket's other
    lines, as far as these belong to other groups.
    """
    pairs, large = _candidates(_signed(_lines(docs), distinct))
    stars = large.where("id <> leader").select(F.least("leader", "id").alias("a"), F.greatest("leader", "id").alias("b"))
    pairs = _stored(pairs.union(stars).distinct(), "line-pairs")
    used = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = _stored(used.join(distinct.select("id", "place"), "id"), "compared-lines")
    texts = _stored(_lines(docs).select("place", "line").join(wanted, "place").select("id", "line"), "line-texts")
    marks = _stored(_marks(texts), "line-marks")
    possible = (pairs.join(marks.select(F.col("id").alias("a"), F.col("marks").alias("x")), "a")
                .join(marks.select(F.col("id").alias("b"), F.col("marks").alias("y")), "b")
                .where(_may_be_similar("x", "y")).select("a", "b", F.col("x.size").alias("n_x"), F.col("y.size").alias("n_y")))
    similar = _stored(_similar(possible, texts), "line-links")
    if large.isEmpty():
        return similar
    groups = connected_components(similar)
    members = (large.join(marks, "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
               .join(groups.select(F.col("node").alias("leader"), F.col("component").alias("first")), "leader", "left")
               .select("bucket", "id", "marks", F.coalesce("component", "id").alias("group"),
                       F.coalesce("first", "leader").alias("leading")))
    members = _stored(members, "line-members")
    apart = members.where(F.col("group") != F.col("leading")).select(
        "bucket", F.col("id").alias("a"), F.col("marks").alias("x"), F.col("group").alias("a_group"))
    others = members.select("bucket", F.col("id").alias("b"), F.col("marks").alias("y"), F.col("group").alias("b_group"),
                            (F.col("group") == F.col("leading")).alias("led"))
    rest = (apart.join(others, "bucket").where(F.col("a_group") != F.col("b_group")).where("led or a < b")
            .where(_may_be_similar("x", "y")).select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                F.when(F.col("a") < F.col("b"), F.col("x.size")).otherwise(F.col("y.size")).alias("n_x"),
                F.when(F.col("a") < F.col("b"), F.col("y.size")).otherwise(F.col("x.size")).alias("n_y")).distinct())
    more = _similar(_stored(rest, "line-rest"), texts)
    return groups.select(F.col("component").alias("a"), F.col("node").alias("b")).union(more)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to drop: ``doc_id`` and the sorted numbers ``dropped``, from 0.

    Only documents that lose a line are listed.  Lines of fewer than five
    characters have no shingles and are dropped only if they repeat exactly.
    Empty lines always stay.
    """
    distinct = _distinct_lines(_lines(docs))
    groups = connected_components(_similar_pairs(docs, distinct))
    grouped = groups.join(distinct, groups["node"] == distinct["id"]).select("component", "h1", "h2", "place")
    first = grouped.groupBy("component").agg(F.min("place").alias("keep"))
    similar = grouped.join(first, "component").select("h1", "h2", "keep")
    equal = (distinct.where("copies > 1").select("h1", "h2", F.col("place").alias("keep"))
             .join(similar.select("h1", "h2"), ["h1", "h2"], "left_anti"))
    return (_lines(docs).select("doc_id", "line_no", "place", "h1", "h2")
            .join(similar.union(equal), ["h1", "h2"]).where("place <> keep")
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("dropped")))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without lines that repeat, exactly or nearly, an earlier one.

    All columns stay; ``n_lines`` and ``n_dropped`` are added, or replaced.  The order of
    lines is that of document ids and then of places.  A document may lose all
    its lines and then has an empty text.  A NULL text stays NULL and has no
    lines.  Rows that repeat an id and text are treated alike.
    """
    dropped = repeated_lines(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")))
    # A byte for each line up to the last dropped one, so that a line's fate is found in one step.
    marks = F.encode(F.array_join(F.transform("dropped", lambda n, i: F.concat(
        F.repeat(F.lit("0"), n - F.when(i > 0, F.element_at("dropped", i)).otherwise(-1) - 1), F.lit("1"))), ""), "UTF-8")
    lines = F.split(F.col(f"row.{text}"), "\n")
    kept = F.filter(lines, lambda line, i: F.substring("marks", i + 1, F.lit(1)) != F.lit(b"1"))
    joined = docs.select(F.struct("*").alias("row")).join(
        dropped.select("doc_id", F.size("dropped").alias("n_dropped"), marks.alias("marks")),
        F.col(f"row.{doc_id}") == F.col("doc_id"), "left")
    fewer = F.when(F.col("marks").isNull(), F.col(f"row.{text}")).otherwise(F.array_join(kept, "\n"))
    added = {"n_lines": F.coalesce(F.size(lines), F.lit(0)), "n_dropped": F.coalesce("n_dropped", F.lit(0))}
    return joined.select(*[fewer.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c not in added],
                         *[value.alias(c) for c, value in added.items()])
