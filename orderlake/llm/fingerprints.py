"""64-bit SimHash fingerprints of texts, and the search for all that differ in few bits.

Each distinct word of a text votes on every bit with its own hash, weighted by
its length, so that long and telling words count for more than "the"; the
majority sets the bit. Alike texts get fingerprints that differ in few bits.
Two fingerprints within a radius of r bits, cut into r + 2 blocks, agree on at
least two blocks. A table for each pair of blocks, keyed by their bits, therefore
finds every neighbour by equality. Everything is built from DataFrame expressions."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import Workspace, read

BITS = 64
WORD_BREAK = r"[\x20\x09-\x0D]+"
RADIUS = 3


def _signed(value: int) -> Column:
    return F.lit(value - (1 << BITS) if value >> (BITS - 1) else value).cast("long")


def with_fingerprints(rows: DataFrame, keys: list[str], texts: str) -> DataFrame:
    """``rows`` by ``keys``, with the fingerprint of each text in the array column ``texts``.

    Keys must tell rows apart. Votes are summed two to a number: bit i in the lower
    half of sum i, bit i + 32 in its upper half. A text without words gets 0."""
    words = (rows.select(*keys, F.posexplode(texts).alias("_side", "_text"))
             .select(*keys, "_side", F.explode_outer(F.array_distinct(F.split("_text", WORD_BREAK))).alias("_word"))
             .select(*keys, "_side", F.xxhash64("_word").alias("_hash"), F.length("_word").cast("long").alias("_weight")))
    half = BITS // 2
    pair = F.lit((1 << half) + 1).cast("long")
    votes = [F.sum(F.shiftright("_hash", i).bitwiseAND(pair) * F.col("_weight")).alias(f"_votes{i}") for i in range(half)]
    sums = words.groupBy(*keys, "_side").agg(F.sum("_weight").alias("_total"), *votes)
    bits = []
    for i in range(half):
        low, high = F.col(f"_votes{i}").bitwiseAND(F.lit((1 << half) - 1)), F.shiftright(f"_votes{i}", half)
        bits += [F.when(2 * low > F.col("_total"), _signed(1 << i)).otherwise(0), F.when(2 * high > F.col("_total"), _signed(1 << (i + half))).otherwise(0)]
    return sums.select(*keys, "_side", reduce(Column.bitwiseOR, bits).alias("_bits")).groupBy(*keys).agg(
        F.max(F.when(F.col("_side") == 0, F.col("_bits"))).alias("fingerprint"),
        F.max(F.when(F.col("_side") == 1, F.col("_bits"))).alias("edited_fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def fingerprints_within(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All (query, fingerprint) of the two tables' distinct ``fingerprint`` values that differ in at most ``radius`` bits, once each."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [_signed(a | b) for a, b in combinations(blocks, 2)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("fingerprint").alias(name)).distinct().select(
            name, F.posexplode(F.array(*[F.col(name).bitwiseAND(mask) for mask in masks])).alias("table", "bits"))
    apart = F.col("query").bitwiseXOR(F.col("found"))
    first = F.coalesce(*[F.when(apart.bitwiseAND(mask) == 0, i) for i, mask in enumerate(masks)])
    left, right = tables(queries, "query"), tables(fingerprints, "found")
    # Both tests are part of the join, so a pair leaves it once or not at all.
    return left.join(right, (left.table == right.table) & (left.bits == right.bits) & (F.bit_count(apart) <= radius) & (left.table == first)).select(
        "query", F.col("found").alias("fingerprint"))


def with_next_text(documents: DataFrame) -> DataFrame:
    """(part, place, guard, doc_id, text, next_text): each text beside that of the next doc_id, the last beside the first.

    Rows go to parts by ranges of doc_id. The first text of a part is also sent to
    the part before it, marked as guard, so every text meets the next one within its part."""
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("order", F.coalesce("doc_id", F.lit(-(1 << 63)).cast("long")))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends = rows.agg(F.min("order").alias("first"), F.percentile_approx("order", [i / parts for i in range(1, parts)], 20 * parts).alias("bounds")).first()
    bounds = sorted(set(ends.bounds or []))
    limits = F.array(*map(F.lit, bounds)).cast("array<long>")
    part = F.size(F.filter(limits, lambda bound: bound <= F.col("order")))

    def copy(to: Column, guard: int) -> Column:
        return F.struct(to.cast("int").alias("part"), F.lit(guard).alias("guard"))
    copies = F.filter(F.array(copy(part, 0), F.when(F.array_contains(limits, F.col("order")), copy(part - 1, 1)),
                              F.when(F.col("order") == F.lit(ends["first"]), copy(F.lit(len(bounds)), 2))),
                      lambda c: c.isNotNull())
    window = Window.partitionBy("part").orderBy(F.col("guard") == 2, "order", F.xxhash64("text"))
    return (rows.select("*", F.inline(copies)).select("*", F.row_number().over(window).alias("place"), F.lead("text").over(window).alias("next_text"))
            .drop("order"))


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited form, whose second half is the beginning of the next text.

    One row for each row of ``documents`` (doc_id, text, ...). A null text is empty;
    rows without a doc_id come first; rows that repeat a doc_id follow each other."""
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    rows = with_next_text(documents).withColumn("edited", edited)
    rows = rows.select("part", "place", "guard", "doc_id", F.length("text").cast("long").alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"), F.array("text", "edited").alias("texts"))
    found = with_fingerprints(rows, ["part", "place", "guard", "doc_id", "n_chars", "edited_sha256"], "texts")
    following = F.lead("fingerprint").over(Window.partitionBy("part").orderBy("place"))
    return found.withColumn("next_fingerprint", following).where("guard = 0").drop("part", "place", "guard")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms, how alike they are, and, for each doc_id
    divisible by 50, the number of other documents within three bits (null for the rest)."""
    found = Workspace(spark, "fingerprints").keep(edited_fingerprints(read(spark, data_dir, "documents")))
    classes = found.groupBy("fingerprint").agg(F.count("*").alias("n"))
    near = (fingerprints_within(found.where("doc_id % 50 = 0"), classes).join(classes, "fingerprint")
            .groupBy(F.col("query").alias("fingerprint")).agg((F.sum("n") - 1).alias("n_near")))

    def text(bits: str) -> Column:
        return F.lower(F.lpad(F.hex(bits), BITS // 4, "0"))
    return found.join(near, "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256", text("fingerprint").alias("fingerprint"), text("edited_fingerprint").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        F.when(F.col("doc_id") % 50 == 0, F.col("n_near")).alias("n_near"))
