"""Near copies among embedding vectors of one label: hashing by random planes, checked exactly.

A vector's signs against random planes are a hash on which near vectors often
agree. Several tables, each with planes of its own, bring candidates together.
The cosine of each candidate pair is computed in double precision. A large
bucket is split into blocks of rows, and every pair of blocks is a task of its
own, so no task holds more than two blocks. Pairs are counted where they are
found and leave only one link a vector, from which components are built."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.tables import Workspace, read

BUCKET_ROWS = 64  # aimed at for unrelated vectors
BLOCK_ROWS = 1024
MISSED = 0.02  # chance to miss a pair right at the threshold


def plan_tables(rows: int, cosine: float) -> tuple[int, int]:
    """(planes a table, tables) for so many vectors: buckets of about BUCKET_ROWS, and at most MISSED of the pairs lost."""
    planes = min(40, max(6, math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS))))
    agree = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(MISSED) / math.log(1 - agree))


def _hash(planes: int, tables: int):
    """Adds each vector's unit vector and its hash in every table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            sizes = np.diff(vectors.offsets.to_numpy())
            for size in np.unique(sizes):
                rows = pa.array(np.flatnonzero(sizes == size))
                some = batch.take(rows)
                x = some.column(1).flatten().to_numpy().reshape(-1, size)
                x = x / np.abs(x).max(1, keepdims=True)  # first, so that no square overflows
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                normals = np.random.default_rng(int(size)).standard_normal((size, tables * planes))
                signs = (x @ normals > 0).reshape(len(x), tables, planes)
                hashes = (signs * (1 << np.arange(planes, dtype=np.int64))).sum(2)
                yield pa.record_batch([some.column(0), some.column(2), some.column(3), pa.array([v.tobytes() for v in x], pa.binary()),
                                       pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * tables, pa.int32()), pa.array(hashes.ravel()))],
                                      ["vec_id", "hash", "label", "unit", "hashes"])
    return run


def _links(cosine: float):
    """Per vector of a block pair: how many of its links are first met here, and the first vector of its local component."""
    def run(block: pa.Table) -> pa.Table:
        ids = block["vec_id"].to_numpy()
        x = np.frombuffer(b"".join(block["unit"].to_pylist()), np.float64).reshape(len(ids), -1)
        hashes = np.array(block["hashes"].to_pylist())
        part, table = block["part"].to_numpy(), block["table"][0].as_py()
        linked = x @ x.T >= cosine
        linked &= ids[:, None] != ids
        first = linked.copy()
        if part.min() < part.max():  # pairs within a block are counted where it meets itself
            first &= part[:, None] != part
        for earlier in range(table):
            first &= hashes[:, earlier, None] != hashes[:, earlier]
        root = ids.copy()
        while True:
            least = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(1))
            if (least == root).all():
                break
            root = least
        some = linked.any(1)
        return pa.table({"vec_id": ids[some], "hash": block["hash"].to_numpy()[some], "links": first.sum(1)[some], "root": root[some]})
    return run


def near_vectors(vectors: DataFrame, work: Workspace, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label, ...).

    Vectors link when they have the same label and number of components and a
    cosine of at least ``cosine``. n_links counts the vectors of other ids linked
    directly, component_id is the smallest vec_id reachable by links. Vectors that are null, empty or zero or hold a null or
    non-finite component, and rows without label or vec_id, link with nothing.
    Rows repeated exactly are one vector, and each gets its result."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    rows = rows.withColumn("hash", F.xxhash64("embedding", "label"))
    usable = F.expr("vec_id is not null and label is not null and exists(embedding, x -> x <> 0)"
                    " and forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    usable = rows.where(usable).dropDuplicates(["vec_id", "hash"]).select("vec_id", "embedding", "hash", F.xxhash64("label").alias("label"))
    planes, tables = plan_tables(rows.count(), cosine)
    hashed = work.keep(usable.mapInArrow(_hash(planes, tables), "vec_id long, hash long, label long, unit binary, hashes array<long>")
                       .withColumn("size", F.length("unit")))
    bucket = ["label", "size", "table", "bucket"]
    placed = hashed.select("*", F.posexplode("hashes").alias("table", "bucket"))
    blocks = placed.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int")).drop("n")
    placed = (placed.join(blocks, bucket).withColumn("part", F.pmod(F.xxhash64("vec_id", "hash"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    found = work.keep(placed.groupBy(*bucket, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
                      .applyInArrow(_links(cosine), "vec_id long, hash long, links long, root long"))
    counts = found.groupBy("vec_id", "hash").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), work)
    component = F.coalesce("component", "vec_id")
    return (rows.join(counts, ["vec_id", "hash"], "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings of a label, at a cosine of 0.93 or more."""
    return near_vectors(read(spark, data_dir, "embeddings"), Workspace(spark, "near-vectors"))
