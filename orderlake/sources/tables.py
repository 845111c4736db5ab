"""Stored tables: scans, appends with schema checks, keyed merges, named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaConflictError(ValueError):
    """An append would give an existing column another type."""


class MergeKeyError(ValueError):
    """A merge source has a null or repeated key."""


def read_stored(spark: SparkSession, path: str, fmt: str = "parquet",
                merge_schema: bool = True) -> DataFrame:
    """Scan a stored table by path. Parquet folders written by widening appends
    are read with their schemas merged, so older files read null in new columns."""
    reader = spark.read.format(fmt)
    if fmt == "parquet" and merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)


def _existing_schema(spark: SparkSession, path: str, fmt: str) -> T.StructType | None:
    try:
        return read_stored(spark, path, fmt).schema
    except Exception as error:  # a missing table is the first append
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def check_appendable(existing: T.StructType | None, incoming: T.StructType) -> list[str]:
    """Columns the append adds. Raises when a shared column changes type."""
    if existing is None:
        return []
    known = {f.name: f.dataType for f in existing.fields}
    conflicts = [f"{f.name}: {known[f.name].simpleString()} -> {f.dataType.simpleString()}"
                 for f in incoming.fields if f.name in known and known[f.name] != f.dataType]
    if conflicts:
        raise SchemaConflictError("append refused, column types differ: " + "; ".join(conflicts))
    return [f.name for f in incoming.fields if f.name not in known]


def append_table(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> list[str]:
    """Append rows to a stored table, widening it when ``df`` brings new columns.

    The schemas are compared before anything is written: a shared column with
    another type is refused. Returns the added column names."""
    added = check_appendable(_existing_schema(spark, path, fmt), df.schema)
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "delta":
        writer = writer.option("mergeSchema", "true")
    writer.save(path)
    return added


def check_merge_keys(source: DataFrame, keys: list[str]) -> None:
    """Refuse a merge source with a null or repeated key. One grouped count over
    the source; at most one offending key reaches the driver."""
    any_null = F.lit(False)
    for key in keys:
        any_null = any_null | F.col(key).isNull()
    offending = (source.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
                 .where(any_null | (F.col("rows") > 1)).limit(1).collect())
    if offending:
        row = offending[0]
        problem = "a null key" if any(row[k] is None for k in keys) else "a repeated key"
        raise MergeKeyError(f"merge source has {problem} in {keys}")


def upsert(target: DataFrame, source: DataFrame, keys: list[str], check: bool = True) -> DataFrame:
    """Keyed merge: a target row whose key equals a source key exactly takes every
    source column, source rows without a match are inserted, target-only rows
    stay, nothing is deleted. Applying the same source twice gives the same table.

    Expressed as an anti join plus a union, so it is one shuffle on the key (or
    none when the source is small enough for the optimizer to broadcast)."""
    if check:
        check_merge_keys(source, keys)
    columns = target.columns
    kept = target.join(source.select(*keys), on=keys, how="left_anti").select(*columns)
    return kept.unionByName(source.select(*columns))


def write_version(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a complete table version to a new folder and return it. Readers keep
    the previous version until the caller switches to this one, so a failed write
    never leaves a half-merged table."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def _versions(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Names of the version folders of a lasting table that match ``pattern``, oldest first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{pattern}")
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder) or []
    return sorted(next(part for part in reversed(str(f.getPath()).split("/")) if part.startswith("v")) for f in found)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a lasting table, or None before the first.

    A version is complete once Spark has marked its folder with ``_SUCCESS``, the
    last step of a write. That one file switches readers to the new version; a
    write that fails leaves them on the one before."""
    current = current_version(spark, path)
    return None if current is None else spark.read.parquet(current)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of a lasting table."""
    complete = _versions(spark, path, "v*/_SUCCESS")
    return f"{path.rstrip('/')}/{complete[-1]}" if complete else None


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The lasting tables kept below ``path`` that have a complete version, by name."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/*/v*/_SUCCESS")
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder) or []
    return sorted({f.getPath().getParent().getParent().getName() for f in found})


def replace_current(df: DataFrame, path: str) -> DataFrame:
    """Make ``df``, which may read the table itself, the new version of a lasting table, and return that.

    Of two writers that start from the same version, the later one fails."""
    spark = df.sparkSession
    taken = _versions(spark, path, "v*")
    number = int(taken[-1][1:]) + 1 if taken else 1
    return spark.read.schema(df.schema).parquet(write_version(df, f"{path.rstrip('/')}/v{number:010d}"))


def merge_current(spark: SparkSession, path: str, source: DataFrame, keys: list[str], first: DataFrame) -> DataFrame:
    """Merge ``source`` into a lasting table by ``keys`` and return the new version.
    A table without a version yet starts from the rows of ``first``."""
    stored = read_current(spark, path)
    return replace_current(upsert(first if stored is None else stored, source, keys), path)


def materialize(spark: SparkSession, df: DataFrame, name: str, kind: str = "view",
                path: str | None = None) -> DataFrame:
    """Store a query under a name later queries use: a temporary view, or a
    table written to a new folder ``path`` and exposed as a view over it."""
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        if path is None:
            raise ValueError("a stored table needs a path")
        write_version(df, path)
        spark.read.parquet(path).createOrReplaceTempView(name)
    else:
        raise ValueError(f"unknown kind {kind}")
    return spark.table(name)


def sql_over_path(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Expose a stored table to SQL as a named view."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT * FROM {fmt}.`{path}`")
    return spark.table(name)
