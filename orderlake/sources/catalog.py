"""A folder of named tables and views that outlives the session.

Sessions come and go, and a catalog kept by one of them goes with it. Here every
name is a folder in shared storage: a table's rows, or a view's query, as numbered
versions of which readers take the newest complete one. ``open_catalog`` makes all names of a folder
known to a session, which then reads them by name alone."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.tables import append_table, current_version, names_in, read_current, replace_current

VIEW = "query string, position long"


def _checked(name: str) -> str:
    """Names are used in paths and queries, so they are plain identifiers."""
    if not re.fullmatch(r"[a-z_][a-z0-9_]*", name):
        raise ValueError(f"not a table name: {name!r}")
    return name


def publish_table(df: DataFrame, folder: str, name: str) -> None:
    """Store ``df`` as the named table. A table of that name has its rows replaced, never added to;
    its readers keep the old rows until they open the catalog again, and also if the write fails."""
    replace_current(df, f"{folder}/tables/{_checked(name)}")


def add_rows(df: DataFrame, folder: str, name: str) -> None:
    """Append to a published table; columns that are new to it read null in earlier rows."""
    path = current_version(df.sparkSession, f"{folder}/tables/{_checked(name)}")
    if path is None:
        raise ValueError(f"no published table {name!r}")
    append_table(df.sparkSession, df, path)


def publish_view(spark: SparkSession, folder: str, name: str, query: str) -> None:
    """Store ``query`` as the named view. It may use every table, and the views published before it."""
    path = f"{folder}/views/{_checked(name)}"
    stored = read_current(spark, path)
    if stored is None:
        position = max((read_current(spark, f"{folder}/views/{other}").first().position for other in names_in(spark, f"{folder}/views")), default=0) + 1
    else:
        position = stored.first().position
    replace_current(spark.createDataFrame([(query, position)], VIEW), path)


def open_catalog(spark: SparkSession, folder: str) -> list[str]:
    """Make all published tables and views known to ``spark`` by name, with their present rows, and return the names."""
    tables = names_in(spark, f"{folder}/tables")
    for name in tables:
        spark.read.option("mergeSchema", "true").parquet(current_version(spark, f"{folder}/tables/{name}")).createOrReplaceTempView(name)
    views = {name: read_current(spark, f"{folder}/views/{name}").first() for name in names_in(spark, f"{folder}/views")}
    for name in sorted(views, key=lambda n: views[n].position):
        spark.sql(views[name].query).createOrReplaceTempView(name)
    return [*tables, *views]
