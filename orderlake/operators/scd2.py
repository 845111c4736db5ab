"""Customer master data: the type-2 country history and the golden record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import without_outer_space

DIM_COLUMNS = ["customer_id", "version", "country", "valid_from", "valid_to", "is_current"]


# Width of the time buckets a customer's changes are ranked in. Buckets are
# ranges of the change order, so per-bucket results stitch together exactly.
BUCKET_SECONDS = 3600


def dim_customer_scd2(changes: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Type-2 customer dimension keyed by (customer_id, version).

    Changes without a country are ignored. Per customer, changes are ordered by
    ``updated_at`` then ``change_id``; a change opens a new version when its
    country, trimmed and compared without case, differs from the previous
    change's. Validity is half-open ``[valid_from, valid_to)`` and only the last
    version is current. An identical repeated change sits next to its copy with
    the same country, so it never opens a version.

    Skew-safe: no window holds all of one customer's changes. Changes are
    ranked inside (customer, time bucket) partitions, and the few facts that
    cross a bucket boundary (the country before the bucket, the number of
    versions opened in earlier buckets, the start of the next version) come from
    small per-bucket tables. A customer with a third of all changes is spread
    over as many tasks as it has active hours."""
    bucket = F.floor(F.unix_micros("updated_at") / F.lit(bucket_seconds * 1_000_000)).cast("bigint")
    rows = changes.where(F.col("country").isNotNull()).select(
        "customer_id", "change_id", "updated_at",
        without_outer_space(F.col("country")).alias("country"),
        F.lower(without_outer_space(F.col("country"))).alias("normalized"),
        bucket.alias("bucket"),
    )
    in_bucket = Window.partitionBy("customer_id", "bucket").orderBy("updated_at", "change_id")
    local_previous = F.lag("normalized").over(in_bucket)
    ranked = rows.select(
        "*",
        F.row_number().over(in_bucket).alias("position"),
        (local_previous.isNotNull() & (local_previous != F.col("normalized"))).alias("opens_inside"),
    )
    # One row per bucket: how it starts and ends, and the versions it opens
    # after its first change.
    order = F.struct("updated_at", "change_id")
    buckets = ranked.groupBy("customer_id", "bucket").agg(
        F.min_by("normalized", order).alias("first_normalized"),
        F.max_by("normalized", order).alias("last_normalized"),
        F.min("updated_at").alias("first_at"),
        F.count_if("opens_inside").alias("opened_inside"),
        F.min(F.when(F.col("opens_inside"), F.col("updated_at"))).alias("first_inside_at"),
    )
    across = Window.partitionBy("customer_id").orderBy("bucket")
    # Later buckets come first here, so that one running frame serves all rows.
    later = Window.partitionBy("customer_id").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.lag("last_normalized").over(across)
    first_opens = before.isNull() | (before != F.col("first_normalized"))
    stitched = buckets.select(
        "customer_id", "bucket", first_opens.alias("first_opens"),
        (F.col("opened_inside") + F.when(first_opens, 1).otherwise(0)).alias("opened"),
        F.when(first_opens, F.col("first_at")).otherwise(F.col("first_inside_at")).alias("first_opened_at"),
    )
    offsets = stitched.select(
        "customer_id", "bucket", "first_opens",
        (F.sum("opened").over(across) - F.col("opened")).alias("opened_before"),
        F.last("first_opened_at", ignorenulls=True).over(later).alias("next_bucket_start"),
        F.coalesce(F.max("opened").over(later), F.lit(0)).alias("opened_after"),
    )
    opening = ranked.join(offsets, ["customer_id", "bucket"]).where(
        F.when(F.col("position") == 1, F.col("first_opens")).otherwise(F.col("opens_inside")))
    next_start = F.lead("updated_at").over(in_bucket)
    return opening.select(
        "customer_id",
        (F.col("opened_before") + F.row_number().over(in_bucket)).cast("int").alias("version"),
        "country",
        F.col("updated_at").alias("valid_from"),
        F.coalesce(next_start, F.col("next_bucket_start")).alias("valid_to"),
        (next_start.isNull() & (F.col("opened_after") == 0)).alias("is_current"),
    )


def latest_per_key(changes: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """The last row of each key by ``order_by``, all columns kept.

    A partial ``max_by`` aggregate instead of a ranking window, so a key with a
    very large share of the rows is reduced map-side and never sorted in one task."""
    columns = changes.columns
    ordering = F.struct(*[F.col(c) for c in order_by])
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*columns), ordering).alias("row"))
    return latest.select("row.*")


def apply_change_batch(dimension: DataFrame | None, known_changes: DataFrame,
                       batch: DataFrame) -> DataFrame:
    """Merge one batch of changes into a stored dimension.

    ``known_changes`` is every change received up to and including this batch
    (the retained change feed). The customers the batch touches are rebuilt from
    their known changes, so a change captured late is slotted in by
    ``updated_at`` and re-sequences the versions exactly as a full rebuild
    would; other customers keep their stored rows. Reapplying a batch rebuilds
    the same rows, so it changes nothing."""
    touched = batch.select("customer_id").distinct()
    rebuilt = dim_customer_scd2(known_changes.join(touched, "customer_id", "left_semi"))
    if dimension is None:
        return rebuilt.select(*DIM_COLUMNS)
    kept = dimension.join(touched, "customer_id", "left_anti").select(*DIM_COLUMNS)
    return kept.unionByName(rebuilt.select(*DIM_COLUMNS))
