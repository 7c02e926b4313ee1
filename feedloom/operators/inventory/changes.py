"""Change detection for inputs: fingerprints and file- and row-level change logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    count,
    expr,
    lag,
    length,
    lit,
    posexplode,
    row_number,
    sha2,
    size,
    struct,
    to_json,
    transform,
    unix_seconds,
    when,
    xxhash64,
)

from feedloom.functions.variants import canonical_text
from feedloom.operators.groups import (
    broadcast_if_small,
    last_per_key,
    union_all,
    with_group_aggregates,
)
from feedloom.operators.inventory.deliveries import (
    DELIVERY_KEY,
    Deliveries,
    latest_deliveries_per_cycle,
    compare_consecutive_deliveries,
)
from feedloom.operators.inventory.quarantine import accepted_by_product
from feedloom.operators.ordering import with_running_totals
from feedloom.operators.snapshots import change_in, has_changed, snapshot_steps
from feedloom.session import materialize
from feedloom.sources.layouts import CATALOG, LAYOUTS, SOURCES

# Two independently seeded 64-bit hashes make up a content digest.
_HASH_LANES = ("lane_1", "lane_2")

# Each page holds many records, so running totals use smaller blocks for pages than for lines.
_PAGE_BLOCK_BITS = 8


def file_fingerprints(files: DataFrame) -> DataFrame:
    """Return each landed file's existence flag, size, mtime in whole seconds and SHA-256."""
    content = col("file_bytes")
    return files.select(
        "file_id",
        "listing_no",
        "file_path",
        content.isNotNull().alias("file_exists"),
        length(content).cast("long").alias("size_bytes"),
        when(content.isNotNull(), unix_seconds("modified_at")).alias("modified_utc"),
        sha2(content, 256).alias("sha256"),
    )


def detect_source_changes(fingerprints: DataFrame) -> DataFrame:
    """Compare each file listing with the previous one and set ``refresh_due`` on any change.

    Duplicate paths within a listing are deduplicated by keeping the highest ``file_id``.
    """
    listings = broadcast_if_small(
        fingerprints.select("listing_no")
        .distinct()
        .withColumn("step", row_number().over(Window.orderBy("listing_no")))
    )
    existing_files = last_per_key(
        fingerprints.where("file_exists"), ["listing_no", "file_path"], ["file_id"]
    )
    compare_cols = ["size_bytes", "modified_utc", "sha256"]
    diffs = snapshot_steps(
        existing_files.join(listings, "listing_no"), ["file_path"], "step", compare_cols
    )
    change_type = (
        _classify_added_or_removed()
        .when(col("before.sha256") != col("after.sha256"), "changed")
        .when(has_changed(), "touched")
        .otherwise("unchanged")
    )
    changes = diffs.join(listings, "step").select(
        "listing_no",
        "file_path",
        change_type.alias("change"),
        change_in("size_bytes").alias("size_change"),
    )
    aggregates = {"refresh_due": (F.max, col("change") != "unchanged")}
    return with_group_aggregates(
        materialize(changes), ["listing_no"], aggregates, spread_by=["file_path"]
    )


def detect_row_changes(rows: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Return products added, removed or changed by each supplier delivery, among accepted rows."""
    id_cols = {*DELIVERY_KEY, "line_id", "product_id"}
    compare_cols = [name for name in rows.columns if name not in id_cols]
    return (
        compare_consecutive_deliveries(
            rows, delivery_log, "product_id", compare_cols, accept=accepted_by_product
        )
        .where((col("step") > 1) & has_changed())
        .select(
            "delivery_id",
            "product_id",
            "source_name",
            _classify_added_or_removed().otherwise("changed").alias("change"),
            col("before.qty").alias("old_qty"),
            col("after.qty").alias("new_qty"),
            col("before.unit_price").alias("old_unit_price"),
            col("after.unit_price").alias("new_unit_price"),
        )
    )


def _classify_added_or_removed() -> Column:
    return when(col("before").isNull(), "added").when(col("after").isNull(), "removed")


def payload_hashes(pages: DataFrame) -> DataFrame:
    """Hash each parseable page's product list, ignoring JSON formatting.

    ``same_as_delivery_id`` is the lowest delivery ID with the same payload and page number.
    """
    canonical_payload = array_join(transform("products", canonical_text), ",")
    hashed = pages.where(col("products").isNotNull()).select(
        "delivery_id",
        "page_no",
        size("products").cast("long").alias("record_count"),
        sha2(canonical_payload, 256).alias("payload_hash"),
    )
    payload_window = Window.partitionBy("page_no", "payload_hash")
    return hashed.withColumn(
        "same_as_delivery_id", F.min("delivery_id").over(payload_window)
    )


def delivery_fingerprints(deliveries: Deliveries) -> DataFrame:
    """Compute each delivery's ``content_digest`` and the ``fingerprint`` used to trigger rebuilds.

    A sequential hash would have to read a whole delivery in one task. Instead, each row is hashed
    with its rank and the hashes are combined with XOR, so the digest is still sensitive to row
    order but can be computed in parallel.

    A feed's fingerprint also includes its path and mtime, so touching a file forces a rebuild.
    """
    ranked = _rank_records(deliveries.pages)
    if deliveries.lines:
        ranked = union_all([ranked, _rank_lines(deliveries)])
    delivery_hashes = ranked.groupBy(*DELIVERY_KEY).agg(
        count("*").alias("rows"),
        *(bit_xor(xxhash64(lane, "rank")).alias(lane) for lane in _HASH_LANES),
    )
    is_feed = col("source_name") != CATALOG
    fingerprint = struct(
        when(is_feed, col("file_path")).alias("file_path"),
        when(is_feed, unix_seconds("modified_at")).alias("modified_utc"),
        "content_digest",
    )
    return (
        deliveries.log.where(col("source_name").isin(*SOURCES))
        .join(delivery_hashes, DELIVERY_KEY, "left")
        .withColumn("content_digest", sha2(to_json(struct("rows", *_HASH_LANES)), 256))
        .select(
            *DELIVERY_KEY, "content_digest", to_json(fingerprint).alias("fingerprint")
        )
    )


def _rank_lines(deliveries: Deliveries) -> DataFrame:
    hashed = union_all(
        lines.select(
            lit(source).alias("source_name"),
            "delivery_id",
            "line_id",
            *_hash_lanes(_with_null_mask(LAYOUTS[source].fields)),
        )
        for source, lines in deliveries.lines.items()
    )
    return with_running_totals(hashed, DELIVERY_KEY, ["line_id"], {"rank": lit(1)})


def _rank_records(pages: DataFrame) -> DataFrame:
    """Hash and rank records across pages so that the result is independent of pagination."""
    canonical_records = transform("products", canonical_text)
    hashed = pages.where(col("products").isNotNull()).select(
        "delivery_id",
        "page_no",
        size("products").alias("on_page"),
        transform(canonical_records, lambda text: struct(*_hash_lanes([text]))).alias(
            "hashes"
        ),
    )
    with_offsets = with_running_totals(
        hashed,
        ["delivery_id"],
        ["page_no"],
        {"page_end": col("on_page")},
        _PAGE_BLOCK_BITS,
    )
    return with_offsets.select(
        "*", posexplode("hashes").alias("index", "lanes")
    ).select(
        lit(CATALOG).alias("source_name"),
        "delivery_id",
        (col("page_end") - col("on_page") + col("index") + 1).alias("rank"),
        "lanes.*",
    )


def _with_null_mask(fields: Sequence[str]) -> list[Column | str]:
    """Append a null bitmask to the hash inputs, since Spark's hash functions skip nulls."""
    null_mask_sql = " + ".join(
        f"IF({name} IS NULL, {1 << bit}, 0)" for bit, name in enumerate(fields)
    )
    return [*fields, expr(null_mask_sql)]


def _hash_lanes(values: Sequence[Column | str]) -> list[Column]:
    return [xxhash64(lit(lane), *values).alias(lane) for lane in _HASH_LANES]


def source_snapshot(deliveries: Deliveries, cycles: DataFrame) -> DataFrame:
    """Return the latest delivery per cycle and source, flagging changes since the previous cycle."""
    cycle_window = Window.partitionBy("source_name").orderBy("started_at", "cycle_id")
    fingerprint = col("fingerprint")
    changed = fingerprint.isNotNull() & ~fingerprint.eqNullSafe(
        lag(fingerprint).over(cycle_window)
    )
    return (
        latest_deliveries_per_cycle(deliveries.log, cycles)
        .join(delivery_fingerprints(deliveries), DELIVERY_KEY, "left")
        .select("cycle_id", *DELIVERY_KEY, "content_digest", changed.alias("changed"))
    )
