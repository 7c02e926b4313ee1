"""Builders for small test inputs. All products, companies, people and addresses are fictional."""

import io
import json
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.operators.inventory.standardize import CLEANING_SPECS, standardize_feed
from feedloom.session import create_local_dataframe
from feedloom.sources.layouts import CATALOG_FIELDS, CATALOG_TAGS, LAYOUTS
from feedloom.sources.tables import FEED_TABLES, SCHEMAS


def at_hour(hours: float) -> datetime:
    return datetime(2025, 3, 11, tzinfo=UTC) + timedelta(hours=hours)


def apply(
    spark: SparkSession, function, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results as a list."""
    df = create_local_dataframe(
        spark, ({"value": value} for value in values), f"value {data_type}"
    )
    result: Column = function(col("value"))
    return df.select(result.alias("result")).toArrow()["result"].to_pylist()


def make_table_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return create_local_dataframe(spark, rows, SCHEMAS[table])


def add_rows(tables_dir: Path, table: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    folder = tables_dir / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    part_path = folder / f"part-{len(list(folder.iterdir())):04}.parquet"
    # Write to a temporary file and rename it, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / "_landing")
    (folder / "_landing").rename(part_path)


def responses(bodies: list, delivery_id: int = 1) -> list[dict]:
    """Build one successful HTTP response row per body, with consecutive page numbers."""
    return [
        {
            "response_id": delivery_id * 1000 + page_no,
            "delivery_id": delivery_id,
            "page_no": page_no,
            "attempt": 1,
            "fetched_at": at_hour(0),
            "http_status": 200,
            "response_body": (
                body if body is None or isinstance(body, str) else json.dumps(body)
            ),
        }
        for page_no, body in enumerate(bodies, start=1)
    ]


def make_landed_files(
    spark: SparkSession, source: str, contents: list[bytes | None]
) -> DataFrame:
    rows = [
        {
            "file_id": file_id,
            "listing_no": 1,
            "source_name": source,
            "file_path": f"f{file_id}",
            "file_bytes": content,
        }
        for file_id, content in enumerate(contents)
    ]
    return make_table_df(spark, "landed_files", rows)


def make_feed_row(product_id, price="5.00", qty=9, **extra_fields) -> dict:
    """Build a raw row for either feed."""
    fields = {"product_id": product_id, "unit_price": price, "qty": qty, **extra_fields}
    return {
        name: None if value is None else str(value) for name, value in fields.items()
    }


def make_catalog_record(product_id, price="7.00", qty=3, **extra_fields) -> dict:
    """Build a raw catalog record."""
    fields = {
        "product_id": product_id,
        "catalog_unit_price": price,
        "catalog_qty": qty,
        **extra_fields,
    }
    string_fields = {
        name: str(value) for name, value in fields.items() if value is not None
    }
    return dict.fromkeys(CATALOG_FIELDS) | string_fields


def standard(spark: SparkSession, source: str, rows: list[dict]) -> DataFrame:
    spec = CLEANING_SPECS[source]
    raw_df = create_local_dataframe(
        spark, rows, ", ".join(f"{name} string" for name in spec.fields)
    )
    return standardize_feed(raw_df, spec)


def make_feed_file(feed: str, rows: list[dict]) -> str:
    layout = LAYOUTS[feed]
    lines = (
        layout.separator.join(row.get(name) or "" for name in layout.fields)
        for row in rows
    )
    return "\n".join(lines)


def make_catalog_xml(records: list[dict]) -> bytes:
    def render_product(record: dict) -> str:
        text_by_tag = {
            CATALOG_TAGS[name]: text
            for name, text in record.items()
            if text is not None
        }
        children = "".join(
            f"<{tag}>{text}</{tag}>" for tag, text in text_by_tag.items()
        )
        return f"<Product>{children}</Product>"

    return f"<Catalog>{''.join(map(render_product, records))}</Catalog>".encode()


def make_zip(
    document: bytes, name: str = "product_catalog.xml", method: int = 0
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        archive.writestr(name, document)
    return buffer.getvalue()


class DeliveryBuilder:
    """Builds a directory of delivery tables incrementally, one delivery at a time."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)
        self.deliveries = 0
        for table in ("feed_deliveries", "catalog_responses", *FEED_TABLES.values()):
            add_rows(folder, table, [])

    def deliver(
        self, source: str, hour: float, content: list, modified: float = 0
    ) -> int:
        """Write a delivery of feed lines or catalog pages and return its ID."""
        self.deliveries += 1
        delivery_id = self.deliveries
        if source in FEED_TABLES:
            # Use a different line ID stride for each delivery.
            lines = [
                {
                    "line_id": delivery_id * (10**7 + 30_000 * n),
                    "delivery_id": delivery_id,
                    **line,
                }
                for n, line in enumerate(content)
            ]
            add_rows(self.folder, FEED_TABLES[source], lines)
        else:
            add_rows(self.folder, "catalog_responses", responses(content, delivery_id))
        metadata = {
            "delivery_id": delivery_id,
            "source_name": source,
            "file_path": source,
        }
        timestamps = {"modified_at": at_hour(modified), "arrived_at": at_hour(hour)}
        add_rows(self.folder, "feed_deliveries", [metadata | timestamps])
        return delivery_id

    def schedule(self, hours: range, forced=(), lost=()) -> None:
        cycles = [
            {
                "cycle_id": h,
                "started_at": at_hour(h),
                "forced": h in forced,
                "output_lost": h in lost,
            }
            for h in hours
        ]
        add_rows(self.folder, "refresh_cycles", cycles)
