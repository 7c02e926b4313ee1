"""Names and field layouts of the three product sources."""

from dataclasses import dataclass

SOURCE_A = "source_a"
SOURCE_B = "source_b"
CATALOG = "catalog"
FEEDS = (SOURCE_A, SOURCE_B)
SOURCES = (SOURCE_A, SOURCE_B, CATALOG)

# Display labels for reports, and short names used in column and check names.
SOURCE_LABELS = {SOURCE_A: "Source A", SOURCE_B: "Source B", CATALOG: "Catalog"}
SHORT_NAMES = {SOURCE_A: "a", SOURCE_B: "b", CATALOG: "catalog"}
DELIVERY_ID_COLUMNS = {
    source: f"{short_name}_delivery_id" for source, short_name in SHORT_NAMES.items()
}


@dataclass(frozen=True)
class FeedLayout:
    """The separator and ordered field names of a headerless delimited file."""

    separator: str
    fields: tuple[str, ...]


SEMICOLON_LAYOUT = FeedLayout(
    separator=";",
    fields=(
        "product_id",
        "description",
        "supplier",
        "list_price",
        "ean",
        "unit_price",
        "unused_1",
        "unused_2",
        "qty",
        "unused_3",
        "unused_4",
        "unused_5",
        "unused_6",
        "unused_7",
        "vat_rate",
        "sku",
    ),
)

# The last field is a placeholder for whatever follows the trailing pipe.
PIPE_LAYOUT = FeedLayout(
    separator="|",
    fields=(
        "aic",
        "ean",
        "product_id",
        "supplier",
        "description",
        "qty",
        "unit_price",
        "vat_rate",
        "list_price",
        "sku",
        "feed_flag",
        "unused",
    ),
)

LAYOUTS = {SOURCE_A: SEMICOLON_LAYOUT, SOURCE_B: PIPE_LAYOUT}

# Maps catalog field names, which are also the JSON keys, to their tags in the XML export.
CATALOG_TAGS = {
    "product_id": "ProductID",
    "aic": "AIC",
    "ean": "EAN",
    "description": "Name",
    "supplier": "Supplier",
    "catalog_qty": "Quantity",
    "catalog_unit_price": "UnitPrice",
}
CATALOG_FIELDS = tuple(CATALOG_TAGS)
