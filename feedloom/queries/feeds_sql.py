"""DuckDB SQL equivalents of the ``feeds`` queries."""

from feedloom.queries.sql_parts import json_text, trim_to_null, with_ctes

_NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan')"
_CATALOG_KEYS = (
    "product_id aic ean description supplier catalog_qty catalog_unit_price".split()
)


def _parse_number(expr: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({trim_to_null(expr)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         AND isfinite(try_cast({trim_to_null(expr)} AS DOUBLE))
        THEN try_cast({trim_to_null(expr)} AS DOUBLE) END"""


def _parse_decimal_comma(expr: str) -> str:
    return _parse_number(f"replace({expr}, ',', '.')")


def _parse_quantity(expr: str) -> str:
    return f"CASE WHEN abs({_parse_number(expr)}) < 1e15 THEN trunc({_parse_number(expr)})::BIGINT ELSE 0 END"


def _text(expr: str) -> str:
    return f"nullif({trim_to_null(expr)}, 'nan')"


def _normalize_product_id() -> str:
    trimmed_id = trim_to_null(r"regexp_replace(product_id, '\.0$', '')")
    return f"""regexp_extract({trimmed_id}, '^[+-]?') || repeat('0', 9 - length({trimmed_id}))
        || regexp_replace({trimmed_id}, '^[+-]', '')"""


def _replace_null_tokens(table: str) -> str:
    fields = "COLUMNS(* EXCLUDE (line_id, delivery_id))"
    return f"""(SELECT line_id, delivery_id,
        CASE WHEN {fields} NOT IN {_NULL_TOKENS} THEN {fields} END FROM {table})"""


STANDARD_FEED_A = f"""
    SELECT line_id, delivery_id, {_normalize_product_id()} AS product_id,
        {_text("description")} AS description, {_text("supplier")} AS supplier,
        {_parse_decimal_comma("list_price")} AS list_price, coalesce({_text("ean")}, 'UNKNOWN') AS ean,
        {_parse_decimal_comma("unit_price")} AS unit_price, {_parse_quantity("qty")} AS qty,
        {_parse_number("vat_rate")} AS vat_rate, sku
    FROM {_replace_null_tokens("feed_a_rows")}
"""

STANDARD_FEED_B = f"""
    SELECT line_id, delivery_id, aic, coalesce({_text("ean")}, 'UNKNOWN') AS ean,
        {_normalize_product_id()} AS product_id, {_text("supplier")} AS supplier,
        {_text("description")} AS description, {_parse_quantity("qty")} AS qty,
        {_parse_number("unit_price")} AS unit_price, {_parse_number("vat_rate")} AS vat_rate,
        {_parse_number("list_price")} AS list_price, sku, feed_flag
    FROM {_replace_null_tokens("feed_b_rows")}
"""

CHECKED_RESPONSES = """
    SELECT *,
        CASE WHEN json_valid(response_body) THEN response_body::JSON END AS document,
        CASE WHEN json_type(document) = 'ARRAY' THEN document
             ELSE document -> '$.products' END AS products,
        CASE WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
             WHEN document IS NULL THEN 'invalid_json'
             WHEN json_type(products) = 'ARRAY' THEN 'ok'
             ELSE 'no_product_list' END AS verdict
    FROM catalog_responses
"""

RESPONSE_VERDICTS = with_ctes(
    """
    SELECT response_id, delivery_id, page_no, attempt, verdict,
        CASE WHEN verdict = 'ok' THEN json_array_length(products)::BIGINT END AS record_count,
        CASE WHEN verdict = 'ok' THEN sha256(response_body) END AS archived_sha256
    FROM checked
    """,
    checked=CHECKED_RESPONSES,
)

FETCHED_PAGES = with_ctes(
    """
    WITH calls AS (
        SELECT *, CASE WHEN http_status IS NULL THEN 'timeout' ELSE verdict END AS outcome
        FROM (SELECT DISTINCT delivery_id, page_no, unnest([1, 2, 3]) AS attempt FROM checked)
        LEFT JOIN checked USING (delivery_id, page_no, attempt)
        QUALIFY row_number() OVER (
            PARTITION BY delivery_id, page_no, attempt ORDER BY response_id) = 1
    ), last_calls AS (
        SELECT *, lag(outcome) OVER (page ORDER BY attempt) AS earlier, outcome = 'ok' AS is_good
        FROM calls WINDOW page AS (PARTITION BY delivery_id, page_no)
        QUALIFY attempt = coalesce(min(attempt) FILTER (outcome = 'ok') OVER page, 3)
    )
    SELECT delivery_id, page_no, attempt AS attempts,
        CASE WHEN is_good THEN response_id END AS response_id,
        CASE WHEN is_good THEN json_array_length(products)::BIGINT END AS record_count,
        CASE WHEN is_good THEN earlier ELSE outcome END AS last_error,
        [0, 2, 6, 14][attempt + (NOT is_good)::INT]::BIGINT AS wait_seconds,
        bool_and(is_good) OVER (PARTITION BY delivery_id) AS delivery_complete
    FROM last_calls
    """,
    checked=CHECKED_RESPONSES,
)

CATALOG_RECORDS = with_ctes(
    """
    SELECT response_id, delivery_id, page_no, unnest(elements) AS record,
        generate_subscripts(elements, 1)::INT AS record_no
    FROM (
        SELECT *, json_extract(products, '$[*]') AS elements FROM checked WHERE verdict = 'ok'
        QUALIFY row_number() OVER (
            PARTITION BY delivery_id, page_no ORDER BY attempt, response_id) = 1
    )
    """,
    checked=CHECKED_RESPONSES,
)

STANDARD_CATALOG = with_ctes(
    f"""
    SELECT response_id, record_no, delivery_id, page_no, {_normalize_product_id()} AS product_id, aic,
        {_text("ean")} AS ean, {_text("description")} AS description,
        {_text("supplier")} AS supplier, {_parse_quantity("catalog_qty")} AS catalog_qty,
        {_parse_number("catalog_unit_price")} AS catalog_unit_price
    FROM (
        SELECT *, {", ".join(json_text(f"(record -> '$.{k}')") + f" AS {k}" for k in _CATALOG_KEYS)}
        FROM records
    )
    """,
    records=CATALOG_RECORDS,
)

TAGGED_ROWS = with_ctes(
    """
    SELECT *, concat_ws(',',
        CASE WHEN product_id IS NULL THEN 'missing_id' END,
        CASE WHEN count(product_id) OVER (PARTITION BY source_name, delivery_id, product_id) > 1
             THEN 'duplicate_id' END,
        CASE WHEN qty < 0 THEN 'negative_qty' END,
        CASE WHEN unit_price < 0 THEN 'negative_price' END) AS reasons
    FROM (
        SELECT 'source_a' AS source_name, 1 AS record_no, * RENAME (line_id AS row_id) FROM a
        UNION ALL BY NAME
        SELECT 'source_b' AS source_name, 1 AS record_no, * RENAME (line_id AS row_id) FROM b
        UNION ALL BY NAME
        SELECT 'catalog' AS source_name,
            * RENAME (response_id AS row_id, catalog_qty AS qty, catalog_unit_price AS unit_price)
        FROM c
    )
    """,
    a=STANDARD_FEED_A,
    b=STANDARD_FEED_B,
    c=STANDARD_CATALOG,
)

QUARANTINED_ROWS = with_ctes(
    """
    SELECT source_name, row_id, record_no, delivery_id, product_id, qty, unit_price, reasons
    FROM tagged WHERE reasons <> ''
    """,
    tagged=TAGGED_ROWS,
)

REQUIRED_FIELDS = with_ctes(
    f"""
    SELECT delivery_id, record_count, missing_fields, missing_fields = '' AS passed
    FROM (
        SELECT d.delivery_id,
            (SELECT count(*) FROM records r WHERE r.delivery_id = d.delivery_id) AS record_count,
            coalesce(string_agg(field, ',' ORDER BY field) FILTER (NOT EXISTS (
                FROM records r
                WHERE r.delivery_id = d.delivery_id AND list_contains(json_keys(record), field)
            )), '') AS missing_fields
        FROM (SELECT *, unnest({_CATALOG_KEYS}) AS field FROM feed_deliveries) d
        WHERE source_name = 'catalog' GROUP BY d.delivery_id
    )
    """,
    records=CATALOG_RECORDS,
)

SUCCESSIVE_DELIVERIES = """
    SELECT source_name, delivery_id,
        lag(delivery_id) OVER (PARTITION BY source_name ORDER BY arrived_at, delivery_id) AS earlier
    FROM feed_deliveries
"""

ATTRIBUTE_DRIFT = with_ctes(
    """
    WITH counts AS (
        SELECT delivery_id, entry.key AS attribute, count(*) AS records,
            count(*) FILTER (entry.type = 'VARCHAR') AS strings,
            count(*) FILTER (entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
            count(*) FILTER (entry.type = 'NULL') AS "nulls",
            count(*) FILTER (entry.type IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS others
        FROM elements, json_each(record) entry WHERE json_type(record) = 'OBJECT' GROUP BY ALL
    ), catalogs AS (FROM successive WHERE source_name = 'catalog')
    SELECT new.*, CASE WHEN old.attribute IS NULL THEN 'added' ELSE 'kept' END AS drift
    FROM catalogs d JOIN counts new USING (delivery_id)
    LEFT JOIN counts old ON old.delivery_id = d.earlier AND old.attribute = new.attribute
    UNION ALL
    SELECT d.delivery_id, old.attribute, 0, 0, 0, 0, 0, 'dropped'
    FROM catalogs d JOIN counts old ON old.delivery_id = d.earlier
    ANTI JOIN counts new ON new.delivery_id = d.delivery_id AND new.attribute = old.attribute
    """,
    elements=CATALOG_RECORDS,
    successive=SUCCESSIVE_DELIVERIES,
)

QUALITY_SUMMARY = with_ctes(
    """
    SELECT delivery_id,
        CASE source_name WHEN 'source_a' THEN 'Source A' WHEN 'source_b' THEN 'Source B'
             ELSE 'Catalog' END AS source,
        count(row_id) AS "rows",
        count(row_id) - count(DISTINCT [product_id]) FILTER (row_id IS NOT NULL)
            AS duplicate_product_ids,
        count(row_id) - count(product_id) AS missing_product_ids,
        count(*) FILTER (qty < 0) + count(*) FILTER (unit_price < 0)
            + count(*) FILTER (list_price < 0) AS negative_numeric_values
    FROM feed_deliveries LEFT JOIN tagged USING (source_name, delivery_id)
    WHERE source_name IN ('source_a', 'source_b', 'catalog') GROUP BY delivery_id, source_name
    """,
    tagged=TAGGED_ROWS,
)

NEGATIVE_VALUES = with_ctes(
    """
    SELECT source_name, delivery_id, count(*) AS "rows", count(*) FILTER (qty < 0) AS negative_qty,
        count(*) FILTER (unit_price < 0) AS negative_unit_price,
        count(*) FILTER (list_price < 0) AS negative_list_price
    FROM tagged GROUP BY ALL
    """,
    tagged=TAGGED_ROWS,
)

DUPLICATE_PRODUCT_IDS = with_ctes(
    """
    SELECT source_name, delivery_id, product_id, count(*) - 1 AS extra_rows,
        count(DISTINCT (qty, unit_price)) AS variants, min(qty) AS min_qty, max(qty) AS max_qty,
        min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price
    FROM tagged GROUP BY ALL HAVING count(*) > 1
    """,
    tagged=TAGGED_ROWS,
)

_CHECK_NAMES = """
    FROM (VALUES
        (1, 'duplicates_a', 'source_a'), (2, 'duplicates_b', 'source_b'),
        (3, 'duplicates_catalog', 'catalog'),
        (4, 'negative_qty_a', 'source_a'), (5, 'negative_price_a', 'source_a'),
        (6, 'negative_qty_b', 'source_b'), (7, 'negative_price_b', 'source_b'),
        (8, 'negative_qty_catalog', 'catalog'), (9, 'negative_price_catalog', 'catalog')
    ) checks(check_no, check_name, source_name)
"""

DELIVERY_CHECKS = with_ctes(
    """
    SELECT source_name, delivery_id, check_no, check_name,
        CASE WHEN check_name LIKE '%qty%' THEN count(*) FILTER (qty < 0)
             WHEN check_name LIKE '%price%' THEN count(*) FILTER (unit_price < 0)
             ELSE count(row_id) - count(DISTINCT [product_id]) FILTER (row_id IS NOT NULL)
        END AS violations
    FROM names
    JOIN feed_deliveries USING (source_name) LEFT JOIN tagged USING (source_name, delivery_id)
    GROUP BY source_name, delivery_id, check_no, check_name
    """,
    names=_CHECK_NAMES,
    tagged=TAGGED_ROWS,
)

CURRENT_DELIVERIES = """
    FROM feed_deliveries QUALIFY row_number() OVER (
        PARTITION BY source_name ORDER BY arrived_at DESC, delivery_id DESC) = 1
"""

CURRENT_ROWS = with_ctes(
    "FROM tagged SEMI JOIN newest USING (source_name, delivery_id)",
    tagged=TAGGED_ROWS,
    newest=CURRENT_DELIVERIES,
)

CURRENT_CHECKS = with_ctes(
    """
    SELECT check_no, check_name, source_name, coalesce(violations, 0) AS violations
    FROM every_check LEFT JOIN (FROM checks SEMI JOIN newest USING (source_name, delivery_id))
        USING (check_no, check_name, source_name)
    """,
    every_check=_CHECK_NAMES,
    checks=DELIVERY_CHECKS,
    newest=CURRENT_DELIVERIES,
)


def _join_cardinality_stats(
    merge_name: str, left: str, right: str, join_type: str
) -> str:
    def count_duplicate_keys(table: str) -> str:
        return f"(SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY id HAVING count(*) > 1))"

    return f"""
        SELECT '{merge_name}' AS merge_name,
            (SELECT count(*) FROM {left}) AS left_rows,
            (SELECT count(*) FROM {right}) AS right_rows,
            {count_duplicate_keys(left)} AS left_repeated_ids, {count_duplicate_keys(right)} AS right_repeated_ids,
            (SELECT count(*) FROM {left} {join_type} JOIN {right} USING (id)) AS merged_rows"""


JOIN_CARDINALITY = with_ctes(
    f"""
    WITH ids AS (SELECT source_name, product_id AS id FROM latest WHERE product_id IS NOT NULL),
        a AS (FROM ids WHERE source_name = 'source_a'),
        b AS (FROM ids WHERE source_name = 'source_b'),
        c AS (FROM ids WHERE source_name = 'catalog'),
        pairs AS (SELECT id FROM b JOIN a USING (id))
    SELECT *, left_repeated_ids + right_repeated_ids = 0 AS one_to_one
    FROM ({_join_cardinality_stats("suppliers", "b", "a", "INNER")}
        UNION ALL {_join_cardinality_stats("catalog", "pairs", "c", "FULL")})
    """,
    latest=CURRENT_ROWS,
)

_NUMERIC_COLUMNS = "list_price, unit_price, qty, vat_rate"

MALFORMED_NUMBERS = f"""
    WITH cells AS (
        FROM (
            SELECT 'source_a' AS source_name, delivery_id, {_NUMERIC_COLUMNS} FROM feed_a_rows
            UNION ALL SELECT 'source_b', delivery_id, {_NUMERIC_COLUMNS} FROM feed_b_rows
        ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({_NUMERIC_COLUMNS}))
    ), judged AS (
        SELECT *, count(*) OVER (PARTITION BY source_name, delivery_id, column_name, raw) AS uses,
            CASE WHEN raw IN {_NULL_TOKENS} OR {trim_to_null("raw")} IS NULL THEN 'missing'
                 WHEN {_parse_number("raw")} IS NOT NULL THEN 'parsed'
                 WHEN source_name = 'source_a' AND column_name LIKE '%price'
                  AND {_parse_decimal_comma("raw")} IS NOT NULL THEN 'parsed'
                 ELSE 'malformed' END AS state
        FROM cells
    )
    SELECT source_name, delivery_id, column_name, count(*) AS lines,
        count(*) FILTER (state = 'parsed') AS parsed,
        count(*) FILTER (state = 'missing') AS missing,
        count(*) FILTER (state = 'malformed') AS malformed,
        first(raw ORDER BY uses DESC, raw) FILTER (state = 'malformed') AS top_malformed
    FROM judged GROUP BY ALL
"""

PRICE_OUTLIERS = with_ctes(
    """
    WITH accepted AS (FROM tagged WHERE reasons = '' AND source_name <> 'catalog')
    SELECT source_name, delivery_id, product_id, unit_price, median_price, observations,
        unit_price / median_price AS price_ratio
    FROM accepted JOIN (
        SELECT source_name, product_id, median(unit_price) AS median_price, count(*) AS observations
        FROM accepted WHERE unit_price > 0 GROUP BY ALL
    ) USING (source_name, product_id)
    WHERE observations >= 3 AND (unit_price > 5 * median_price OR 5 * unit_price < median_price)
    """,
    tagged=TAGGED_ROWS,
)

FEED_ROW_CHANGES = with_ctes(
    """
    WITH accepted AS (
        SELECT source_name, delivery_id AS held_in, product_id, qty, unit_price,
            (description, supplier, list_price, ean, unit_price, qty, vat_rate, sku, aic, feed_flag)
                AS fields
        FROM tagged WHERE reasons = '' AND source_name <> 'catalog'
    ), candidates AS (FROM successive JOIN accepted USING (source_name) WHERE earlier IS NOT NULL)
    SELECT delivery_id, product_id, source_name,
        CASE WHEN old.held_in IS NULL THEN 'added' WHEN new.held_in IS NULL THEN 'removed'
             ELSE 'changed' END AS change,
        old.qty AS old_qty, new.qty AS new_qty,
        old.unit_price AS old_unit_price, new.unit_price AS new_unit_price
    FROM (FROM candidates WHERE held_in = earlier) old
    FULL JOIN (FROM candidates WHERE held_in = delivery_id) new
        USING (source_name, delivery_id, product_id)
    WHERE old.fields IS DISTINCT FROM new.fields
    """,
    tagged=TAGGED_ROWS,
    successive=SUCCESSIVE_DELIVERIES,
)

EXACT_ASSORTMENT = with_ctes(
    """
    SELECT grouping(supplier) = 1 AS is_total, supplier, count(*) AS lines,
        count(DISTINCT product_id) AS products, count(DISTINCT nullif(ean, 'UNKNOWN')) AS barcodes
    FROM tagged WHERE source_name <> 'catalog' GROUP BY ROLLUP (supplier)
    """,
    tagged=TAGGED_ROWS,
)
