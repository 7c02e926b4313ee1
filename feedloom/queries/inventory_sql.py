"""DuckDB SQL equivalents of the ``inventory`` queries."""

from feedloom.queries.feeds_sql import CURRENT_ROWS
from feedloom.queries.sql_parts import (
    money_sum,
    round_half_even,
    trim_to_null,
    with_ctes,
)

_VALUE_SUM = money_sum("sellable_inventory_value")


def _supplier_views(accepted_sql: str) -> str:
    return with_ctes(
        f"""
        SELECT build, product_id, b.aic, b.ean, b.sku, b.description, b.supplier,
            greatest(a.unit_price, b.unit_price) AS selected_unit_price,
            least(a.qty, b.qty) AS sellable_qty,
            CASE WHEN b.unit_price >= a.unit_price THEN 'Source B' ELSE 'Source A' END
                AS selected_price_source,
            CASE WHEN b.qty <= a.qty THEN 'Source B' ELSE 'Source A' END AS stock_constraint_source,
            {round_half_even("b.unit_price - a.unit_price", 100)} AS price_gap,
            CASE WHEN least(a.unit_price, b.unit_price) > 0
                 THEN {round_half_even("abs(price_gap) / least(a.unit_price, b.unit_price)", 10000)} END
                AS price_gap_pct,
            b.qty - a.qty AS stock_gap
        FROM accepted a JOIN accepted b USING (build, product_id)
        WHERE a.source_name = 'source_a' AND b.source_name = 'source_b'
        """,
        accepted=accepted_sql,
    )


def build_inventories_sql(accepted_sql: str) -> str:
    """Return SQL that computes one inventory per ``build`` from a query of accepted rows."""
    reconciled_sql = """
        SELECT build, product_id, coalesce(s.aic, c.aic) AS aic, coalesce(s.ean, c.ean) AS ean,
            coalesce(s.sku, 'CATALOG_ONLY') AS sku,
            coalesce(s.description, c.description) AS description,
            coalesce(s.supplier, c.supplier) AS supplier,
            coalesce(s.selected_unit_price, c.unit_price) AS selected_unit_price,
            coalesce(s.sellable_qty, c.qty) AS sellable_qty,
            CASE WHEN c.product_id IS NULL THEN 'supplier_only'
                 WHEN s.product_id IS NULL THEN 'catalog_only'
                 ELSE 'supplier_and_catalog' END AS source_coverage,
            selected_price_source, stock_constraint_source, price_gap, price_gap_pct, stock_gap,
            c.qty AS catalog_qty, c.unit_price AS catalog_unit_price
        FROM views s
        FULL JOIN (FROM usable WHERE source_name = 'catalog') c USING (build, product_id)
    """
    return with_ctes(
        f"""
        SELECT *,
            CASE WHEN sellable_qty = 0 THEN 'out_of_stock'
                 WHEN sellable_qty BETWEEN 1 AND 5 THEN 'low_stock'
                 WHEN sellable_qty > 5 THEN 'in_stock' ELSE 'unknown' END AS availability_status,
            CASE source_coverage WHEN 'supplier_only' THEN 'missing_from_catalog'
                 WHEN 'catalog_only' THEN 'missing_from_supplier_feeds'
                 ELSE 'matched' END AS catalog_alignment_status,
            {round_half_even("selected_unit_price * sellable_qty", 100)} AS sellable_inventory_value,
            (price_gap_pct > 0.05) IS TRUE AS price_gap_flag,
            (abs(stock_gap) > 5) IS TRUE AS stock_gap_flag,
            source_coverage <> 'supplier_and_catalog' AS catalog_gap_flag,
            CASE WHEN catalog_gap_flag THEN 'catalog_mapping'
                 WHEN sellable_qty = 0 THEN 'stock_replenishment'
                 WHEN price_gap_flag OR stock_gap_flag THEN 'commercial_review'
                 ELSE 'no_action' END AS review_priority
        FROM reconciled
        """,
        usable=accepted_sql,
        views=_supplier_views("FROM usable"),
        reconciled=reconciled_sql,
    )


ACCEPTED_CURRENT_ROWS = with_ctes(
    "SELECT 0 AS build, * FROM latest WHERE reasons = ''", latest=CURRENT_ROWS
)

SUPPLIER_RECONCILIATION = (
    f"SELECT * EXCLUDE build FROM ({_supplier_views(ACCEPTED_CURRENT_ROWS)})"
)

INTEGRATED_INVENTORY = (
    f"SELECT * EXCLUDE build FROM ({build_inventories_sql(ACCEPTED_CURRENT_ROWS)})"
)


def _from_inventory(select_sql: str) -> str:
    return with_ctes(select_sql, inventory=INTEGRATED_INVENTORY)


CATALOG_RECONCILIATION = _from_inventory("""
    SELECT * EXCLUDE (availability_status, catalog_alignment_status, sellable_inventory_value,
        price_gap_flag, stock_gap_flag, catalog_gap_flag, review_priority)
    FROM inventory
    """)

INVENTORY_EXPORT = _from_inventory("""
    SELECT row_number() OVER (ORDER BY product_id) AS row_no, product_id, nullif(aic, '') AS aic,
        ean, sku, description, supplier, selected_unit_price, sellable_qty,
        sellable_inventory_value, availability_status, source_coverage, catalog_alignment_status,
        review_priority, selected_price_source, stock_constraint_source, price_gap, price_gap_pct,
        stock_gap
    FROM inventory
    """)

COVERAGE_SUMMARY = _from_inventory(f"""
    SELECT source_coverage, catalog_alignment_status, count(*) AS products,
        sum(sellable_qty)::BIGINT AS sellable_qty, {_VALUE_SUM} AS inventory_value,
        (row_number() OVER (ORDER BY count(*) DESC, source_coverage))::INT AS row_no
    FROM inventory GROUP BY source_coverage, catalog_alignment_status
    """)

AVAILABILITY_SUMMARY = _from_inventory(f"""
    SELECT availability_status, review_priority, count(*) AS products,
        {_VALUE_SUM} AS inventory_value,
        (row_number() OVER (ORDER BY review_priority, count(*) DESC, availability_status))::INT
            AS row_no
    FROM inventory GROUP BY availability_status, review_priority
    """)

SINGLE_SUPPLIER_PRODUCTS = with_ctes(
    """
    WITH feeds AS (FROM latest WHERE source_name <> 'catalog')
    SELECT product_id, source_name, description, supplier, qty, unit_price,
        CASE WHEN EXISTS (
            FROM feeds f WHERE f.product_id = own.product_id AND f.source_name <> own.source_name
        ) THEN 'quarantined' ELSE 'absent' END AS other_feed,
        product_id IN (SELECT product_id FROM latest WHERE source_name = 'catalog' AND reasons = '')
            AS in_catalog
    FROM (FROM feeds WHERE reasons = '' QUALIFY count(*) OVER (PARTITION BY product_id) = 1) own
    """,
    latest=CURRENT_ROWS,
)

REVIEW_QUEUE = _from_inventory("""
    SELECT product_id, supplier, review_priority,
        (row_number() OVER (PARTITION BY supplier, review_priority ORDER BY
            sellable_inventory_value DESC NULLS LAST, selected_unit_price DESC NULLS LAST,
            product_id))::INT AS queue_rank,
        count(*) OVER (PARTITION BY supplier, review_priority) AS queue_size,
        description, selected_unit_price, sellable_qty, sellable_inventory_value
    FROM inventory WHERE review_priority <> 'no_action' QUALIFY queue_rank <= 20
    """)

SUPPLIER_SCORECARD = _from_inventory(f"""
    SELECT supplier, count(*) AS products,
        count(*) FILTER (availability_status = 'out_of_stock') AS out_of_stock,
        count(*) FILTER (availability_status = 'low_stock') AS low_stock,
        count(*) FILTER (price_gap_flag) AS price_gaps,
        count(*) FILTER (stock_gap_flag) AS stock_gaps,
        count(*) FILTER (catalog_gap_flag) AS catalog_gaps,
        {_VALUE_SUM} AS inventory_value,
        {_VALUE_SUM} / nullif(sum({_VALUE_SUM}) OVER (), 0) AS value_share,
        median(price_gap_pct) AS median_price_gap_pct
    FROM inventory GROUP BY supplier
    """)

CATALOG_CORRECTIONS = _from_inventory(f"""
    SELECT product_id, catalog_qty, sellable_qty,
        greatest(catalog_qty - sellable_qty, 0) AS oversold_qty,
        catalog_unit_price, selected_unit_price,
        {round_half_even("selected_unit_price - catalog_unit_price", 100)} AS price_change,
        catalog_qty <> sellable_qty AS fix_qty,
        (price_change <> 0) IS TRUE
            OR (catalog_unit_price IS NULL AND selected_unit_price IS NOT NULL) AS fix_price
    FROM inventory WHERE source_coverage = 'supplier_and_catalog' AND (fix_qty OR fix_price)
    """)

GAP_THRESHOLD_SWEEP = _from_inventory(f"""
    WITH grid AS (
        SELECT *, unnest([0, 2, 5, 10, 20]) AS stock_tolerance
        FROM (SELECT unnest([1, 2, 5, 10, 20]) AS price_tolerance_pct)
    ), flagged AS (
        SELECT *, price_gap_pct > price_tolerance_pct / 100 AS by_price,
            abs(stock_gap) > stock_tolerance AS by_stock,
            catalog_alignment_status = 'matched' AND sellable_qty <> 0 AS in_review
        FROM grid LEFT JOIN inventory
            ON price_gap_pct > price_tolerance_pct / 100 OR abs(stock_gap) > stock_tolerance
    )
    SELECT price_tolerance_pct, stock_tolerance,
        count(*) FILTER (by_price) AS price_flagged, count(*) FILTER (by_stock) AS stock_flagged,
        count(*) FILTER (in_review) AS commercial_review,
        {money_sum("sellable_inventory_value", "in_review")} AS review_value
    FROM flagged GROUP BY ALL
    """)

VALUE_CLASSES = _from_inventory("""
    WITH ranked AS (
        SELECT *, row_number() OVER by_value AS value_rank, sum(amount) OVER by_value AS so_far,
            sum(amount) OVER () AS total
        FROM (SELECT *, sellable_inventory_value::DECIMAL(30, 2) AS amount FROM inventory)
        WHERE amount > 0 WINDOW by_value AS (ORDER BY amount DESC, product_id)
    )
    SELECT product_id, sellable_inventory_value, value_rank, so_far / total AS cumulative_share,
        CASE WHEN (so_far - amount) * 100 < total * 80 THEN 'A'
             WHEN (so_far - amount) * 100 < total * 95 THEN 'B' ELSE 'C' END AS value_class,
        review_priority
    FROM ranked
    """)


def _normalize_code(expr: str) -> str:
    letters = "abcdefghijklmnopqrstuvwxyz"
    return f"translate({trim_to_null(expr)}, '{letters}', '{letters.upper()}')"


IDENTITY_CONFLICTS = with_ctes(
    f"""
    WITH sides AS (
        SELECT product_id,
            max(nullif(ean, 'UNKNOWN')) FILTER (source_name = 'source_a') AS ean_a,
            max(nullif(ean, 'UNKNOWN')) FILTER (source_name = 'source_b') AS ean_b,
            max(nullif(ean, 'UNKNOWN')) FILTER (source_name = 'catalog') AS ean_catalog,
            max({_normalize_code("aic")}) FILTER (source_name = 'source_b') AS aic_b,
            max({_normalize_code("aic")}) FILTER (source_name = 'catalog') AS aic_catalog,
            max(vat_rate) FILTER (source_name = 'source_a') AS vat_rate_a,
            max(vat_rate) FILTER (source_name = 'source_b') AS vat_rate_b
        FROM accepted GROUP BY product_id
    )
    SELECT *,
        (ean_a <> ean_b OR ean_a <> ean_catalog OR ean_b <> ean_catalog) IS TRUE AS ean_conflict,
        (aic_b <> aic_catalog) IS TRUE AS aic_conflict,
        (vat_rate_a <> vat_rate_b) IS TRUE AS vat_conflict
    FROM sides WHERE ean_conflict OR aic_conflict OR vat_conflict
    """,
    accepted=ACCEPTED_CURRENT_ROWS,
)

IDENTITY_CLUSTERS = with_ctes(
    f"""
    WITH RECURSIVE codes AS (
        FROM (
            SELECT product_id, 'ean' AS kind, {_normalize_code("ean")} AS code FROM accepted
            UNION SELECT product_id, 'aic', {_normalize_code("aic")} FROM accepted
        ) WHERE code <> 'UNKNOWN' AND trim(code, '0') <> ''
    ), reachable AS (
        SELECT product_id, product_id AS other FROM accepted
        UNION
        SELECT r.product_id, far.product_id FROM reachable r
        JOIN codes near ON near.product_id = r.other JOIN codes far USING (kind, code)
    )
    SELECT product_id, min(other) AS cluster_id, count(*) AS cluster_size,
        count(*) FILTER (other IN (SELECT product_id FROM accepted WHERE source_name = 'catalog'))
            AS catalog_products
    FROM reachable GROUP BY product_id
    """,
    accepted=ACCEPTED_CURRENT_ROWS,
)

MAPPING_CANDIDATES = _from_inventory(r"""
    WITH described AS (
        SELECT *, list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+')) AS words
        FROM inventory WHERE len(words) > 0
    )
    SELECT s.product_id, c.product_id AS catalog_product_id,
        len(list_intersect(s.words, c.words)) / len(list_distinct(s.words || c.words))
            AS similarity,
        (s.ean = c.ean AND s.ean <> 'UNKNOWN') IS TRUE AS same_ean
    FROM described s JOIN described c ON lower(s.supplier) = lower(c.supplier)
    WHERE s.source_coverage = 'supplier_only' AND c.source_coverage = 'catalog_only'
        AND similarity >= 0.6
    """)
