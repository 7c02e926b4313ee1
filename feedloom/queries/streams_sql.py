"""DuckDB SQL batch queries that reproduce the final results of the ``streams`` jobs."""

from feedloom.queries.feedback_sql import (
    ANSWER_RELATIONS,
    FEEDBACK_RESULTS,
    FIRST_CALLS,
    USABLE_REPLIES,
    webhook_relations,
)
from feedloom.queries.feeds_sql import STANDARD_FEED_A, TAGGED_ROWS
from feedloom.queries.refresh_sql import (
    DELIVERY_DEFECTS,
    build_published_inventories_sql,
)
from feedloom.queries.sql_parts import with_ctes

DELIVERY_SETS = with_ctes(
    """
    WITH sets AS (
        SELECT delivery_id, source_name, arrived_at,
            (list(delivery_id) FILTER (source_name = 'source_a') OVER so_far)[-1]
                AS a_delivery_id,
            (list(delivery_id) FILTER (source_name = 'source_b') OVER so_far)[-1]
                AS b_delivery_id,
            (list(delivery_id) FILTER (source_name = 'catalog') OVER so_far)[-1]
                AS catalog_delivery_id
        FROM feed_deliveries WHERE source_name IN ('source_a', 'source_b', 'catalog')
        WINDOW so_far AS (ORDER BY arrived_at, delivery_id)
    )
    SELECT *,
        CASE WHEN a_delivery_id + b_delivery_id + catalog_delivery_id IS NULL THEN 'missing_source'
             ELSE (SELECT arg_min(defect, severity) FROM defects d WHERE d.delivery_id = CASE
                 d.source_name WHEN 'source_a' THEN a_delivery_id WHEN 'source_b' THEN b_delivery_id
                 ELSE catalog_delivery_id END)
        END AS rejection
    FROM sets
    """,
    defects=DELIVERY_DEFECTS,
)

STREAMED_INVENTORY = with_ctes(
    """
    SELECT published.* EXCLUDE build, a_delivery_id, b_delivery_id, catalog_delivery_id
    FROM published JOIN last_good USING (build)
    """,
    last_good=f"""
        SELECT 0 AS build, * FROM ({DELIVERY_SETS}) WHERE rejection IS NULL
        ORDER BY arrived_at DESC, delivery_id DESC LIMIT 1
    """,
    published=build_published_inventories_sql("FROM last_good"),
)

FEED_QUALITY = with_ctes(
    """
    SELECT source_name, delivery_id, supplier, count(*) AS lines,
        count(*) - count(product_id) AS missing_ids,
        count(*) FILTER (ean = 'UNKNOWN') AS unknown_eans,
        count(*) - count(unit_price) AS missing_prices,
        count(*) FILTER (qty < 0 OR unit_price < 0) AS negative_lines, sum(qty)::BIGINT AS total_qty
    FROM tagged WHERE source_name <> 'catalog' GROUP BY ALL
    """,
    tagged=TAGGED_ROWS,
)

STOCK_ALERTS = with_ctes(
    """
    WITH readings AS (
        SELECT *, CASE WHEN qty = 0 THEN 'out_of_stock' WHEN qty <= 5 THEN 'low_stock'
                       ELSE 'in_stock' END AS status
        FROM lines WHERE product_id IS NOT NULL AND qty >= 0
    )
    SELECT line_id, delivery_id, product_id, lag(status) OVER product AS from_status,
        status AS to_status, lag(qty) OVER product AS previous_qty, qty
    FROM readings WINDOW product AS (PARTITION BY product_id ORDER BY line_id)
    QUALIFY from_status <> to_status
    """,
    lines=STANDARD_FEED_A,
)


def _from_first_calls(select_sql: str) -> str:
    return with_ctes(select_sql, **webhook_relations(FIRST_CALLS), **ANSWER_RELATIONS)


FIRST_RESPONSES = _from_first_calls("FROM fields")

STREAMED_FEEDBACK = _from_first_calls(FEEDBACK_RESULTS)

DAILY_SCORES = _from_first_calls("""
    SELECT (coalesce(submitted_at, received_at) AT TIME ZONE 'UTC')::DATE AS survey_day, sector,
        count(*) AS submissions,
        count(*) FILTER (received_at > submitted_at + INTERVAL 3600 SECONDS) AS late_submissions,
        avg(score_1) FILTER (score_1 BETWEEN 0 AND 60) AS mean_score_1,
        avg(score_2) FILTER (score_2 BETWEEN 0 AND 12) AS mean_score_2
    FROM fields GROUP BY ALL
    """)

REPLY_DEADLINES = with_ctes(
    """
    SELECT submission_id, received_at, min(replied_at) AS replied_at,
        (epoch_us(min(replied_at)) - epoch_us(received_at)) / 1e6 AS wait_seconds,
        CASE WHEN wait_seconds <= 900 THEN 'on_time' WHEN wait_seconds > 900 THEN 'late'
             ELSE 'missing' END AS status
    FROM firsts LEFT JOIN usable USING (submission_id) GROUP BY submission_id, received_at
    """,
    firsts=FIRST_CALLS,
    usable=USABLE_REPLIES,
)
