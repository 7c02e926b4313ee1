"""DuckDB SQL equivalents of the ``refresh`` queries, comparing full content instead of hashes."""

from feedloom.queries.feeds_sql import (
    CATALOG_RECORDS,
    CHECKED_RESPONSES,
    DELIVERY_CHECKS,
    REQUIRED_FIELDS,
    TAGGED_ROWS,
)
from feedloom.queries.inventory_sql import build_inventories_sql
from feedloom.queries.sql_parts import money_sum, with_ctes

DELIVERIES_SEEN = """
    SELECT cycle_id, started_at, c.source_name,
        first(delivery_id ORDER BY arrived_at DESC, delivery_id DESC) AS delivery_id
    FROM (
        SELECT *, unnest(['source_a', 'source_b', 'catalog']) AS source_name FROM refresh_cycles
    ) c
    LEFT JOIN feed_deliveries d ON d.source_name = c.source_name AND arrived_at <= started_at
    GROUP BY ALL
"""

DELIVERY_CONTENT = with_ctes(
    """
    WITH lines AS (
        SELECT 'source_a' AS source_name, delivery_id, line_id,
            [*COLUMNS(* EXCLUDE (line_id, delivery_id))] AS fields FROM feed_a_rows
        UNION ALL SELECT 'source_b', delivery_id, line_id,
            [*COLUMNS(* EXCLUDE (line_id, delivery_id))] FROM feed_b_rows
    ), nodes AS (
        SELECT delivery_id, page_no, record_no, node.fullkey,
            CASE WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN node.atom::DOUBLE::VARCHAR
                 ELSE concat(node.type, node.atom) END AS content
        FROM records, json_tree(record) node
    ), contents AS (
        SELECT source_name, delivery_id, to_json(list(fields ORDER BY line_id)) AS content
        FROM lines GROUP BY ALL
        UNION ALL
        SELECT 'catalog', delivery_id,
            to_json(list([fullkey, content] ORDER BY page_no, record_no, fullkey))
        FROM nodes GROUP BY ALL
    )
    SELECT source_name, delivery_id, dense_rank() OVER (ORDER BY content) AS content_no,
        CASE WHEN source_name = 'catalog' THEN content_no::VARCHAR
             ELSE concat_ws(' ', content_no, file_path, floor(epoch(modified_at))) END
            AS fingerprint
    FROM feed_deliveries LEFT JOIN contents USING (source_name, delivery_id)
    """,
    records=CATALOG_RECORDS,
)

SOURCE_SNAPSHOTS = with_ctes(
    """
    SELECT cycle_id, source_name, delivery_id, content_no,
        delivery_id IS NOT NULL AND fingerprint IS DISTINCT FROM lag(fingerprint) OVER (
            PARTITION BY source_name ORDER BY started_at, cycle_id) AS changed
    FROM seen LEFT JOIN contents USING (source_name, delivery_id)
    """,
    seen=DELIVERIES_SEEN,
    contents=DELIVERY_CONTENT,
)

VALIDATION_GATE = with_ctes(
    """
    SELECT cycle_id, check_no, check_name, delivery_id, violations,
        violations > 0 AND violations = sum(violations) OVER (
            PARTITION BY cycle_id ORDER BY check_no) AS stops_run
    FROM seen JOIN checks USING (source_name, delivery_id)
    WHERE cycle_id NOT IN (SELECT cycle_id FROM seen WHERE delivery_id IS NULL)
    """,
    seen=DELIVERIES_SEEN,
    checks=DELIVERY_CHECKS,
)

DELIVERY_DEFECTS = with_ctes(
    """
    SELECT source_name, delivery_id, check_no AS severity, check_name AS defect, violations,
        NULL::VARCHAR AS missing_fields
    FROM checks WHERE violations > 0
    UNION ALL SELECT 'catalog', delivery_id, 0, 'missing_fields',
        len(string_split(missing_fields, ',')), missing_fields
    FROM fields WHERE NOT passed
    UNION ALL SELECT 'catalog', delivery_id, -1, 'bad_response',
        count(*) OVER (PARTITION BY delivery_id), NULL
    FROM responses GROUP BY delivery_id, page_no HAVING NOT bool_or(verdict = 'ok')
    """,
    checks=DELIVERY_CHECKS,
    fields=REQUIRED_FIELDS,
    responses=CHECKED_RESPONSES,
)

CYCLE_STATES = with_ctes(
    """
    WITH RECURSIVE inputs AS (
        SELECT cycle_id, count(delivery_id) = 3 AS is_complete,
            list(fingerprint ORDER BY source_name = 'catalog', source_name) AS prints,
            list(delivery_id ORDER BY source_name = 'catalog', source_name) AS ids
        FROM seen LEFT JOIN contents USING (source_name, delivery_id) GROUP BY cycle_id
    ), faults AS (
        SELECT cycle_id, arg_min(defect, severity) AS defect
        FROM seen JOIN defects USING (source_name, delivery_id) GROUP BY cycle_id
    ), cycles AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY started_at, cycle_id) AS turn
        FROM refresh_cycles JOIN inputs USING (cycle_id) LEFT JOIN faults USING (cycle_id)
    ), walk(turn, cause, is_rebuilt, has_output, saved) AS (
        SELECT 0::BIGINT, '', false, false, []::VARCHAR[]
        UNION ALL
        SELECT c.turn,
            CASE WHEN NOT is_complete THEN 'missing_source'
                 WHEN defect = 'bad_response' THEN defect
                 WHEN NOT forced AND has_output AND NOT output_lost AND prints = saved
                 THEN 'unchanged'
                 WHEN defect IS NOT NULL THEN defect
                 WHEN forced THEN 'forced'
                 WHEN output_lost OR NOT has_output THEN 'no_output'
                 ELSE 'changed' END AS why,
            why IN ('forced', 'no_output', 'changed') AS rebuilds,
            rebuilds OR (has_output AND NOT output_lost),
            CASE WHEN rebuilds THEN prints ELSE saved END
        FROM walk JOIN cycles c ON c.turn = walk.turn + 1
    )
    SELECT *, ids[1] AS a_delivery_id, ids[2] AS b_delivery_id, ids[3] AS catalog_delivery_id,
        count(*) FILTER (is_rebuilt) OVER (ORDER BY turn) AS build
    FROM cycles JOIN walk USING (turn)
    """,
    seen=DELIVERIES_SEEN,
    contents=DELIVERY_CONTENT,
    defects=DELIVERY_DEFECTS,
)


def build_published_inventories_sql(builds_sql: str) -> str:
    """Return SQL for the published rows of each ``build``, given its three delivery IDs."""
    accepted_sql = with_ctes(
        """
        SELECT build, tagged.* FROM builds JOIN tagged ON tagged.delivery_id = CASE source_name
            WHEN 'source_a' THEN a_delivery_id WHEN 'source_b' THEN b_delivery_id
            ELSE catalog_delivery_id END
        WHERE reasons = ''
        """,
        builds=f"SELECT build, a_delivery_id, b_delivery_id, catalog_delivery_id FROM ({builds_sql})",
        tagged=TAGGED_ROWS,
    )
    return f"""SELECT * EXCLUDE (catalog_qty, catalog_unit_price) REPLACE (nullif(aic, '') AS aic)
        FROM ({build_inventories_sql(accepted_sql)})"""


def _from_rebuilds(select_sql: str) -> str:
    return with_ctes(
        select_sql,
        states=CYCLE_STATES,
        runs="FROM states WHERE is_rebuilt",
        published=build_published_inventories_sql("FROM runs"),
        moves="""
            SELECT build, cycle_id, started_at, product_id, old, new
            FROM (SELECT build + 1 AS build, product_id, p AS old FROM published p)
            FULL JOIN (SELECT build, product_id, p AS new FROM published p)
                USING (build, product_id)
            JOIN runs USING (build)
        """,
    )


CYCLE_LOG = _from_rebuilds("""
    SELECT cycle_id, a_delivery_id, b_delivery_id, catalog_delivery_id,
        CASE WHEN is_rebuilt THEN 'rebuilt' WHEN cause = 'unchanged' THEN 'skipped'
             ELSE 'failed' END AS outcome,
        cause AS reason,
        CASE WHEN is_rebuilt THEN (SELECT count(*) FROM published p WHERE p.build = s.build) END
            AS row_count
    FROM states s
    """)

FAILURES_WITHOUT_MESSAGES = with_ctes(
    """
    WITH aged AS (
        SELECT *, arg_max({'id': cycle_id, 'began': started_at}, turn) FILTER (is_rebuilt)
            OVER (ORDER BY turn) AS good
        FROM states
    ), culprits AS (
        SELECT DISTINCT cycle_id, defect AS cause, source_name, delivery_id, violations,
            missing_fields
        FROM seen JOIN defects USING (source_name, delivery_id)
    )
    SELECT cycle_id, cause AS reason,
        coalesce(source_name, ['source_a', 'source_b', 'catalog'][list_position(ids, NULL)])
            AS source_name,
        delivery_id, violations::BIGINT AS violations, missing_fields,
        good.id AS last_good_cycle_id,
        floor(epoch(started_at - good.began))::BIGINT AS stale_seconds
    FROM aged LEFT JOIN culprits USING (cycle_id, cause)
    WHERE NOT is_rebuilt AND cause != 'unchanged'
    """,
    states=CYCLE_STATES,
    seen=DELIVERIES_SEEN,
    defects=DELIVERY_DEFECTS,
)

LATEST_PUBLICATIONS = _from_rebuilds("""
    WITH outputs AS (
        SELECT build, cycle_id, count(product_id) AS products,
            coalesce(sum(sellable_qty), 0)::BIGINT AS sellable_qty
        FROM runs LEFT JOIN published USING (build) GROUP BY ALL
    )
    SELECT s.cycle_id, o.cycle_id AS published_cycle_id, products, sellable_qty,
        CASE WHEN is_rebuilt AND NOT output_lost THEN lag(o.cycle_id) OVER (ORDER BY turn) END
            AS replaced_cycle_id,
        has_output::INT AS stored_outputs
    FROM states s LEFT JOIN outputs o ON o.build = s.build AND has_output
    """)

PUBLISHED_INVENTORY = _from_rebuilds("""
    SELECT * EXCLUDE build FROM published
    WHERE build = (
        SELECT CASE WHEN has_output THEN build END FROM states ORDER BY turn DESC LIMIT 1)
    """)

RUN_LEDGER_WITHOUT_PATHS = _from_rebuilds("""
    SELECT r.build AS run_id, r.cycle_id, floor(epoch(r.started_at))::BIGINT AS last_success_epoch,
        r.a_delivery_id, r.b_delivery_id, r.catalog_delivery_id,
        concat_ws(',',
            CASE WHEN r.prints[1] IS DISTINCT FROM earlier.prints[1] THEN 'source_a' END,
            CASE WHEN r.prints[2] IS DISTINCT FROM earlier.prints[2] THEN 'source_b' END,
            CASE WHEN r.prints[3] IS DISTINCT FROM earlier.prints[3] THEN 'catalog' END
        ) AS changed_sources,
        (SELECT count(*) FROM published p WHERE p.build = r.build) AS last_row_count,
        r.build = max(r.build) OVER () AS is_latest
    FROM runs r LEFT JOIN runs earlier ON earlier.build = r.build - 1
    """)

REPORTING_TABLE = _from_rebuilds("""
    WITH changed AS (
        SELECT product_id, arg_min(cycle_id, build) AS first_cycle_id,
            arg_max(cycle_id, build) AS last_changed_cycle_id, count(*) AS changes
        FROM moves
        WHERE old IS NULL OR new IS NULL
            OR struct_update(old, build := 0) IS DISTINCT FROM struct_update(new, build := 0)
        GROUP BY product_id
    )
    SELECT p.* EXCLUDE build, build < (SELECT max(build) FROM runs) AS is_deleted,
        first_cycle_id, last_changed_cycle_id, changes
    FROM published p JOIN changed USING (product_id)
    QUALIFY build = max(build) OVER (PARTITION BY product_id)
    """)

VERSION_HISTORY = _from_rebuilds("""
    WITH islands AS (
        SELECT *, build - row_number() OVER (PARTITION BY product_id, selected_unit_price,
            sellable_qty, source_coverage, review_priority ORDER BY build) AS island
        FROM published
    ), versions AS (
        SELECT product_id, selected_unit_price, sellable_qty, source_coverage, review_priority,
            island, min(build) AS opened, max(build) + 1 AS closed
        FROM islands GROUP BY ALL
    )
    SELECT product_id,
        (row_number() OVER (PARTITION BY product_id ORDER BY opened))::INT AS version_no,
        opening.started_at AS valid_from, closing.started_at AS valid_to,
        selected_unit_price, sellable_qty, source_coverage, review_priority
    FROM versions JOIN runs opening ON opening.build = opened
    LEFT JOIN runs closing ON closing.build = closed
    """)

AVAILABILITY_TRANSITIONS = _from_rebuilds("""
    SELECT cycle_id, coalesce(old.availability_status, 'absent') AS from_status,
        coalesce(new.availability_status, 'absent') AS to_status, count(*) AS products,
        sum(coalesce(new.sellable_qty, 0) - coalesce(old.sellable_qty, 0))::BIGINT AS qty_change
    FROM moves WHERE build > 1 GROUP BY ALL
    """)

STOCKOUT_SPELLS = _from_rebuilds("""
    WITH islands AS (
        SELECT *, build - row_number() OVER (PARTITION BY product_id ORDER BY build) AS island
        FROM published WHERE availability_status = 'out_of_stock'
    ), spells AS (
        SELECT product_id, island, min(build) AS opened, max(build) + 1 AS closed,
            first(supplier ORDER BY build) AS supplier, count(*) AS rebuilds
        FROM islands GROUP BY ALL
    )
    SELECT s.product_id, opening.started_at AS began_at, s.supplier, rebuilds,
        closing.started_at AS ended_at,
        CASE WHEN ended_at IS NULL THEN 'open' WHEN p.product_id IS NULL THEN 'delisted'
             ELSE 'restocked' END AS ending,
        (epoch_us(coalesce(ended_at, (SELECT max(started_at) FROM refresh_cycles)))
            - epoch_us(began_at)) / 3.6e9 AS hours
    FROM spells s JOIN runs opening ON opening.build = opened
    LEFT JOIN runs closing ON closing.build = closed
    LEFT JOIN published p ON p.build = closed AND p.product_id = s.product_id
    """)

REVIEW_BACKLOG_TREND = _from_rebuilds(f"""
    WITH queues AS (
        SELECT build, cycle_id,
            unnest(['catalog_mapping', 'stock_replenishment', 'commercial_review', 'no_action'])
                AS queue
        FROM runs
    ), placed AS (
        SELECT q.*, new.sellable_inventory_value AS value,
            (old.review_priority = queue) IS TRUE AS was_in,
            (new.review_priority = queue) IS TRUE AS is_in,
            count(*) FILTER (is_in) OVER (PARTITION BY product_id, queue ORDER BY build) AS times_in
        FROM queues q LEFT JOIN moves USING (build)
    )
    SELECT cycle_id, queue AS review_priority, count(*) FILTER (is_in) AS products,
        {money_sum("value", "is_in")} AS inventory_value,
        count(*) FILTER (is_in AND NOT was_in) AS entered,
        count(*) FILTER (was_in AND NOT is_in) AS exited,
        count(*) FILTER (times_in = build) AS since_start
    FROM placed GROUP BY ALL
    """)

VERSIONS_AT_INSTANTS = with_ctes(
    """
    SELECT as_of, versions.*
    FROM (
        SELECT ('2025-03-11 ' || unnest(['01:30', '12:00', '18:30']) || ':00Z')::TIMESTAMPTZ
            AS as_of
    )
    JOIN versions ON valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)
    """,
    versions=VERSION_HISTORY,
)
