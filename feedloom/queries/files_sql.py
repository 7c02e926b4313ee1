"""DuckDB SQL equivalents of the ``files`` queries that can be expressed in SQL."""

from feedloom.queries.sql_parts import with_ctes

FILE_FINGERPRINTS = """
    SELECT file_id, listing_no, file_path, file_bytes IS NOT NULL AS file_exists,
        octet_length(file_bytes) AS size_bytes,
        CASE WHEN file_exists THEN floor(epoch(modified_at))::BIGINT END AS modified_utc,
        sha256(file_bytes) AS sha256
    FROM landed_files
"""

FILE_CHANGES = with_ctes(
    """
    WITH listings AS (
        SELECT listing_no, lead(listing_no) OVER (ORDER BY listing_no) AS next_listing
        FROM fingerprints GROUP BY listing_no
    ), new AS (
        FROM fingerprints WHERE file_exists
        QUALIFY file_id = max(file_id) OVER (PARTITION BY listing_no, file_path)
    ), old AS (
        SELECT * REPLACE (next_listing AS listing_no)
        FROM new JOIN listings USING (listing_no) WHERE next_listing IS NOT NULL
    ), changes AS (
        SELECT listing_no, file_path,
            CASE WHEN old.file_id IS NULL THEN 'added' WHEN new.file_id IS NULL THEN 'removed'
                 WHEN old.sha256 <> new.sha256 THEN 'changed'
                 WHEN old.modified_utc IS DISTINCT FROM new.modified_utc THEN 'touched'
                 ELSE 'unchanged' END AS change,
            coalesce(new.size_bytes, 0) - coalesce(old.size_bytes, 0) AS size_change
        FROM old FULL JOIN new USING (listing_no, file_path)
    )
    SELECT *, bool_or(change <> 'unchanged') OVER (PARTITION BY listing_no) AS refresh_due
    FROM changes
    """,
    fingerprints=FILE_FINGERPRINTS,
)
