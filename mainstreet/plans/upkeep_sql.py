"""DuckDB SQL equivalents of the queries in ``plans.upkeep``."""

from mainstreet.plans.loading_sql import DELIVERY_CTE, NEW_ROWS
from mainstreet.plans.quality_sql import DUPLICATE_BUSINESS_LISTINGS
from mainstreet.schema import TABLES


def _row_counts_by_stage_sql(table: str) -> str:
    return f"""
    SELECT stage, '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
        count(copies) AS distinct_row_count
    FROM stages LEFT JOIN (
        SELECT stage, row, count(*) AS copies
        FROM stages JOIN (
            SELECT false AS is_last, row(*COLUMNS(*)) AS row FROM {table}
            UNION ALL
            SELECT line_id IN (FROM last_day), row(*COLUMNS(* EXCLUDE (line_id))) FROM new_{table}
        ) ON stage = 'replayed' OR NOT is_last
        GROUP BY ALL
    ) USING (stage)
    GROUP BY stage"""


# Covers only the columns of compact_appended_tables that are independent of the file layout.
ROWS_BY_COMPACTION_STAGE = f"""
WITH {DELIVERY_CTE},
stages(stage) AS (VALUES ('appended'), ('compacted'), ('replayed')),
last_day AS (
    SELECT line_id FROM lines WHERE received_at::DATE = (SELECT max(received_at)::DATE FROM lines)
)
{" UNION ALL ".join(map(_row_counts_by_stage_sql, TABLES))}
"""

CONSOLIDATE_LISTINGS = f"""
WITH members AS (
    SELECT business_id, coalesce(listing_id, business_id) AS id, coalesce(listing_size, 1) AS size
    FROM business LEFT JOIN ({DUPLICATE_BUSINESS_LISTINGS}) USING (business_id)
),
children(business_id, kind, same) AS (
    SELECT business_id, 'category', [trim(category, ' ')] FROM business_category
    UNION ALL SELECT business_id, 'checkin', [checkin_date::VARCHAR] FROM checkin
    UNION ALL SELECT business_id, 'review', NULL FROM review
    UNION ALL SELECT business_id, 'tip', NULL FROM tip
),
counted AS (
    SELECT id, size, kind, count(kind) AS given,
        if(size > 1 AND count(same) > 0, count(DISTINCT same), count(kind)) AS kept
    FROM members LEFT JOIN children USING (business_id) GROUP BY id, size, kind
)
SELECT id AS business_id, size AS listing_size,
    sum(if(kind = 'category', kept, 0))::BIGINT AS category_rows,
    sum(if(kind = 'review', kept, 0))::BIGINT AS review_rows,
    sum(if(kind = 'tip', kept, 0))::BIGINT AS tip_rows,
    sum(if(kind = 'checkin', kept, 0))::BIGINT AS checkin_rows,
    sum(given - kept)::BIGINT AS dropped_rows
FROM counted GROUP BY id, size
"""

ERASE_INACTIVE_USERS = """
WITH erased AS (
    SELECT user_id FROM (
        SELECT user_id, member_since AS time FROM user_table
        UNION ALL SELECT user_id, review_date FROM review
        UNION ALL SELECT user_id, tip_date FROM tip
    ) SEMI JOIN user_table USING (user_id)
    GROUP BY user_id HAVING year(max(time)) < 2016
),
judged(table_name, goes, changes) AS (
    SELECT 'user_table', user_id IN (FROM erased),
        user_id IN (SELECT user_id FROM user_friend WHERE friend IN (FROM erased))
    FROM user_table
    UNION ALL SELECT 'user_elite', user_id IN (FROM erased), false FROM user_elite
    UNION ALL SELECT 'user_friend', user_id IN (FROM erased) OR friend IN (FROM erased), false
        FROM user_friend
    UNION ALL SELECT 'review', user_id IN (FROM erased), false FROM review
    UNION ALL SELECT 'tip', user_id IN (FROM erased), false FROM tip
),
targets(kind, name, table_name) AS (
    SELECT 'table', unnest(names), unnest(names)
    FROM (SELECT ['user_table', 'user_elite', 'user_friend', 'review', 'tip'] AS names)
    UNION ALL
    SELECT 'collection', unnest(['Users', 'Review', 'Tip']), unnest(['user_table', 'review', 'tip'])
)
SELECT kind, name,
    count(*) FILTER (WHERE goes) AS removed_count,
    count(*) FILTER (WHERE kind = 'collection' AND changes AND NOT goes) AS changed_count,
    count(judged.table_name) - count(*) FILTER (WHERE goes) AS remaining_count
FROM targets LEFT JOIN judged ON targets.table_name = judged.table_name
GROUP BY kind, name
"""

RECOVER_QUARANTINED_LINES = f"""
WITH {DELIVERY_CTE},
repairs AS (
    SELECT line_id, count(DISTINCT key) FILTER (WHERE nested OR NOT is_list) AS cleared,
        count(*) FILTER (WHERE is_list AND NOT nested) AS dropped
    FROM unfit_values GROUP BY line_id
),
list_keys(feed, key) AS (
    VALUES ('business', 'categories'), ('user', 'elite'), ('user', 'friends'), ('checkin', 'date')
),
tokens AS (
    SELECT line_id, sum(len(string_split(nullif(doc ->> key, ''), ','))) AS tokens
    FROM lines JOIN list_keys USING (feed)
    WHERE json_type(doc, key) NOT IN ('OBJECT', 'ARRAY') GROUP BY line_id
),
outcomes AS (
    SELECT line_id, feed, if(reason = 'malformed', reason, 'recovered') AS status,
        coalesce(cleared, 0) AS values_cleared, coalesce(dropped, 0) AS tokens_dropped,
        coalesce((feed != 'checkin')::INT + coalesce(tokens, 0) - dropped, 0)::BIGINT AS rows_added
    FROM lines LEFT JOIN repairs USING (line_id) LEFT JOIN tokens USING (line_id)
    WHERE reason IS NOT NULL
)
SELECT *, (sum(rows_added) OVER () + (SELECT count(*) FROM ({NEW_ROWS})))::BIGINT AS store_rows
FROM outcomes
"""
