"""DuckDB SQL for the expected results of ``plans.merging``."""

from mainstreet.plans.loading_sql import DELIVERY_CTE
from mainstreet.schema import TABLES

APPEND_TIPS = f"""
WITH {DELIVERY_CTE}
SELECT * FROM tip UNION ALL SELECT * EXCLUDE (line_id) FROM new_tip
"""

APPEND_CHECKINS_CHECKED = f"""
WITH {DELIVERY_CTE},
batches AS (
    SELECT file_name, count(c.checkin_date) AS batch_rows,
        count(c.business_id) - count(b.business_id) AS orphan_rows
    FROM lines LEFT JOIN new_checkin c USING (line_id)
        LEFT JOIN business b ON b.business_id = c.business_id
    WHERE feed = 'checkin'
    GROUP BY file_name
)
SELECT *, orphan_rows = 0 AS accepted,
    ((SELECT count(*) FROM checkin) + sum(if(orphan_rows = 0, batch_rows, 0)) OVER ())::BIGINT
        AS table_rows
FROM batches
"""


def _upsert_sql(parent_table: str, key: str, **child_counts: str) -> str:
    def merged_sql(table: str) -> str:
        return f"""(
            SELECT * FROM {table} ANTI JOIN delivered USING ({key})
            UNION ALL SELECT * EXCLUDE (line_id) FROM new_{table} JOIN latest USING (line_id)
        )"""

    count_exprs = ", ".join(
        f"(SELECT count(*) FROM {merged_sql(child_table)} c WHERE c.{key} = p.{key}) AS {alias}"
        for alias, child_table in child_counts.items()
    )
    return f"""
        WITH {DELIVERY_CTE},
        delivered AS (SELECT {key} FROM new_{parent_table} JOIN latest USING (line_id))
        SELECT p.*, {count_exprs},
            CASE WHEN p.{key} NOT IN (FROM delivered) THEN 'kept'
                WHEN p.{key} IN (SELECT {key} FROM {parent_table}) THEN 'replaced'
                ELSE 'inserted' END AS action
        FROM {merged_sql(parent_table)} p
    """


UPSERT_BUSINESS = _upsert_sql(
    "business", "business_id", category_count="business_category"
)
UPSERT_USERS = _upsert_sql(
    "user_table", "user_id", friend_rows="user_friend", elite_rows="user_elite"
)

MERGE_REVIEWS = f"""
WITH {DELIVERY_CTE},
delivered AS (SELECT * EXCLUDE (line_id) FROM new_review JOIN latest USING (line_id))
SELECT *, 'feed' AS origin FROM delivered
UNION ALL
SELECT *, 'stored' FROM review ANTI JOIN delivered USING (review_id)
WHERE review_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY useful DESC, funny DESC, cool DESC, review_date DESC, stars DESC, review_text DESC,
        business_id DESC, user_id DESC
) = 1
"""

MERGE_CHECKINS = f"""
WITH {DELIVERY_CTE},
pairs AS (
    SELECT business_id, checkin_date, bool_and(is_new) AS is_new
    FROM (
        SELECT *, false AS is_new FROM checkin
        UNION ALL SELECT business_id, checkin_date, true FROM new_checkin
    )
    WHERE business_id IS NOT NULL AND checkin_date IS NOT NULL
    GROUP BY ALL
)
SELECT business_id, count(*) AS checkin_count, count(*) FILTER (WHERE is_new) AS added_count,
    min(checkin_date) AS first_checkin, max(checkin_date) AS last_checkin
FROM pairs GROUP BY business_id
"""


def _rows_after_upsert_sql(table: str, parent_table: str) -> str:
    key = TABLES[parent_table].names[0]
    return f"""
        SELECT 1 FROM {table}
            ANTI JOIN (FROM new_{parent_table} JOIN latest USING (line_id)) USING ({key})
        UNION ALL SELECT 1 FROM new_{table} JOIN latest USING (line_id)
    """


_ROWS_AFTER_MERGE = {
    **{
        t: _rows_after_upsert_sql(t, "business")
        for t in ("business", "business_category")
    },
    **{
        t: _rows_after_upsert_sql(t, "user_table")
        for t in ("user_table", "user_elite", "user_friend")
    },
    "tip": "SELECT 1 FROM tip UNION ALL SELECT 1 FROM new_tip",
    "review": """FROM (SELECT review_id FROM review UNION SELECT review_id FROM new_review)
        WHERE review_id IS NOT NULL""",
    "checkin": """FROM (FROM checkin UNION SELECT business_id, checkin_date FROM new_checkin)
        WHERE business_id IS NOT NULL AND checkin_date IS NOT NULL""",
}
_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
        (SELECT count(*) FROM ({rows_after_sql})) AS rows_after"""
    for table, rows_after_sql in _ROWS_AFTER_MERGE.items()
)

MERGE_WHOLE_DELIVERY = f"WITH {DELIVERY_CTE} FROM ({_ROW_COUNTS})"

PREVIEW_DELIVERY_CHANGES = f"WITH {DELIVERY_CTE} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        count(*) FILTER (WHERE o.{column} IS NOT DISTINCT FROM n.{column}) AS kept,
        count(n.{column}) FILTER (WHERE o.{column} IS NULL) AS filled,
        count(o.{column}) FILTER (WHERE n.{column} IS NULL) AS cleared,
        count(*) FILTER (WHERE o.{column} != n.{column}) AS changed
    FROM {table} o JOIN new_{table} n USING ({TABLES[table].names[0]})
        JOIN latest USING (line_id)"""
    for table in ("business", "user_table")
    for column in TABLES[table].names[1:]
)
