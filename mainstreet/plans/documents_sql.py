"""DuckDB SQL for the expected results of ``plans.documents``."""

from mainstreet.plans.loading_sql import DELIVERY_CTE, JSON_TYPE
from mainstreet.schema import TABLES

BUSINESS_DOCUMENTS = """
SELECT * FROM business LEFT JOIN (
    SELECT business_id, count(*)::INTEGER AS category_count,
        string_agg(category, '|' ORDER BY category) AS categories
    FROM business_category GROUP BY business_id
) USING (business_id)
"""

USER_DOCUMENTS = """
SELECT * FROM user_table LEFT JOIN (
    SELECT user_id, count(*)::INTEGER AS friend_count,
        string_agg(friend, '|' ORDER BY friend) AS friends
    FROM user_friend GROUP BY user_id
) USING (user_id) LEFT JOIN (
    SELECT user_id, count(*)::INTEGER AS elite_count,
        string_agg(elite, '|' ORDER BY elite) AS elite
    FROM user_elite GROUP BY user_id
) USING (user_id)
"""

FLAT_DOCUMENTS = """
SELECT 'Review' AS collection, review_id, business_id, user_id, stars, useful, funny, cool,
    NULL::INTEGER AS compliment_count, review_text AS body, review_date AS event_time
FROM review
UNION ALL BY NAME
SELECT 'Tip' AS collection, business_id, user_id, compliment_count, tip_text AS body,
    tip_date AS event_time
FROM tip
UNION ALL BY NAME
SELECT 'Checkin' AS collection, business_id, checkin_date AS event_time FROM checkin
"""

_COLLECTIONS = {
    "Business": "business",
    "Users": "user_table",
    "Review": "review",
    "Checkin": "checkin",
    "Tip": "tip",
}
_ARRAYS = (
    ("Business", "categories", "business_id", "business_category", "category"),
    ("Users", "friends", "user_id", "user_friend", "friend"),
    ("Users", "elite", "user_id", "user_elite", "elite"),
)
_SCALAR_FIELDS = " UNION ALL ".join(
    f"SELECT '{name}', '{column}', {column} IS NULL, ({column} IS NOT NULL)::BIGINT FROM {table}"
    for name, table in _COLLECTIONS.items()
    for column in TABLES[table].names
)
_ARRAY_FIELDS = " UNION ALL ".join(
    f"""SELECT '{name}', '{field}', count(c.{key}) = 0, count(c.{column})
    FROM {_COLLECTIONS[name]} p LEFT JOIN {child_table} c ON c.{key} = p.{key} GROUP BY p.{key}"""
    for name, field, key, child_table, column in _ARRAYS
)
# One row per document and field.
_FIELDS_CTE = f"""
fields(collection, field, is_null, non_null_values) AS ({_SCALAR_FIELDS} UNION ALL {_ARRAY_FIELDS})
"""

EXPORT_DOCUMENTS = f"""
WITH {_FIELDS_CTE}
SELECT collection, field, count(*) AS document_count, count(*) FILTER (WHERE is_null) AS null_count
FROM fields GROUP BY ALL
"""

PUBLISH_COLLECTIONS = f"""
WITH {_FIELDS_CTE}
SELECT collection, field, count(*) AS document_count, sum(non_null_values)::BIGINT AS value_count
FROM fields WHERE non_null_values > 0 GROUP BY ALL
"""

_LOST_CHILD_COUNTS = " UNION ALL ".join(
    f"""SELECT '{child_table}', count(*), 0 FROM {child_table} c
        LEFT JOIN {_COLLECTIONS[name]} p ON p.{key} = c.{key}
    WHERE p.{key} IS NULL OR c.{column} IS NULL"""
    for name, _, key, child_table, column in _ARRAYS
)

RESTORE_FROM_COLLECTIONS = f"""
SELECT unnest({list(_COLLECTIONS.values())}) AS table_name, 0::BIGINT AS lost_rows,
    0::BIGINT AS invented_rows
UNION ALL {_LOST_CHILD_COUNTS}
"""

PRUNE_NESTED_DOCUMENTS = f"""
WITH RECURSIVE {DELIVERY_CTE},
fields(line_id, keys, value) AS (
    SELECT line_id, []::VARCHAR[], doc FROM objects WHERE feed = 'business' AND doc IS NOT NULL
    UNION ALL
    SELECT line_id, list_append(keys, key), json_extract(value, key)
    FROM (SELECT *, unnest(json_keys(value)) AS key FROM fields)
),
described AS (
    SELECT line_id, array_to_string(keys, '.') AS path, {JSON_TYPE} AS json_type,
        CASE WHEN json_type(value) = 'ARRAY' THEN
            len([kind FOR kind IN json_type(value, '$[*]') IF kind != 'NULL'])::INTEGER
        END AS element_count
    FROM fields
)
SELECT * FROM described
WHERE json_type NOT IN ('null', 'object') AND element_count IS DISTINCT FROM 0
"""


def _changed_documents_sql(collection: str, table: str, **array_tables: str) -> str:
    key = TABLES[table].names[0]

    def documents_sql(prefix: str, join_key: str) -> str:
        array_exprs = ", ".join(
            f"""(SELECT list({column} ORDER BY {column}) FROM {prefix}{child_table} c
                WHERE c.{join_key} = p.{join_key} AND {column} IS NOT NULL) AS {field}"""
            for field, child_table in array_tables.items()
            for column in TABLES[child_table].names[1:]
        )
        return f"SELECT *, {array_exprs} FROM {prefix}{table} p"

    fields = sorted([*TABLES[table].names, *array_tables])
    diff_exprs = ", ".join(
        f"if(n.{f} IS DISTINCT FROM o.{f}, '{f}', NULL)" for f in fields
    )
    return f"""
        SELECT '{collection}' AS collection, n.{key} AS document_id,
            if(o.{key} IS NULL, 'inserted', 'replaced') AS change,
            concat_ws('|', {diff_exprs}) AS changed_fields
        FROM ({documents_sql("new_", "line_id")}) n JOIN latest USING (line_id)
            LEFT JOIN ({documents_sql("", key)}) o ON o.{key} = n.{key}
        WHERE changed_fields != ''
    """


PUBLISH_CHANGED_DOCUMENTS = f"""
WITH {DELIVERY_CTE}
{_changed_documents_sql("Business", "business", categories="business_category")}
UNION ALL
{_changed_documents_sql("Users", "user_table", friends="user_friend", elite="user_elite")}
"""
