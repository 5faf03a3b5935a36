"""DuckDB reference queries for ``plans.dependencies``.

Column sets are checked by brute force: X determines A if and only if adding A to X does not
increase the group count.
"""

from collections.abc import Iterable
from itertools import permutations

from mainstreet.schema import TABLES, TEXT


def _group_counts_sql(table: str, max_size: int) -> str:
    """Build group statistics SQL for each set of up to ``max_size`` columns and the full set."""
    col_names = sorted(TABLES[table].names)
    is_selected = {
        name: f"bits & {1 << bit_index} > 0" for bit_index, name in enumerate(col_names)
    }
    selected_names = ", ".join(
        f"if({is_selected[name]}, '{name}', NULL)" for name in col_names
    )
    group_key = ", ".join(
        f"if({is_selected[name]}, {name}, NULL)" for name in col_names
    )
    has_null_key = " OR ".join(
        f"({is_selected[name]} AND {name} IS NULL)" for name in col_names
    )
    conflicting_cols = ", ".join(
        f"if(min({name}) != max({name}), '{name}', NULL)" for name in col_names
    )
    bitmasks = f"""[bits FOR bits IN range(1, {1 << len(col_names)})
        IF bit_count(bits) <= {max_size} OR bit_count(bits) = {len(col_names)}]"""
    return f"""
        SELECT '{table}' AS table_name, [name FOR name IN [{selected_names}] IF name IS NOT NULL] AS names,
            count(*) AS group_count, sum(n) AS row_count, bool_or(null_key) AS has_nulls,
            list_distinct(flatten(list(DISTINCT clashing))) AS clashing
        FROM (
            SELECT bits, [{conflicting_cols}] AS clashing, bool_or({has_null_key}) AS null_key, count(*) AS n
            FROM (SELECT *, unnest({bitmasks}) AS bits FROM {table}) GROUP BY bits, {group_key}
        )
        GROUP BY bits
    """


def _lattice_cte(tables: Iterable[str], max_lhs: int) -> str:
    counts_sql = " UNION ALL ".join(
        _group_counts_sql(table, max_lhs + 1) for table in tables
    )
    return f"""
        column_sets AS MATERIALIZED ({counts_sql}),
        candidates AS MATERIALIZED (
            SELECT table_name, x.names AS lhs, x.clashing,
                [name FOR name IN xa.names IF NOT list_contains(x.names, name)][1] AS rhs,
                x.group_count = xa.group_count AS holds
            FROM column_sets x JOIN column_sets xa USING (table_name)
            WHERE len(xa.names) = len(x.names) + 1 AND list_has_all(xa.names, x.names)
        ),
        not_implied AS (
            FROM candidates own ANTI JOIN (FROM candidates WHERE holds) smaller
            ON smaller.table_name = own.table_name AND smaller.rhs = own.rhs
                AND len(smaller.lhs) < len(own.lhs) AND list_has_all(own.lhs, smaller.lhs)
        )
    """


DISCOVER_SCHEMA_DEPENDENCIES = f"""
WITH {_lattice_cte(TABLES, 2)}
SELECT table_name, array_to_string(found.lhs, '|') AS lhs, rhs
FROM not_implied found WHERE holds AND len(found.lhs) <= 2
"""

MINIMAL_DEPENDENCIES_ANY_SIZE = f"""
WITH {_lattice_cte(["business", "tip"], 8)}
SELECT table_name, array_to_string(found.lhs, '|') AS lhs, len(found.lhs)::INTEGER AS lhs_size, rhs
FROM not_implied found WHERE holds
"""

BINARY_DEPENDENCIES_IGNORING_NULLS = f"""
WITH {_lattice_cte(["business", "user_table", "review", "tip"], 2)}
SELECT table_name, array_to_string(found.lhs, '|') AS lhs, rhs, holds AS holds_with_nulls
FROM not_implied found WHERE len(found.lhs) = 2 AND NOT list_contains(clashing, rhs)
"""

CANDIDATE_KEYS = f"""
WITH {_lattice_cte(TABLES, 2)},
unique_sets AS (
    FROM column_sets QUALIFY group_count = max(group_count) OVER (PARTITION BY table_name)
)
SELECT table_name, array_to_string(names, '|') AS key_columns, has_nulls,
    (row_count - group_count)::BIGINT AS copy_rows
FROM unique_sets own ANTI JOIN unique_sets smaller ON smaller.table_name = own.table_name
    AND len(smaller.names) < len(own.names) AND list_has_all(own.names, smaller.names)
WHERE len(own.names) <= 2
"""

REPEATED_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS value, count(*) AS row_count
    FROM review GROUP BY {name} HAVING count(*) > 1"""
    for name in TABLES["review"].names
)

DEPENDENCY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{lhs}' AS lhs, '{rhs}' AS rhs, {lhs_1} AS lhs_1, {lhs_2}::VARCHAR AS lhs_2,
        count(*) AS row_count, count(DISTINCT [{rhs}]) AS value_count,
        count(DISTINCT {rhs}) AS non_null_value_count
    FROM business GROUP BY lhs_1, lhs_2 HAVING value_count > 1"""
    for lhs, lhs_1, lhs_2, rhs in (
        ("postal_code", "postal_code", "NULL", "city"),
        ("postal_code", "postal_code", "NULL", "state"),
        ("city", "city", "NULL", "state"),
        ("name|postal_code", "name", "postal_code", "city"),
    )
)

UNARY_DEPENDENCIES = " UNION ALL ".join(
    f"""SELECT '{lhs}' AS lhs, '{rhs}' AS rhs, count(*) FILTER (WHERE n > 1) AS violating_groups,
        max(n) = 1 AS holds
    FROM (SELECT count(DISTINCT [{rhs}]) AS n FROM review GROUP BY {lhs}) HAVING count(*) > 0"""
    for lhs, rhs in permutations(TABLES["review"].names, 2)
)

NEAR_DEPENDENCIES = " UNION ALL ".join(
    f"""SELECT '{lhs}' AS lhs, '{rhs}' AS rhs, sum(total - most)::BIGINT AS rows_to_remove,
        sum(total - most) / sum(total) AS error_share
    FROM (
        SELECT sum(n) AS total, max(n) AS most
        FROM (SELECT {lhs}, count(*) AS n FROM business GROUP BY {lhs}, {rhs}) GROUP BY {lhs}
    ) HAVING count(*) > 0"""
    for lhs, rhs in permutations(TABLES["business"].names, 2)
)

_TEXT_VALUES = " UNION ALL ".join(
    f"SELECT DISTINCT '{table}.{field.name}' AS name, {field.name} AS value FROM {table}"
    for table, schema in TABLES.items()
    for field in schema
    if field.dataType == TEXT
)

INCLUSION_DEPENDENCIES = f"""
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS value_count
    FROM ({_TEXT_VALUES}) WHERE value IS NOT NULL
)
SELECT c.name AS child, p.name AS parent, c.value_count AS child_values, count(*) AS shared_values,
    count(*) / c.value_count AS coverage, count(*) = c.value_count AS holds
FROM cells c JOIN cells p USING (value)
WHERE c.name != p.name
GROUP BY c.name, p.name, c.value_count
"""
