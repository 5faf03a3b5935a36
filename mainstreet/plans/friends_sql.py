"""DuckDB SQL for the ``plans.friends`` queries that have exact, deterministic results."""

_ARCS_CTE = """
known AS (
    SELECT * FROM user_friend
    WHERE user_id != friend
        AND user_id IN (SELECT user_id FROM user_table)
        AND friend IN (SELECT user_id FROM user_table)
),
arcs(src, dst) AS MATERIALIZED (
    SELECT user_id, friend FROM known UNION SELECT friend, user_id FROM known
)"""

FRIEND_COMPONENTS = f"""
WITH RECURSIVE {_ARCS_CTE},
labels(user_id, label) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM user_table
    UNION ALL
    SELECT dst, min(changed.label)
    FROM labels changed JOIN arcs ON src = changed.user_id
        JOIN recurring.labels own ON own.user_id = dst
    WHERE changed.label < own.label
    GROUP BY dst
)
SELECT user_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM labels
"""

HOPS_TO_ELITE = f"""
WITH RECURSIVE {_ARCS_CTE},
reached(user_id, hops, nearest_elite) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM user_table
    WHERE user_id IN (SELECT user_id FROM user_elite WHERE elite = 2018)
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_elite) FROM reached JOIN arcs ON src = user_id
    WHERE dst NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY dst
)
SELECT user_id, hops, nearest_elite FROM user_table LEFT JOIN reached USING (user_id)
"""

FRIEND_TRIANGLES = f"""
WITH {_ARCS_CTE},
counted AS (
    SELECT user_id, (SELECT count(*) FROM arcs WHERE src = user_id) AS degree, (
        SELECT count(*) FROM arcs a
            JOIN arcs b ON b.src = a.src AND a.dst < b.dst
            JOIN arcs c ON c.src = a.dst AND c.dst = b.dst
        WHERE a.src = user_id
    ) AS triangle_count
    FROM user_table
)
SELECT *, if(degree > 1, triangle_count / (degree * (degree - 1) / 2), NULL) AS clustering
FROM counted
"""
