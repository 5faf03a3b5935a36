"""DuckDB SQL equivalents of the queries in ``plans.mining``."""

from mainstreet.plans.analysis_sql import CATEGORIES_CTE

RESTAURANT_COHORT = """
SELECT business_id, trim(category, ' ') AS category, trim(city, ' ') AS city
FROM business_category JOIN business USING (business_id)
WHERE regexp_matches(business.city, 'Dallas|Las Vegas|Phoenix|Denver') AND business_id IN (
    SELECT business_id FROM business_category WHERE trim(category, ' ') = 'Restaurants'
)
"""

_SEGMENT_MEMBERS_CTE = f"""
segments(segment, min_support) AS (
    VALUES ('Dallas', 5), ('Las', 40), ('Phoenix', 40), ('Denver', 5)
),
members AS MATERIALIZED (
    SELECT DISTINCT segment, min_support, business_id, category
    FROM ({RESTAURANT_COHORT}) JOIN segments ON contains(city, segment)
    WHERE category IS NOT NULL
)"""

_CITY_MEMBERS_CTE = f"""{CATEGORIES_CTE},
members AS MATERIALIZED (
    SELECT segment, min_support, business_id, category FROM categories JOIN (
        SELECT business_id, trim(city, ' ') AS segment,
            greatest(5, count(*) OVER (PARTITION BY trim(city, ' ')) / 100) AS min_support
        FROM business JOIN categories USING (business_id)
        WHERE category = 'Restaurants' AND city IS NOT NULL
    ) USING (business_id)
)"""

# ``holders`` has one row per frequent itemset and business containing it; ``sets`` aggregates
# those rows into support counts.
_ITEMSETS_CTE = """
holders(segment, business_id, items) AS (
    SELECT segment, business_id, [category] FROM members
    QUALIFY count(*) OVER (PARTITION BY segment, category) >= min_support
    UNION ALL
    SELECT segment, business_id, list_append(items, category)
    FROM holders JOIN members USING (segment, business_id)
    WHERE category > items[-1]
    QUALIFY count(*) OVER (PARTITION BY segment, items, category) >= min_support
),
sets AS MATERIALIZED (
    SELECT segment, items, len(items)::INTEGER AS size, count(*) AS support_count
    FROM holders GROUP BY segment, items
)"""

_RULES_CTE = """
split AS (
    SELECT segment, [item FOR item IN items IF item != y] AS x, y, support_count AS n_xy
    FROM (SELECT *, unnest(items) AS y FROM sets WHERE size > 1)
),
rules AS (
    SELECT split.*, n_xy / of_x.support_count AS confidence,
        n_xy * n / (of_x.support_count * of_y.support_count) AS lift,
        5 * n_xy > 3 * of_x.support_count
            AND n_xy * n > of_x.support_count * of_y.support_count AS is_strong
    FROM split
        JOIN (SELECT segment, count(DISTINCT business_id) AS n FROM members GROUP BY segment)
            USING (segment)
        JOIN sets of_x ON of_x.segment = split.segment AND of_x.items = x
        JOIN sets of_y ON of_y.segment = split.segment AND of_y.items = [y]
)"""

_RULE_COLUMNS = """
array_to_string(x, '|') AS antecedent, y AS consequent, n_xy AS support_count, confidence, lift
"""

SEGMENT_SIZES = f"""
WITH {_SEGMENT_MEMBERS_CTE}
SELECT segment, count(DISTINCT business_id) AS basket_count, min_support
FROM segments LEFT JOIN members USING (segment, min_support) GROUP BY ALL
"""

FREQUENT_CATEGORIES = f"""
WITH {_SEGMENT_MEMBERS_CTE}
SELECT segment, category, count(*) AS support_count FROM members
GROUP BY segment, category, min_support HAVING count(*) >= min_support
"""

CATEGORY_PAIRS = f"""
WITH {CATEGORIES_CTE}
SELECT a.category AS category_1, b.category AS category_2, count(*) AS business_count
FROM categories a JOIN categories b USING (business_id)
WHERE a.category < b.category GROUP BY ALL
"""

CANDIDATE_TRIPLES = f"""
WITH RECURSIVE {_SEGMENT_MEMBERS_CTE}, {_ITEMSETS_CTE},
pairs AS (SELECT segment, items[1] AS low, items[2] AS high FROM sets WHERE size = 2),
triples AS (
    SELECT ab.segment, ab.low AS category_1, ab.high AS category_2, bc.high AS category_3
    FROM pairs ab
        JOIN pairs bc ON bc.segment = ab.segment AND bc.low = ab.high
        JOIN pairs ac ON ac.segment = ab.segment AND ac.low = ab.low AND ac.high = bc.high
),
held AS (
    SELECT segment, items[1] AS category_1, items[2] AS category_2, category AS category_3,
        business_id
    FROM holders JOIN members USING (segment, business_id) WHERE len(items) = 2
)
SELECT segment, category_1, category_2, category_3, count(business_id) AS support_count,
    count(business_id) >= min(min_support) AS is_frequent
FROM triples JOIN segments USING (segment)
    LEFT JOIN held USING (segment, category_1, category_2, category_3)
GROUP BY ALL
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_SEGMENT_MEMBERS_CTE}, {_ITEMSETS_CTE}
SELECT * REPLACE (array_to_string(items, '|') AS items) FROM sets
"""

ITEMSET_LEVELS = f"""
WITH RECURSIVE {_SEGMENT_MEMBERS_CTE}, {_ITEMSETS_CTE}
SELECT segment, size, count(*) AS itemset_count,
    size = max(size) OVER (PARTITION BY segment) AS is_deepest
FROM sets GROUP BY segment, size
"""

CLOSED_ITEMSETS = f"""
WITH RECURSIVE {_SEGMENT_MEMBERS_CTE}, {_ITEMSETS_CTE}
SELECT own.segment, array_to_string(own.items, '|') AS items, own.size, own.support_count,
    count(larger.size) = 0 AS is_maximal
FROM sets own LEFT JOIN sets larger ON larger.segment = own.segment
    AND larger.size > own.size AND list_has_all(larger.items, own.items)
GROUP BY own.segment, own.items, own.size, own.support_count
HAVING max(larger.support_count) IS DISTINCT FROM own.support_count
"""

SCORED_RULES = f"""
WITH RECURSIVE {_SEGMENT_MEMBERS_CTE}, {_ITEMSETS_CTE}, {_RULES_CTE}
SELECT segment, {_RULE_COLUMNS} FROM rules
"""

MINE_CITY_RULES = f"{SCORED_RULES} WHERE is_strong"

NONREDUNDANT_RULES = f"""
{MINE_CITY_RULES} AND NOT EXISTS (
    FROM rules simpler
    WHERE simpler.segment = rules.segment AND simpler.y = rules.y AND simpler.x != rules.x
        AND list_has_all(rules.x, simpler.x) AND simpler.confidence >= rules.confidence
)
"""

ALL_CITY_RULES = f"""
WITH RECURSIVE {_CITY_MEMBERS_CTE}, {_ITEMSETS_CTE}, {_RULES_CTE}
SELECT segment AS city, {_RULE_COLUMNS} FROM rules WHERE is_strong
"""

SUGGEST_MISSING_CATEGORIES = f"""
WITH RECURSIVE {_SEGMENT_MEMBERS_CTE}, {_ITEMSETS_CTE}, {_RULES_CTE},
baskets AS (SELECT segment, business_id, list(category) AS basket FROM members GROUP BY ALL)
SELECT segment, business_id, y AS category, count(*) AS rule_count, max(confidence) AS confidence
FROM baskets JOIN rules USING (segment)
WHERE is_strong AND list_has_all(basket, x) AND NOT list_contains(basket, y)
GROUP BY segment, business_id, y
"""

ITEMSET_RATINGS = f"""
WITH RECURSIVE {_SEGMENT_MEMBERS_CTE}, {_ITEMSETS_CTE},
visited AS (SELECT business_id, count(*) AS visits FROM checkin GROUP BY business_id)
SELECT segment, array_to_string(holders.items, '|') AS items, count(*) AS support_count,
    avg(stars) AS avg_stars, coalesce(sum(visits), 0)::BIGINT AS checkin_rows
FROM holders JOIN business USING (business_id) LEFT JOIN visited USING (business_id)
GROUP BY segment, holders.items
"""

CO_REVIEWED_BUSINESS_RULES = """
WITH reviewed AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS users FROM (
        SELECT DISTINCT user_id, business_id FROM review
        WHERE user_id IS NOT NULL AND business_id IS NOT NULL
    )
)
SELECT a.business_id AS antecedent, b.business_id AS consequent, count(*) AS support_count,
    count(*) / a.users AS confidence,
    count(*) * (SELECT count(DISTINCT user_id) FROM reviewed) / (a.users * b.users) AS lift
FROM reviewed a JOIN reviewed b USING (user_id)
WHERE a.business_id != b.business_id
GROUP BY a.business_id, b.business_id, a.users, b.users
HAVING count(*) >= 5
"""

COMPARE_CITY_RULES = f"""
WITH RECURSIVE {_SEGMENT_MEMBERS_CTE}, {_ITEMSETS_CTE}, {_RULES_CTE},
strong AS (SELECT x, y, list(segment) AS homes FROM rules WHERE is_strong GROUP BY x, y),
baskets AS (SELECT segment, list(category) AS basket FROM members GROUP BY segment, business_id),
counted AS (
    SELECT x, y, homes, segment, count(basket) AS n,
        count(*) FILTER (WHERE list_has_all(basket, x)) AS n_x,
        count(*) FILTER (WHERE list_contains(basket, y)) AS n_y,
        count(*) FILTER (WHERE list_has_all(basket, x) AND list_contains(basket, y)) AS n_xy
    FROM strong CROSS JOIN segments LEFT JOIN baskets USING (segment)
    GROUP BY ALL
)
SELECT array_to_string(x, '|') AS antecedent, y AS consequent, segment, n_xy AS support_count,
    n_xy / nullif(n_x, 0) AS confidence, n_xy * n / nullif(n_x * n_y, 0) AS lift,
    list_contains(homes, segment) AS is_strong, len(homes)::INTEGER AS strong_segments
FROM counted
"""
