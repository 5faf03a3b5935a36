"""DuckDB reference queries for ``plans.analysis``."""

# CTEs for the three holidays and the 2016 to 2018 check-ins, labeled with their holiday if any.
VISITS_CTE = """
holidays(holiday, day) AS (
    VALUES ('14th February', '02-14'), ('4th July', '07-04'), ('31st December', '12-31')
),
visits AS (
    SELECT business_id, checkin_date, holiday
    FROM checkin LEFT JOIN holidays ON strftime(checkin_date, '%m-%d') = day
    WHERE year(checkin_date) BETWEEN 2016 AND 2018
)"""

# CTE for the distinct pairs of business ID and trimmed category.
CATEGORIES_CTE = """
categories AS (
    SELECT DISTINCT business_id, trim(category, ' ') AS category FROM business_category
    WHERE business_id IS NOT NULL AND category IS NOT NULL
)"""

KEYWORD_BUSINESSES_BY_CITY = """
SELECT city, count(fond.business_id) AS business_count
FROM business LEFT JOIN (
    SELECT DISTINCT business_id FROM review
    WHERE contains(review_text, 'love') OR contains(review_text, 'like')
) fond USING (business_id)
GROUP BY city
ORDER BY business_count DESC
"""

HOLIDAY_CHECKINS = f"""
WITH {VISITS_CTE}
SELECT name, state, count(*) AS checkin_count, holiday
FROM visits JOIN business USING (business_id)
WHERE holiday IS NOT NULL
GROUP BY business_id, name, state, holiday
ORDER BY checkin_count DESC
"""

CATEGORY_STATE_RATING = """
SELECT trim(category, ' ') AS category, state, avg(stars) AS avg_stars
FROM business_category JOIN business USING (business_id)
WHERE review_count > 500
GROUP BY ALL
ORDER BY avg_stars DESC NULLS FIRST
"""

CATEGORY_STATE_RATING_AS_STORED = """
SELECT category, state, avg(stars) AS avg_stars
FROM business_category JOIN business USING (business_id)
WHERE review_count > 500
GROUP BY ALL
ORDER BY avg_stars DESC NULLS FIRST
"""

YEARS_TO_ELITE = """
SELECT avg(gap) AS avg_years FROM (
    SELECT min(elite - year(member_since)) AS gap
    FROM user_table JOIN user_elite USING (user_id) GROUP BY user_id
)
"""

VOTES_BY_STARS = """
SELECT stars, avg(funny) AS avg_funny, avg(useful) AS avg_useful, avg(cool) AS avg_cool,
    sum(funny)::BIGINT AS sum_funny, sum(useful)::BIGINT AS sum_useful,
    sum(cool)::BIGINT AS sum_cool, count(review_id) AS review_count
FROM review GROUP BY stars
"""

_ANSWER_SUMMARIES = " UNION ALL ".join(
    f"""SELECT '{query_name}' AS question, count(*) AS row_count, sum({metric_col})::DOUBLE AS total
    FROM ({query_sql})"""
    for query_name, metric_col, query_sql in (
        ("keyword_businesses_by_city", "business_count", KEYWORD_BUSINESSES_BY_CITY),
        ("holiday_checkins", "checkin_count", HOLIDAY_CHECKINS),
        ("category_state_rating", "avg_stars", CATEGORY_STATE_RATING),
        ("years_to_elite", "avg_years", YEARS_TO_ELITE),
        ("votes_by_stars", "review_count", VOTES_BY_STARS),
    )
)

ANALYSIS_REPORT = (
    f"SELECT unnest(['before', 'after']) AS phase, * FROM ({_ANSWER_SUMMARIES})"
)

CLUSTER_CHECKINS_BY_DATE = f"""
WITH {VISITS_CTE}
SELECT business_id, checkin_date FROM visits WHERE holiday IS NOT NULL
"""

CLUSTER_BUSINESS_BY_REVIEW_COUNT = "SELECT * FROM business WHERE review_count > 500"

REVIEW_WORD_INDEX = r"""
SELECT word, count(*) AS review_rows, count(DISTINCT business_id) AS business_count,
    contains(word, 'love') OR contains(word, 'like') AS is_keyword
FROM (
    SELECT business_id, unnest(list_distinct(regexp_extract_all(review_text, '\p{L}+'))) AS word
    FROM review
)
GROUP BY word
"""

KEYWORD_BUSINESSES_FROM_INDEX = KEYWORD_BUSINESSES_BY_CITY

BUSINESS_ACTIVITY_SUMMARY = """
WITH activity AS (
    SELECT business_id, 'review' AS kind, review_date AS happened, user_id, stars FROM review
    UNION ALL SELECT business_id, 'tip', tip_date, NULL, NULL FROM tip
    UNION ALL SELECT business_id, 'checkin', checkin_date, NULL, NULL FROM checkin
)
SELECT business_id, count(*) FILTER (WHERE kind = 'review') AS review_rows,
    count(*) FILTER (WHERE kind = 'tip') AS tip_rows,
    count(*) FILTER (WHERE kind = 'checkin') AS checkin_rows,
    count(DISTINCT user_id) AS reviewer_count, avg(activity.stars) AS avg_review_stars,
    max(happened) AS last_activity
FROM business LEFT JOIN activity USING (business_id)
GROUP BY business_id
"""

TOP_BUSINESSES_BY_CITY_CATEGORY = f"""
WITH {CATEGORIES_CTE}
SELECT state, trim(business.city, ' ') AS city, category,
    row_number() OVER (
        PARTITION BY state, trim(business.city, ' '), category
        ORDER BY stars DESC, review_count DESC NULLS LAST, business_id
    )::INTEGER AS position,
    business_id, stars, review_count
FROM business JOIN categories USING (business_id)
WHERE stars IS NOT NULL AND business.city IS NOT NULL
QUALIFY position <= 10
"""

HOLIDAY_UPLIFT_BY_CATEGORY = f"""
WITH {VISITS_CTE}, {CATEGORIES_CTE},
counted AS (
    SELECT category, label AS holiday, count(*) FILTER (WHERE holiday = label) AS holiday_checkins,
        count(*) AS total_checkins
    FROM (
        SELECT category, holiday, unnest((SELECT list(holiday) FROM holidays)) AS label
        FROM visits JOIN categories USING (business_id)
    )
    GROUP BY category, label
)
SELECT *, (holiday_checkins / 3) / (total_checkins / 1096) AS uplift FROM counted
"""

ELITE_REVIEW_COMPARISON = """
SELECT review_year, is_elite, count(*) AS review_rows, avg(stars) AS avg_stars,
    avg(useful) AS avg_useful, avg(length(review_text)) AS avg_length
FROM (
    SELECT *, year(review_date)::INTEGER AS review_year, EXISTS (
        FROM user_elite e WHERE e.user_id = r.user_id AND e.elite = year(r.review_date)
    ) AS is_elite
    FROM review r WHERE review_date IS NOT NULL
)
GROUP BY review_year, is_elite
"""

FRIEND_REVIEWED_FIRST = """
WITH firsts AS (
    SELECT business_id, user_id, min(review_date) AS first_time FROM review
    WHERE business_id IS NOT NULL AND user_id IS NOT NULL AND review_date IS NOT NULL
    GROUP BY ALL
)
SELECT own.business_id, count(DISTINCT own.user_id) AS reviewer_count,
    count(DISTINCT own.user_id) FILTER (WHERE theirs.first_time < own.first_time)
        AS after_friend_count
FROM firsts own
    LEFT JOIN user_friend listed ON listed.user_id = own.user_id
    LEFT JOIN firsts theirs
        ON theirs.user_id = listed.friend AND theirs.business_id = own.business_id
GROUP BY own.business_id
"""
