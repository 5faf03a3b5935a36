"""Small synthetic test tables with common data quality problems.

Keys are skewed: one business and one user account for about a third of all rows. The data also has
nulls in every nullable column, duplicate rows, unknown ids and deliberately corrupted feed lines.
"""

import json
import random
from datetime import datetime
from decimal import Decimal

BUSINESSES = [f"b{n:021d}" for n in range(150)] + [
    "short",
    "é" * 22,
    "😀" * 22,
    "￮",
    "",
]
USERS = [f"u{n}" for n in range(50)] + ["U1", " u1", "😀", "￮", ""]
CITIES = ["Dallas"] * 3 + ["Las Vegas"] * 5 + ["Denver"] * 2
CITIES += [
    " Denver ",
    "Dallas\t",
    "Dallas Las Colinas",
    "Phoenix",
    "las vegas",
    "Las Cruces",
    "",
]
CATEGORY_SETS = [
    ["Restaurants", "Bars", " Nightlife"],
    [" Restaurants ", "Pizza", "Chef's Table", ""],
    ["Restaurants", "Restaurants", "😀", "￮", "Pizza"],
    ["Restaurants", "Bars", "Pizza", "a,b", "Nightlife", None],
    ["restaurants", "Bars"],
]
TEXTS = [
    "",
    " ",
    "None",
    "null",
    "I love it",
    "Love and LIKE",
    "a glove, a glove",
    'say "café"\nC:\\menu\t😀',
    "{not json}",
    "[1]",
    "日本語 likeable\r x_y 5stars",
]
TIMES = [
    datetime(2016, 2, 14),
    datetime(2016, 2, 13, 23, 59, 59),
    datetime(2017, 7, 4, 23, 59, 59),
    datetime(2017, 7, 5),
    datetime(2017, 12, 31, 23, 59, 59),
    datetime(2018, 1, 1),
    datetime(2019, 2, 14, 12),
    datetime(2015, 12, 31, 12),
    # DST transitions in much of North America: a nonexistent local time, then an ambiguous one.
    datetime(2018, 3, 11, 2, 30),
    datetime(2018, 11, 4, 1, 30),
    datetime(2019, 3, 25),
    datetime(2019, 3, 24, 23, 59, 59),
]
RATINGS = [Decimal(stars) for stars in ("1.00", "2.50", "3.33", "5.00")]
MALFORMED_LINES = [
    "",
    "null",
    "[]",
    "7",
    "{",
    '{"a": 1} junk',
    "{}{}",
    "{},{}",
    "{'a': 1}",
    '[{"a": 1}]',
]
INVALID_VALUES = [
    "n/a",
    "",
    "1,204",
    "2019-02-30 10:00:00",
    "2015,",
    {"a": 1},
    [],
    True,
    2**31,
    1.5,
]

_random = random.Random()


def _any(values):
    return None if _random.random() < 0.1 else _random.choice(values)


def _id(known_ids):
    return (
        known_ids[0]
        if _random.random() < 0.35
        else _any([*known_ids, "None", "unknown"])
    )


def _count():
    return _any([-1, 0, 1, 7, 500, 501, 2**31 - 1])


def _random_business(business_id):
    return (
        business_id,
        _any(["Alpha", "al pha", "ALPHA\t", "Éclair", "éclair", ""]),
        _any(CITIES),
        _any(["TX", "NV", ""]),
        _any(["01234", "1234", ""]),
        _any([0.0, -0.0, 33.45]),
        _any([-112.07, 1e-7]),
        _any(RATINGS),
        _count(),
    )


def _random_user(user_id):
    votes = (_count() for _ in range(4))
    return (user_id, _any(TEXTS), _count(), _any(TIMES), *votes, _any(RATINGS))


def _random_review():
    review_id = _id([f"r{n}" for n in range(120)])
    popular_ids = BUSINESSES[:12]
    votes = (_count() for _ in range(3))
    return (
        review_id,
        _id(popular_ids),
        _id(USERS),
        _any(RATINGS),
        *votes,
        _any(TEXTS),
        _any(TIMES),
    )


def _random_tip():
    return (_id(BUSINESSES), _id(USERS), _any(TEXTS), _any(TIMES), _count())


def _with_duplicates_and_nulls(rows):
    return rows + _random.choices(rows, k=len(rows) // 5) + [(None,) * len(rows[0])] * 2


def _random_delimited_string(values):
    tokens = [str(value) for value in _random.choices(values, k=_random.randrange(4))]
    return _any([_random.choice([",", ", ", " ,  "]).join(tokens)])


def _random_document(feed):
    if feed == "business":
        keys = "business_id name city state postal_code latitude longitude stars review_count"
        categories = ",".join(name or "" for name in _random.choice(CATEGORY_SETS))
        nested = {
            "a": {"b": {"c": _any([0, {}, [None]])}, "d": False},
            "e": [None, {"f": None}],
        }
        extra_fields = {
            "categories": _any([categories] * 4 + [""]),
            "attributes": _any([nested, {}]),
        }
        return (
            dict(zip(keys.split(), _random_business(_id(BUSINESSES[:40]))))
            | extra_fields
        )
    if feed == "user":
        keys = "user_id name review_count member_since useful funny cool fans average_stars"
        list_fields = {
            "elite": _random_delimited_string([2015, 2018]),
            "friends": _random_delimited_string([*USERS, "None"]),
        }
        return dict(zip(keys.split(), _random_user(_id(USERS)))) | list_fields
    if feed == "review":
        keys = "review_id business_id user_id stars useful funny cool text date"
        return dict(zip(keys.split(), _random_review()))
    if feed == "checkin":
        return {
            "business_id": _id(BUSINESSES[:20]),
            "date": _random_delimited_string(TIMES),
        }
    return dict(
        zip("business_id user_id text date compliment_count".split(), _random_tip())
    )


def _line(feed, is_clean):
    if not is_clean and _random.random() < 0.2:
        return _random.choice(MALFORMED_LINES)
    document = {
        key: value
        for key, value in _random_document(feed).items()
        if _random.random() > 0.05
    }
    for key, value in document.items():
        if not is_clean and _random.random() < 0.08:
            document[key] = _random.choice(INVALID_VALUES)
        elif isinstance(value, int) and _random.random() < 0.3:
            document[key] = str(value)
    return json.dumps(document, default=str, ensure_ascii=_random.random() < 0.5)


def _random_feed_lines():
    rows = []
    for feed in ("business", "user", "tip", "checkin", "review", "photo", "Tip"):
        for day, file_name in (
            (2, "shared.json"),
            (1, f"{feed} 50%=a/b:c.json"),
            (1, "007"),
            (3, ""),
        ):
            received_at, is_clean = datetime(2019, 4, day), file_name == "007"
            lines = [_line(feed, is_clean) for _ in range(4 if is_clean else 18)]
            rows += [(feed, file_name, received_at, line) for line in lines + lines[:2]]
    return [(3 * index, *values) for index, values in enumerate(rows)]


def tables():
    """Generate deterministic rows for every table, keyed by table name."""
    _random.seed(7)
    categories = [
        (business_id, category)
        for business_id in [*BUSINESSES, "unknown", None, *BUSINESSES[:1] * 60]
        for category in _random.choice(CATEGORY_SETS)
        if _random.random() < 0.85
    ]
    years = [2010, 2016, 2017, 2018]
    return {
        "business": [_random_business(business_id) for business_id in BUSINESSES],
        "business_category": _with_duplicates_and_nulls(categories),
        "user_table": [_random_user(user_id) for user_id in USERS],
        "user_elite": _with_duplicates_and_nulls(
            [(_id(USERS[::-1]), _any(years)) for _ in range(25)]
        ),
        "user_friend": _with_duplicates_and_nulls(
            [(_id(USERS), _id(USERS)) for _ in range(80)]
        ),
        "review": _with_duplicates_and_nulls([_random_review() for _ in range(500)]),
        "tip": _with_duplicates_and_nulls([_random_tip() for _ in range(150)]),
        "checkin": _with_duplicates_and_nulls(
            [(_id(BUSINESSES), _any(TIMES)) for _ in range(400)]
        ),
        "feed_lines": _random_feed_lines(),
    }
