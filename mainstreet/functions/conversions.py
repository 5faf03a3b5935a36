"""Strict casts from feed strings to column types. Invalid or out-of-range values become null.

These functions take and return SQL expression strings. A feed needs hundreds of expressions, and
one ``selectExpr`` builds them far faster than the equivalent ``Column`` calls into the JVM.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

# A plain cast would also accept NaN, 1f or 0x1p3 as a number, and 2019 as a timestamp.
_NUMBER_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_TIMESTAMP_PATTERN = f"^{_DATE} {_CLOCK}$"
_UTC_OFFSET_PATTERN = "Z|[+-][01][0-9](?::?[0-5][0-9])?"
_ISO_TIMESTAMP_PATTERN = (
    f"^({_DATE}$|{_DATE}[T ]{_CLOCK}(?:[.][0-9]+)?)(?:{_UTC_OFFSET_PATTERN})?$"
)
# Matches how Spark's JSON parser normalizes -0 and unquoted numbers with a point or an exponent.
_NORMALIZED_NUMBER_PATTERN = '^(0|-?[0-9]+[.][0-9]+(E-?[0-9]+)?|"?-?Infinity"?)$'
_MAX_DOUBLE_CHARS = 26


def _significant_digits(number: str) -> str:
    return f"trim(BOTH '0' FROM regexp_replace(string({number}), '[eE].*|[^0-9]', ''))"


def cast_string(text: str, dtype: DataType, iso_times: bool = False) -> str:
    """Cast ``text`` to ``dtype``. Strings are unchanged; other types allow surrounding spaces.

    With ``iso_times``, a timestamp may also have a T separator, fractional seconds (microsecond
    precision) or a UTC offset (ignored, as timestamps are wall-clock times). A date without a time
    is parsed as midnight.
    """
    cast = f"try_cast({text} AS {dtype.simpleString()})"
    match dtype:
        case StringType():
            return text
        case IntegerType() | LongType():
            # Accept whole numbers in any notation: 12.0 is valid but 12.5 is not.
            rounded = f"try_cast({cast_string(text, DecimalType(38, 0))} AS {dtype.simpleString()})"
            fraction = f"{cast_string(text, DecimalType(38, 19))} % 1"
            is_lossless = (
                f"{_significant_digits(rounded)} = {_significant_digits(text)}"
            )
            return f"coalesce({cast}, IF({fraction} = 0 AND {is_lossless}, {rounded}, NULL))"
        case DecimalType():
            return f"IF(trim({text}) RLIKE '{_NUMBER_PATTERN}', {cast}, NULL)"
        case DoubleType():
            is_finite = f"abs({cast}) < double('Infinity')"
            return f"IF(trim({text}) RLIKE '{_NUMBER_PATTERN}' AND {is_finite}, {cast}, NULL)"
        case TimestampNTZType() if iso_times:
            return f"try_cast(regexp_extract(trim({text}), '{_ISO_TIMESTAMP_PATTERN}', 1) AS timestamp_ntz)"
        case TimestampNTZType():
            return f"IF(trim({text}) RLIKE '{_TIMESTAMP_PATTERN}', {cast}, NULL)"
    raise TypeError(f"no strict conversion to {dtype.simpleString()}")


def spelling_matters(text: str, dtype: DataType) -> str:
    """Check whether the cast could differ if ``text`` was round-tripped through a double."""
    match dtype:
        case StringType():
            return f"octet_length({text}) <= {_MAX_DOUBLE_CHARS} AND {text} RLIKE '{_NORMALIZED_NUMBER_PATTERN}'"
        case IntegerType() | LongType():
            return f"contains({text}, '.')"
        case DecimalType():
            return f"{text} RLIKE '[.][0-9]{{{dtype.scale + 1}}}|E'"
    return "false"


def cast_delimited_list(
    text: str, dtype: DataType, trim: bool = True, iso_times: bool = False
) -> str:
    """Parse comma-separated ``text`` into an array of ``dtype``; empty for null or ''."""
    token_expr = cast_string("trim(token)" if trim else "token", dtype, iso_times)
    return f"IF({text} != '', transform(split({text}, ','), token -> {token_expr}), array())"
