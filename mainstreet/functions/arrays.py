"""Array expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    expr,
    size,
    sort_array,
    when,
)

SEPARATOR = "|"


def join_sorted(array: Column | str) -> Column:
    """Join the non-null elements into a string in ascending order; null if there are none."""
    elements = sort_array(array_compact(array))
    return when(
        size(elements) > 0, array_join(elements.cast("array<string>"), SEPARATOR)
    )


def elements_after(array: str, position: str) -> Column:
    """Return the elements after a zero-based position, such as one from ``posexplode``."""
    return expr(f"slice({array}, {position} + 2, size({array}))")


def leave_one_out(items: str) -> Column:
    """Return one struct per set element, holding that ``item`` and the ``rest`` of the set."""
    return expr(
        f"transform({items}, item -> struct(array_remove({items}, item) AS rest, item))"
    )


def extend_with_subsets(prefix: str, tail: str) -> Column:
    """Append each non-empty subset of ``tail`` to ``prefix``: 2^n - 1 arrays for n elements."""
    return expr(f"""transform(
            sequence(1, shiftleft(1, size({tail})) - 1),
            chosen -> concat({prefix}, filter({tail}, (item, place) -> getbit(chosen, place) = 1))
        )""")
