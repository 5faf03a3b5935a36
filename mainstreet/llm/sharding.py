"""A reproducible shuffle into shards by a keyed permutation of the row numbers.

A Feistel network permutes a rectangle of numbers just larger than the table. A number that lands
beyond the table is sent through again until it is inside: cycle walking (Black and Rogaway, 2002).
Shard and slot thus follow from a row's number, the row count and the seed alone, and the number
follows from them. Everything here is built-in expressions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)

from mainstreet.llm.corpus import attach_results, private_name, row_key, stored, total
from mainstreet.operators.ranking import with_running_total
from mainstreet.sources.files import write_once

FEISTEL_ROUNDS = 8


def _quotient(number: Column, divisor: int) -> Column:
    return call_function("div", number, lit(divisor))


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random bijection of the numbers from 0 to ``size - 1``."""

    size: int
    seed: int = 0

    @property
    def _sides(self) -> tuple[int, int]:
        height = math.isqrt(max(self.size - 1, 0)) + 1
        return height, max(-(-self.size // height), 1)

    def _noise(self, half: Column, step: Column) -> Column:
        return pmod(xxhash64(lit(self.seed), step, half), self._sides[0])

    def _step(self, number: Column, step: Column) -> Column:
        height, width = self._sides
        left = _quotient(number, width)
        right = number % width
        return right * height + (left + self._noise(right, step)) % height

    def _step_back(self, number: Column, step: Column) -> Column:
        height, width = self._sides
        right = _quotient(number, height)
        return pmod(number - self._noise(right, step), height) * width + right

    def _walk(self, number: Column, steps: range, step: Callable) -> Column:
        def network(value: Column) -> Column:
            return aggregate(lit(list(steps)), value, step)

        def onwards(value: Column) -> Column:
            # A walk meets each number beyond the table at most once, which bounds its length.
            beyond = array_repeat(lit(0), math.prod(self._sides) - self.size)
            return aggregate(beyond, value, lambda at, _: unless_inside(at, network))

        def unless_inside(value: Column, move: Callable[[Column], Column]) -> Column:
            return when(value < self.size, value).otherwise(move(value))

        return unless_inside(network(number.cast("long")), onwards)

    def forward(self, number: Column) -> Column:
        """The position to which the shuffle sends the row ``number``."""
        return self._walk(number, range(FEISTEL_ROUNDS), self._step)

    def backward(self, position: Column) -> Column:
        """The number of the row that the shuffle sends to ``position``."""
        return self._walk(position, range(FEISTEL_ROUNDS)[::-1], self._step_back)


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, all from 0.

    Rows are numbered by id, null first; rows that share an id follow one another. The shuffled
    positions are dealt out in turn, so the shards' row counts are at most one apart and their
    slots have no gaps. The result does not depend on the order or the partitions of the input.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keys = stored(docs.groupBy(row_key().alias("key")).count(), "row-keys")
    permutation = Permutation(total(keys, "count"), seed)
    reached = with_running_total(keys, [col("key")], col("count"), "reached")
    twin = private_name("twin")
    position = private_name("position")
    return (
        attach_results(
            docs,
            row_key(),
            reached.selectExpr("key", "reached - count AS row_number"),
            twin,
        )
        .withColumn("row_number", col("row_number") + col(twin))
        .withColumn(position, permutation.forward(col("row_number")))
        .withColumn("shard", (col(position) % shards).cast("int"))
        .withColumn("slot", _quotient(col(position), shards))
        .drop(twin, position)
    )


def write_shards(assigned: DataFrame, path: str) -> bool:
    """Write a Parquet folder per shard, whose files in name order hold its rows in slot order.

    Many tasks share a large shard. Returns False, and writes nothing, if ``path`` exists.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_once(
        assigned.sparkSession, path, ordered.write.partitionBy("shard").parquet
    )
