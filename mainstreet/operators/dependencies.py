"""Exact discovery of functional dependencies and keys in any table.

Columns X *determine* a column A if all rows that agree on X agree on A. Values compare by type,
and null is treated as an ordinary value.

A single aggregation tests many candidates: it groups rows by every candidate X at once and records
which other columns vary in each group. Such a group is a counterexample to more than X: its rows
also agree on every constant column, so no subset of those determines a varying column. The next
candidates are the smallest sets not yet ruled out, as in Papenbrock and Naumann (2016).

A counterexample in a sample applies to the whole table, so cheap samples are checked first. A
dependency is reported only after a full table scan. Only summary results are collected to the
driver, and their number depends on the column count, not the row count.

The search runs on encoded text columns and verifies the result afterwards. A code collision can
cause only two errors: the rows of a counterexample falsely appear to agree, or the dependent column
of a remaining candidate falsely appears constant. Only those codes are checked against the original
text, and a collision triggers a retry with longer codes. Other hashes are used only for bucketing.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    explode,
    expr,
    lit,
    xxhash64,
)

from mainstreet.operators import bloom
from mainstreet.operators.text_codes import CodedTable
from mainstreet.sources.scratch import materialize

Columns = frozenset[str]

# Column sets are encoded as bigint bitmasks.
MAX_COLUMNS = 63
# Approximate sample size for the first pass, which prunes candidates with many violations.
SCREEN_ROWS = 2_000
# For large tables, the second pass samples one in this many groups, keeping each group whole. It
# prunes candidates violated only by rare pairs of rows, which a row sample would miss.
SCREEN_GROUPS_ONE_IN = 32
# Above this size, group sampling and singleton pruning save more than they cost. Up to it, a single
# task groups the rows faster than a shuffle, whether they are a sample or a pruned table.
LARGE_TABLE_ROWS = 100_000
# Check a column for singletons if it has at least one distinct value per this many rows.
ROWS_PER_RARE_VALUE = 4
# Maximum counterexamples collected per candidate in one pass. Collecting more saves later passes.
REFUTATIONS_PER_CANDIDATE = 16


class Dependency(NamedTuple):
    """A functional dependency: the columns ``lhs``, sorted ascending, determine ``rhs``."""

    lhs: tuple[str, ...]
    rhs: str


def to_bitmask(columns: Iterable[str], names: Sequence[str]) -> int:
    """Encode ``columns`` as a bitmask of their positions in ``names``."""
    if len(names) > MAX_COLUMNS:
        raise ValueError(f"select at most {MAX_COLUMNS} columns to profile together")
    return sum(1 << names.index(column) for column in columns)


def rename_columns_by_position(rows: DataFrame) -> DataFrame:
    """Rename the columns of ``rows`` to c0, c1, ... by position."""
    return rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))


def only(mask: str, num_columns: int, prefix: str) -> list[str]:
    """Build SQL selecting c0, c1, ... under ``prefix``, null where the ``mask`` bit is unset."""
    return [
        f"IF(getbit({mask}, {i}) = 1, c{i}, NULL) AS {prefix}{i}"
        for i in range(num_columns)
    ]


class SingletonValues:
    """Values that occur exactly once in a table's high-cardinality columns.

    A row with such a value forms a singleton group in any grouping that includes that column.
    """

    def __init__(self, rows: DataFrame, row_count: int):
        renamed_df = rename_columns_by_position(rows)
        names = renamed_df.columns
        counts = renamed_df.agg(
            *(approx_count_distinct(self._digest(c)) for c in names)
        ).first()
        self._names = [
            c for c, n in zip(names, counts) if n * ROWS_PER_RARE_VALUE >= row_count
        ]
        digests = array(*map(self._digest, self._names)).cast("array<bigint>")
        self._repeats = bloom.DuplicateFilter(renamed_df.select(explode(digests)))

    @staticmethod
    def _digest(name: str) -> Column:
        return xxhash64(lit(name), name)

    def mark(self, renamed_df: DataFrame) -> DataFrame:
        """Add ``lone``, a bitmask of the columns c0, c1, ... that hold a singleton value."""
        flagged_df, bit_exprs = renamed_df, ["0L"]
        for name in self._names:
            flagged_df = self._repeats.mark(
                flagged_df, self._digest(name), f"lone_{name}"
            )
            bit_exprs.append(
                f"IF(lone_{name}, {to_bitmask([name], renamed_df.columns)}L, 0L)"
            )
        return flagged_df.selectExpr(
            *renamed_df.columns, f"{' | '.join(bit_exprs)} AS lone"
        )


@dataclass(frozen=True)
class ProbedRows:
    """A table in which each row lists the groupings (probes) it takes part in.

    ``rows`` has the columns c0, c1, ..., corresponding to ``names``, and a ``probes`` array. A
    probe groups by the ``lhs`` columns and checks the ``watched`` columns, both given as bitmasks.
    A row skips probes that group by one of its singleton (``lone``) columns.
    """

    rows: DataFrame
    names: Sequence[str]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        probes: Mapping[Columns, Columns],
        lone: SingletonValues | None = None,
    ) -> "ProbedRows":
        """Attach all probes to every row."""
        names = rows.columns
        renamed_df = rename_columns_by_position(rows)
        probes_sql = ", ".join(
            f"struct({to_bitmask(lhs, names)}L AS lhs, {to_bitmask(rhs_columns, names)}L AS watched)"
            for lhs, rhs_columns in probes.items()
        )
        flagged_df = (
            lone.mark(renamed_df) if lone else renamed_df.selectExpr("*", "0L AS lone")
        )
        return cls(flagged_df.selectExpr("*", f"array({probes_sql}) AS probes"), names)

    def table(self) -> DataFrame:
        """Return the rows with their original column names."""
        return self.rows.drop("lone", "probes").toDF(*self.names)

    def _hashed(self) -> DataFrame:
        hashes_sql = ", ".join(
            f"xxhash64(c{i}) AS h{i}" for i in range(len(self.names))
        )
        hashed_df = self.rows.selectExpr("*", f"struct({hashes_sql}) AS hashes")
        return hashed_df.selectExpr("*", "xxhash64(hashes) AS row_hash")

    def _in_buckets(self) -> DataFrame:
        """Explode each row's probes, hashing rows of the same group to the same ``bucket``."""
        indices = range(len(self.names))
        key_sql = ", ".join(
            f"IF(lhs & {1 << i} > 0, hashes.h{i}, NULL)" for i in indices
        )
        exploded_df = (
            self._hashed().selectExpr("*", "inline(probes)").filter("lhs & lone = 0")
        )
        return exploded_df.selectExpr("*", f"xxhash64(lhs, {key_sql}) AS bucket")

    def without_lone_rows(self) -> "ProbedRows":
        """Prune singleton groups, since they cannot contain a counterexample.

        This yields the stripped partitions of Huhtala et al. (1999). Finding them shuffles only
        hashes, and few rows remain for a nearly unique key. Exact duplicates are also dropped.
        """
        buckets_df = self._in_buckets().select("bucket", "row_hash", "lhs", "watched")
        shared_buckets_df = (
            buckets_df.groupBy("bucket").count().filter("count > 1").select("bucket")
        )
        matched_df = bloom.semi_join(
            buckets_df, materialize(shared_buckets_df, "buckets"), ["bucket"]
        )
        probes = expr("collect_set(struct(lhs, watched)) AS probes")
        row_probes_df = materialize(
            matched_df.groupBy("row_hash").agg(probes), "needed-probes"
        )
        hashed_df = (
            self._hashed().drop("probes", "hashes").withColumn("lone", expr("0L"))
        )
        pruned_df = bloom.bloom_join(hashed_df, row_probes_df, ["row_hash"], "inner")
        pruned_df = pruned_df.select(*self.rows.columns).distinct()
        return ProbedRows(materialize(pruned_df, "stripped"), self.names)

    def variation(
        self, one_in: int = 1, value_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row with three bitmasks for each group where a ``watched`` column varies.

        ``lhs`` is the grouping key, ``clashing`` marks columns with different non-null values, and
        ``varying`` also marks columns that mix nulls and non-nulls. One in ``one_in`` groups is
        sampled. ``shown`` holds the group's minimum for each of ``value_columns``.
        """
        num_columns = len(self.names)

        def build_mask_sql(condition: str) -> str:
            bits = (
                f"IF({condition.format(v=f'v{i}')}, {1 << i}L, 0L)"
                for i in range(num_columns)
            )
            return " | ".join(bits)

        # min and max are partially aggregated, so any group shuffles just one row per task.
        conflict_mask = build_mask_sql("min({v}) != max({v})")
        partial_null_mask = build_mask_sql("count({v}) > 0 AND count({v}) < count(*)")
        min_exprs = (
            f"coalesce(k{i}, min(v{i}))" for i in map(self.names.index, value_columns)
        )
        return (
            self._in_buckets()
            .filter(f"pmod(bucket, {one_in}) = 0" if one_in > 1 else "true")
            .selectExpr(
                "bucket",
                "lhs",
                *only("lhs", num_columns, "k"),
                *only("watched", num_columns, "v"),
            )
            # Putting the bucket first lets a sort separate most groups without comparing values.
            .groupBy("bucket", "lhs", *(f"k{i}" for i in range(num_columns)))
            .agg(
                expr(f"{conflict_mask} AS clashing"),
                expr(f"{partial_null_mask} AS partly_null"),
                expr(f"array({', '.join(min_exprs)}) AS shown"),
            )
            .selectExpr("lhs", "clashing", "clashing | partly_null AS varying", "shown")
            .filter("varying != 0")
        )


class _Counterexample(NamedTuple):
    """A group of rows that match on all ``agreeing`` columns and vary in all ``differing`` ones.

    ``codes`` pairs each agreeing text column with the encoded value the rows share.
    """

    agreeing: Columns
    differing: Columns
    codes: frozenset[tuple[str, object]]


def _find_counterexamples(
    probed: ProbedRows,
    probes: Mapping[Columns, Columns],
    text_columns: Sequence[str],
    one_in: int,
    ignore_nulls: bool,
) -> Iterator[_Counterexample]:
    """Yield at least one counterexample per violated probe and column, most general first."""
    names = probed.names
    diff_column = "clashing" if ignore_nulls else "varying"
    # The fewer columns vary in a group, the more candidates it rules out.
    best_group_exprs = [
        expr(
            f"min_by(group, IF({diff_column} & {1 << i} > 0, bit_count(varying), NULL))"
        )
        for i in range(len(names))
    ]
    slot = expr(f"pmod(hash(varying), {REFUTATIONS_PER_CANDIDATE})")
    group_sql = f"struct(varying, {diff_column} AS differing, shown)"
    groups_df = probed.variation(one_in, text_columns).withColumn(
        "group", expr(group_sql)
    )
    violations = {
        (lhs, group.varying, group.differing): group.shown
        for lhs, _, *best_groups in groups_df.groupBy("lhs", slot)
        .agg(*best_group_exprs)
        .collect()
        for group in filter(None, best_groups)
    }

    def decode_mask(mask: int) -> Columns:
        return frozenset(name for i, name in enumerate(names) if mask >> i & 1)

    for lhs, varying, differing in sorted(
        violations, key=lambda masks: masks[1].bit_count()
    ):
        agreeing = (decode_mask(lhs) | probes[decode_mask(lhs)]) - decode_mask(varying)
        code_pairs = zip(text_columns, violations[lhs, varying, differing])
        codes = frozenset(
            pair for pair in code_pairs if pair[0] in agreeing and pair[1] is not None
        )
        yield _Counterexample(agreeing, decode_mask(differing), codes)


class _Candidates:
    """The minimal candidate determinants for each set of target columns.

    ``relied_on`` holds the codes from every counterexample that ruled out a candidate.
    """

    def __init__(
        self,
        columns: Columns,
        lhs_by_target: dict[Columns, set[Columns]],
        max_size: int,
    ):
        self.sets = {
            target: set(candidates) for target, candidates in lhs_by_target.items()
        }
        self.relied_on: set[tuple[str, object]] = set()
        self._columns = columns
        self._max_size = max_size

    def pairs(self) -> set[tuple[Columns, Columns]]:
        """Return all candidates as ``(lhs, target)`` pairs."""
        return {
            (lhs, target) for target, lhs_sets in self.sets.items() for lhs in lhs_sets
        }

    def probes(
        self, pairs: Iterable[tuple[Columns, Columns]]
    ) -> dict[Columns, Columns]:
        """Build probes for ``pairs``. Non-target columns matter only if ``lhs`` can still grow."""
        rhs_by_lhs: dict[Columns, Columns] = defaultdict(frozenset)
        for lhs, target in pairs:
            rhs_by_lhs[lhs] |= (
                self._columns if len(lhs) < self._max_size else target
            ) - lhs
        return rhs_by_lhs

    def apply(self, counterexample: _Counterexample) -> None:
        """Replace invalidated candidates with extensions the counterexample does not rule out."""
        for target, lhs_sets in self.sets.items():
            if not target & counterexample.differing:
                continue
            invalidated = {lhs for lhs in lhs_sets if lhs <= counterexample.agreeing}
            if invalidated:
                self.relied_on |= counterexample.codes
            lhs_sets -= invalidated
            extended = {
                lhs | {column}
                for lhs in invalidated
                if len(lhs) < self._max_size
                for column in self._columns - counterexample.agreeing
                if {column} != target
            }
            lhs_sets |= {
                lhs for lhs in extended if not any(other <= lhs for other in lhs_sets)
            }


class _SearchPass(NamedTuple):
    rows: DataFrame
    row_count: int
    one_in: int = 1
    lone: SingletonValues | None = None


def _passes(rows: DataFrame, row_count: int) -> list[_SearchPass]:
    passes, singletons = [], None
    if row_count > 2 * SCREEN_ROWS:
        sample_df = rows.sample(fraction=SCREEN_ROWS / row_count, seed=0)
        if row_count > LARGE_TABLE_ROWS:
            sample_df = materialize(sample_df.hint("rebalance"), "screen")
        passes.append(_SearchPass(sample_df, SCREEN_ROWS))
    if row_count > LARGE_TABLE_ROWS:
        # With only two columns, there are too few groupings to justify singleton detection.
        singletons = SingletonValues(rows, row_count) if len(rows.columns) > 2 else None
        passes.append(_SearchPass(rows, row_count, SCREEN_GROUPS_ONE_IN, singletons))
    return [*passes, _SearchPass(rows, row_count, lone=singletons)]


class DependencySearch:
    """Dependency and key discovery on a compactly encoded table. Empty tables yield no results."""

    def __init__(self, rows: DataFrame):
        self._columns = frozenset(rows.columns)
        self.row_count = rows.count()
        self._codings = CodedTable.choices(rows, self.row_count)
        self._take_next_coding()

    def _take_next_coding(self) -> None:
        self._coded = next(self._codings)
        self._passes = _passes(self._coded.rows, self.row_count)

    def _singles(self, without: Iterable[str] = ()) -> set[Columns]:
        return {frozenset([column]) for column in self._columns.difference(without)}

    def _refute(self, candidates: _Candidates, ignore_nulls: bool) -> None:
        text_columns = self._coded.texts
        for df, row_count, one_in, singletons in self._passes:
            tested: set[tuple[Columns, Columns]] = set()
            while untested := candidates.pairs() - tested:
                probes = candidates.probes(untested)
                is_large = row_count > LARGE_TABLE_ROWS
                probed = ProbedRows.of(
                    df if is_large else df.coalesce(1), probes, singletons
                )
                if one_in == 1 and is_large:
                    # Later candidates are supersets of these, so singleton groups stay singletons.
                    probed = probed.without_lone_rows()
                    df = probed.table()
                    row_count = probed.rows.count()
                    singletons = None
                for counterexample in _find_counterexamples(
                    probed, probes, text_columns, one_in, ignore_nulls
                ):
                    candidates.apply(counterexample)
                tested |= untested

    def _survivors(
        self,
        lhs_by_target: dict[Columns, set[Columns]],
        max_size: int | None,
        ignore_nulls: bool = False,
    ) -> set[tuple[Columns, Columns]]:
        while self.row_count:
            candidates = _Candidates(
                self._columns, lhs_by_target, max_size or len(self._columns)
            )
            self._refute(candidates, ignore_nulls)
            dependents = {
                name for lhs, target in candidates.pairs() for name in target - lhs
            }
            if self._coded.is_exact(dependents, candidates.relied_on):
                return candidates.pairs()
            self._take_next_coding()
        return set()

    def minimal(self, max_lhs: int | None = 2) -> list[Dependency]:
        """Find all dependencies with a non-empty, minimal ``lhs`` of up to ``max_lhs`` columns."""
        lhs_by_target = {
            frozenset([rhs]): self._singles(without=[rhs]) for rhs in self._columns
        }
        return _as_dependencies(self._survivors(lhs_by_target, max_lhs))

    def pairs_ignoring_nulls(self) -> dict[Dependency, bool]:
        """Find dependencies with a two-column ``lhs`` that hold when nulls in ``rhs`` are ignored.

        A pair is excluded if either column alone determines ``rhs`` with nulls included. The result
        maps each dependency to whether it also holds with nulls included.
        """
        strict = set(self.minimal(2))

        def get_candidate_pairs(rhs: str) -> set[Columns]:
            non_determinants = [
                c for c in self._columns - {rhs} if Dependency((c,), rhs) not in strict
            ]
            pairs = combinations(sorted(non_determinants), 2)
            return {
                frozenset(pair) for pair in pairs if Dependency(pair, rhs) not in strict
            }

        lhs_by_target = {
            frozenset([rhs]): get_candidate_pairs(rhs) for rhs in self._columns
        }
        lenient_pairs = _as_dependencies(
            self._survivors(lhs_by_target, 2, ignore_nulls=True)
        )
        strict_pairs = [dep for dep in strict if len(dep.lhs) == 2]
        return {dep: dep in strict for dep in sorted(strict_pairs + lenient_pairs)}

    def keys(self, max_size: int | None = 2) -> list[tuple[str, ...]]:
        """Find candidate keys: minimal column sets that are unique apart from exact duplicates."""
        valid_candidates = self._survivors({self._columns: self._singles()}, max_size)
        return sorted(tuple(sorted(lhs)) for lhs, _ in valid_candidates)


def _as_dependencies(pairs: Iterable[tuple[Columns, Columns]]) -> list[Dependency]:
    return sorted(Dependency(tuple(sorted(lhs)), rhs) for lhs, (rhs,) in pairs)
