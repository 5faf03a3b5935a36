"""Quality rules whose thresholds adapt to each language and source.

Each signal of each language and source is summarised in a quantile sketch with logarithmic bins
(DDSketch; Masson, Rim and Lee, 2019). A sketch is a small table of counts, so sketches merge
exactly and in any order: across tasks, across deliveries, and from sources up to their language.
The limits are fences around a low and a high quantile, as wide as these are apart, so no constant
of any signal's scale enters. Everything here is built-in expressions.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_entries,
    percentile,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from mainstreet.frames import repartition_if_small, union_all
from mainstreet.llm.corpus import (
    WORD_PATTERN,
    attach_results,
    skew_join,
    row_key,
    stored,
    text_or_empty,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# A bin's upper edge is this many times its lower edge, so a quantile is off by at most 1%.
BIN_RATIO = 1.02
# Smaller values share the lowest bin. A sketch then has fewer than 1,600 bins.
MIN_SKETCH_VALUE = 1e-4
# The quantiles between which a signal is usual. Junk moves them only if it fills a tail.
BASELINE_QUANTILES = (0.2, 0.8)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """The ratio ``part / whole`` may not lie far above, or with ``two_sided`` below, the usual."""

    name: str
    part: str
    whole: str
    two_sided: bool = False

    def ratio(self, more: int) -> Column:
        """The signal if ``part`` were ``more`` greater; null if ``whole`` is 0.

        Sketches take one more. So even a count that is nearly always 0 has a spread: the step that
        one occurrence makes in texts of the usual lengths.
        """
        return try_divide(col(self.part) + more, self.whole)


RULES = (
    Rule("word_length", "word_chars", "n_words", two_sided=True),
    Rule("symbols", "n_symbols", "n_words"),
    Rule("capitals", "n_capitals", "word_chars"),
    Rule("non_letters", "n_non_letters", "word_chars"),
    Rule("duplicate_lines", "n_dup_lines", "n_words"),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if ``body`` uses it for each element."""
    return transform(array(value), body)[0]


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more. Sorting brings these together."""

    def window(word: Column, start: Column) -> Column:
        return concat_ws(
            " ", word, *(words[start + step] for step in range(1, REPEAT_WINDOW))
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            neighbours = (get(ordered, place + step)["window"] for step in (-1, 1))
            return entry["window"].isin(*neighbours)

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        added = transform(
            starts,
            lambda start, n: least(start - get(starts, n - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(added, lit(0), lambda so_far, more: so_far + more)

    def count(windows: Column) -> Column:
        placed = transform(
            windows, lambda w, n: struct(w.alias("window"), n.alias("start"))
        )
        starts = _let(sort_array(placed), repeated_starts)
        return when(_count_duplicates(windows) > 0, _let(starts, covered)).otherwise(0)

    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return _let(transform(first_words, window), count)


def measure(docs: DataFrame) -> DataFrame:
    """Each row's ``key``, ``lang`` and ``source`` with the counts that the rules are made of."""
    split = repartition_if_small(
        docs.select("doc_id", "text", "lang", "source")
    ).select(
        row_key("lang", "source").alias("key"),
        "lang",
        "source",
        text_or_empty().alias("text"),
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": _count_duplicates(col("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("text", lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
    }
    measured = (count.cast("long").alias(name) for name, count in counts.items())
    return split.select("key", "lang", "source", *measured).withColumn(
        "base_failed",
        expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
    )


def build_sketch(measured: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``(lang, source, rule, bin, documents)`` over all measured rows that pass the base rules."""
    signals = create_map(
        *(part for rule in rules for part in (lit(rule.name), rule.ratio(1)))
    )
    values = measured.filter("NOT base_failed").select(
        "lang", "source", explode(signals).alias("rule", "value")
    )
    number = ceil(log(greatest("value", lit(MIN_SKETCH_VALUE))) / math.log(BIN_RATIO))
    binned = values.groupBy("lang", "source", "rule", number.alias("bin"))
    return binned.agg(F.count("value").alias("documents"))


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """The sketch of all the documents that ``sketches`` summarise."""
    binned = union_all(sketches).groupBy("lang", "source", "rule", "bin")
    return binned.agg(F.sum("documents").alias("documents"))


def _find_quantile_bins(counts: DataFrame, shares: Sequence[float]) -> DataFrame:
    """``(scope, bins)``: the bins at ``shares`` of each scope's documents."""
    bins = percentile("bin", list(shares), col("documents")).alias("bins")
    return stored(counts.groupBy("scope").agg(bins), "quality-quantiles")


def compute_quantile_ranges(sketches: DataFrame, strength: int = 50) -> DataFrame:
    """``(lang, source, rule, lower, upper)``: the ``USUAL_SHARES`` quantiles of each group.

    A language's sketch is merged with ``strength`` documents at even quantiles of the corpus, and a
    source's with as many of its language. So a group's own documents count from the first one on,
    and more the more there are; nothing changes at any particular size.
    """
    even_shares = [(number + 0.5) / strength for number in range(strength)]
    counts = sketches.select(struct("rule").alias("scope"), "bin", "documents")
    for keys in (["rule", "lang"], ["rule", "lang", "source"]):
        scope = struct(*keys).alias("scope")
        above = struct(*keys[:-1]).alias("above")
        scopes = stored(sketches.select(scope, above).distinct(), "quality-scopes")
        lent = skew_join(
            scopes,
            _find_quantile_bins(counts, even_shares).toDF("above", "bins"),
            ["above"],
        )
        own = sketches.select(scope, col("bin").cast("double"), "documents")
        counts = own.union(lent.selectExpr("scope", "explode(bins)", "1L"))
    return _find_quantile_bins(counts, BASELINE_QUANTILES).selectExpr(
        "scope.*",
        f"pow({BIN_RATIO}, bins[0] - 1) AS lower",
        f"pow({BIN_RATIO}, bins[1]) AS upper",
    )


def _violates_rule(rule: Rule, fence: float) -> Column:
    lower, upper = (col("usual")[rule.name][side] for side in ("lower", "upper"))
    margin = fence * (upper - lower)
    too_high = rule.ratio(-1) > upper + margin
    return too_high | (rule.ratio(1) < lower - margin) if rule.two_sided else too_high


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    fence: float = 4.0,
    strength: int = 50,
    earlier: Sequence[DataFrame] = (),
) -> DataFrame:
    """Add the ``COUNTS``, ``base_failed``, ``broken_rules`` and ``kept``.

    The base rules fail a text of under ten words, an empty one included, and one of which over a
    fifth lies in repeated five-word windows. A rule is broken by a signal that lies more than
    ``fence`` widths outside the ``usual_ranges`` of its language and source, and would even with
    one occurrence more or less. The sketches of ``earlier`` deliveries count as well.
    """
    measured = stored(measure(docs), "quality-counts")
    sketches = stored(
        merge_sketches(build_sketch(measured, rules), *earlier), "quality-sketches"
    )
    group = struct("lang", "source").alias("group")
    usual = map_from_entries(collect_list(struct("rule", struct("lower", "upper"))))
    limits = (
        compute_quantile_ranges(sketches, strength)
        .groupBy(group)
        .agg(usual.alias("usual"))
    )
    grouped = measured.select("*", group)
    broken = array(*(when(_violates_rule(rule, fence), rule.name) for rule in rules))
    verdicts = (
        skew_join(grouped, stored(limits, "quality-limits"), ["group"], "left")
        .select(
            "key",
            *COUNT_COLUMNS,
            "base_failed",
            array_compact(broken).alias("broken_rules"),
        )
        .withColumn("kept", expr("NOT base_failed AND size(broken_rules) = 0"))
    )
    return attach_results(
        docs, row_key("lang", "source"), verdicts.dropDuplicates(["key"])
    )
