"""Answer the five standard questions, and lay the tables out so that their filters read little."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from mainstreet.frames import parallel_map, union_with_label
from mainstreet.operators import questions, word_index
from mainstreet.operators.comparing import MismatchError, diff_rows, verify_copy
from mainstreet.operators.holidays import DAY_COLUMN
from mainstreet.sources.files import write_once
from mainstreet.sources.layout import write_clustered, write_for_lookup
from mainstreet.sources.store import Store

# Each question with the tables that it takes and the column that sums up its answer.
QUESTIONS = {
    questions.keyword_businesses_by_city: (("business", "review"), "business_count"),
    questions.holiday_checkins: (("business", "checkin"), "checkin_count"),
    questions.category_state_rating: (("business", "business_category"), "avg_stars"),
    questions.years_to_elite: (("user_table", "user_elite"), "avg_years"),
    questions.votes_by_stars: (("review",), "review_count"),
}


def lay_out_checkins(checkin: DataFrame, path: str) -> DataFrame:
    """Write and verify a copy of the check-ins in time order, for filters on the day."""
    with_day = checkin.withColumn(DAY_COLUMN, to_date("checkin_date"))
    copy = write_clustered(with_day, path, ["checkin_date"])
    verify_copy(checkin, copy)
    return copy


def lay_out_businesses(business: DataFrame, path: str) -> DataFrame:
    """Write and verify a copy of the businesses in order of their review count."""
    copy = write_clustered(business, path, ["review_count"])
    verify_copy(business, copy)
    return copy


def build_word_index(review: DataFrame, path: str) -> DataFrame:
    """Write the word index, laid out by word, and return it."""
    lists = word_index.build_posting_lists(review)
    return write_for_lookup(
        lists, path, ["word", "block"], word_index.estimate_input_bytes(review)
    )


def build_word_list(index: DataFrame, path: str) -> DataFrame:
    """Write the distinct words of an index, in which searches start, and return them."""
    write_once(
        index.sparkSession, path, word_index.get_distinct_words(index).write.parquet
    )
    return index.sparkSession.read.schema("word string").parquet(path)


def answer_questions(tables: Mapping[str, DataFrame], output: Store) -> DataFrame:
    """Write each answer as a table named for its question.

    Returns all written rows as ``(question, row, value)``: the row as JSON and its main column.
    """

    def answer(question) -> DataFrame:
        inputs, main_column = QUESTIONS[question]
        rows = question(*(tables[name] for name in inputs))
        table = output.table(question.__name__, rows.schema.toNullable())
        table.create(rows)
        # Decimals add up to the same total in any order.
        value = f"CAST({main_column} AS decimal(38, 18)) AS value"
        return table.read().selectExpr("to_json(struct(*)) AS row", value)

    answers = parallel_map(output.spark, answer, QUESTIONS)
    return union_with_label(
        {q.__name__: rows for q, rows in answers.items()}, "question"
    )


def analyze(store: Store, output_folder: str) -> DataFrame:
    """Answer the questions, lay out the tables, answer again, and check that nothing changed.

    Writes ``before``, ``layout`` and ``after`` under ``output_folder``. Returns per phase and
    question the answer's ``row_count`` and the ``total`` of its main column.
    """
    spark = store.spark
    given = {
        name: store.read(name) for inputs, _ in QUESTIONS.values() for name in inputs
    }
    layouts = {"checkin": lay_out_checkins, "business": lay_out_businesses}

    def lay_out(name: str) -> DataFrame:
        return layouts[name](given[name], f"{output_folder}/layout/{name}.parquet")

    def answer(phase: str) -> DataFrame:
        tables = (
            given
            if phase == "before"
            else given | parallel_map(spark, lay_out, layouts)
        )
        return answer_questions(tables, Store(spark, f"{output_folder}/{phase}"))

    answers = parallel_map(spark, answer, ["before", "after"])
    changed = diff_rows(answers["before"], answers["after"]).first()
    if changed:
        raise MismatchError(f"the new layout changed an answer: {changed}")
    return _summarize_answers(answers)


def _summarize_answers(answers: Mapping[str, DataFrame]) -> DataFrame:
    def figures(question: str) -> str:
        own = f"FILTER (WHERE question = '{question}')"
        return f"struct('{question}', count(*) {own}, double(sum(value) {own}))"

    # One ungrouped aggregate per phase, so that an empty answer still gets its row.
    each_question = ", ".join(figures(question.__name__) for question in QUESTIONS)
    phases = {
        phase: rows.selectExpr(
            f"inline(array({each_question})) AS (question, row_count, total)"
        )
        for phase, rows in answers.items()
    }
    return union_with_label(phases, "phase")
