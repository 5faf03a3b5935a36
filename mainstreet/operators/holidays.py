"""Filter and count check-ins that fall on holidays."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, to_date, when

# Spark supports Parquet predicate pushdown on dates but not on TIMESTAMP_NTZ. Copies of the
# check-ins that are clustered by time therefore store the date in this extra column.
DAY_COLUMN = "checkin_day"

# Holidays in the standard report, as label -> (month, day).
HOLIDAYS = {"14th February": (2, 14), "4th July": (7, 4), "31st December": (12, 31)}


@dataclass(frozen=True)
class HolidayCalendar:
    """Annual holidays on distinct dates, each aggregated over a range of full years."""

    holidays: Mapping[str, tuple[int, int]] = field(default_factory=HOLIDAYS.copy)
    first_year: int = 2016
    last_year: int = 2018

    @property
    def years(self) -> range:
        """The years covered by the calendar."""
        return range(self.first_year, self.last_year + 1)

    @property
    def span(self) -> tuple[date, date]:
        """The calendar's start and end dates, inclusive."""
        return date(self.first_year, 1, 1), date(self.last_year, 12, 31)

    @property
    def labels(self) -> dict[date, str]:
        """A mapping from each holiday date in the calendar to its label."""
        return {
            date(year, *month_and_day): label
            for label, month_and_day in self.holidays.items()
            for year in self.years
        }

    def holiday_of(self, date_col: Column) -> Column:
        """Return the holiday label for a date, or null if it is not a holiday."""
        cases = (
            when(date_col == holiday_date, label)
            for holiday_date, label in self.labels.items()
        )
        return coalesce(*cases)


DEFAULT_CALENDAR = HolidayCalendar()


def checkin_day(checkin: DataFrame) -> Column:
    """Return the check-in date, using the precomputed column if present."""
    return col(DAY_COLUMN) if DAY_COLUMN in checkin.columns else to_date("checkin_date")


def filter_holiday_checkins(
    checkin: DataFrame, calendar: HolidayCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Filter to holiday check-ins in a single scan and add the ``holiday`` label column."""
    date_col = checkin_day(checkin)
    holiday_checkins = checkin.filter(date_col.isin(list(calendar.labels)))
    return holiday_checkins.withColumn("holiday", calendar.holiday_of(date_col))


def holiday_counts(
    checkin: DataFrame, calendar: HolidayCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute ``checkin_count`` per non-null business id and holiday. Supports streaming."""
    holiday_checkins = filter_holiday_checkins(
        checkin.filter("business_id IS NOT NULL"), calendar
    )
    return holiday_checkins.groupBy("business_id", "holiday").agg(
        count("*").alias("checkin_count")
    )
