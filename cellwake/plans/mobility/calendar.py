"""Classify dates as workdays or rest days."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import weekday, when

# The values of a day_type column.
WORKDAY = 0
REST_DAY = 1
OTHER_DAY = 2

_SATURDAY = 5


@dataclass(frozen=True)
class Calendar:
    """Workdays and rest days, as ``yyyy-MM-dd`` strings.

    Unlisted dates are ``OTHER_DAY`` unless ``by_weekday`` is set. In that case, Monday to Friday
    are workdays, weekends are rest days, and the lists hold overrides, such as public holidays
    and weekend make-up workdays.
    """

    workdays: Collection[str] = ()
    rest_days: Collection[str] = ()
    by_weekday: bool = False

    def __post_init__(self):
        if overlap := set(_parse_dates(self.workdays)) & set(
            _parse_dates(self.rest_days)
        ):
            raise ValueError(f"{min(overlap)} is listed as a workday and as a rest day")

    def day_type(self, day: Column) -> Column:
        """Classify a date as ``WORKDAY``, ``REST_DAY`` or ``OTHER_DAY``."""
        type_by_weekday = when(weekday(day) < _SATURDAY, WORKDAY).otherwise(REST_DAY)
        return (
            when(day.isin(_parse_dates(self.workdays)), WORKDAY)
            .when(day.isin(_parse_dates(self.rest_days)), REST_DAY)
            .otherwise(type_by_weekday if self.by_weekday else OTHER_DAY)
        )


def _parse_dates(days: Collection[str]) -> list[date]:
    return [date.fromisoformat(day) for day in days]


# The four dates covered by the standard profile.
STUDY_CALENDAR = Calendar(
    workdays=("2016-07-26", "2016-07-28"), rest_days=("2016-07-30", "2016-07-31")
)
WEEKLY_CALENDAR = Calendar(by_weekday=True)
