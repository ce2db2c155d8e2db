"""Report comparison periods for one or more run dates."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reeltally.settings import DateRange, Settings, to_date_ranges


class ComparisonPeriods:
    """The current and previous period for each run date, defaulting to `settings.as_of`."""

    def __init__(self, settings: Settings, run_dates: Sequence[date] = ()) -> None:
        self._runs = [replace(settings, as_of=day) for day in set(run_dates)] or [
            settings
        ]
        self._cohorts = settings.cohorts

    def table(self, spark: SparkSession) -> DataFrame:
        """Return two rows per run date (`as_of`), distinguished by `is_current`.

        Each row holds the measured `day`, the `trial_day` a month earlier whose trials are due to
        convert, and the number of `cohorts` averaged for lifetime revenue.
        """
        date_literals = ", ".join(sorted(f"DATE '{run.as_of}'" for run in self._runs))
        return (
            spark.range(0, 2, numPartitions=1)
            .selectExpr(
                "int(id) AS months_back", f"explode(array({date_literals})) AS as_of"
            )
            .selectExpr(
                "as_of",
                "months_back = 0 AS is_current",
                "date_sub(add_months(as_of, -months_back), 1) AS day",
                "date_sub(add_months(as_of, -months_back - 1), 1) AS trial_day",
                f"{self._cohorts} - months_back AS cohorts",
            )
        )

    @property
    def days(self) -> list[DateRange]:
        """Date ranges covering every `day`, for use as scan filters."""
        return self._anchors(0, 1)

    @property
    def days_and_trial_days(self) -> list[DateRange]:
        """Date ranges covering every `day` and `trial_day`, for use as scan filters."""
        return self._anchors(0, 1, 2)

    def _anchors(self, *months_back: int) -> list[DateRange]:
        return to_date_ranges(
            run.anchor(offset) for run in self._runs for offset in months_back
        )
