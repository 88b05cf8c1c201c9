"""Result type for a run of data quality checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Outcome:
    """A `report` with one row per check and a boolean column `passed`."""

    report: DataFrame

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return self.report.filter("NOT passed").isEmpty()
