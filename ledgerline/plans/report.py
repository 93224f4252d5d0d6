"""Run reports that jobs and streaming micro-batches return and log."""

import logging
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from ledgerline.sources.catalog import Load

log = logging.getLogger("ledgerline")


@dataclass(frozen=True)
class Report:
    """The loads written and metrics collected by a job."""

    job: str
    loads: tuple[Load, ...]
    figures: Mapping[str, float | str | None]

    @property
    def rows_written(self) -> dict[str, int]:
        """The number of rows written to each table."""
        row_counts = Counter()
        for load in self.loads:
            row_counts[load.table] += load.rows
        return dict(row_counts)

    def load_ids(self, table: str) -> list[str]:
        """Return the IDs of the loads written to a table, for use with ``Namespace.read_loads``."""
        return [load.id for load in self.loads if load.table == table]


def build_report(
    job: str, *results: Load | Report, **metrics: float | str | None
) -> Report:
    """Combine loads and nested job reports into a single report, and log it."""
    loads, nested_metrics = [], {}
    for result in results:
        if isinstance(result, Report):
            loads.extend(result.loads)
            nested_metrics.update(result.figures)
        else:
            loads.append(result)
    report = Report(job, tuple(loads), nested_metrics | metrics)
    log.info("%s: rows written %s %s", job, report.rows_written, report.figures)
    return report
