"""Release gate: publish a new version only if it passes every data-quality check."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from patronlake import tables as T
from patronlake.functions import money
from patronlake.plans import refresh
from patronlake.quality.suite import write_quality_report
from patronlake.sources import Source
from patronlake.sources.csv_files import CsvFeeds
from patronlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ReleaseResult:
    """The result of a publish attempt. A rejected candidate remains readable for debugging."""

    published: bool
    candidate: Warehouse
    report: DataFrame


def run_gated_refresh(
    warehouse: Warehouse, source: CsvFeeds, as_of: date | None = None
) -> ReleaseResult:
    """Run a full refresh into a draft, and publish it if all checks pass."""
    return validate_and_publish(
        warehouse, refresh.prepare_refresh(warehouse, source, as_of), source
    )


def validate_and_publish(
    warehouse: Warehouse, candidate: Warehouse, source: Source
) -> ReleaseResult:
    """Validate a completed draft, write the quality report, and publish the draft only if all checks pass."""
    report = write_quality_report(candidate, source)
    all_passed = report.filter(~col("passed")).isEmpty()
    if all_passed:
        refresh.release(warehouse, candidate)
    else:
        candidate.close()
    return ReleaseResult(all_passed, candidate, report)


def summarize_release(warehouse: Warehouse, release: ReleaseResult) -> DataFrame:
    """Return a one-row summary of the check results and the candidate and live profile tables."""
    candidate = release.candidate.read(T.PROFILE)
    live = warehouse.snapshot().read_or_empty(T.PROFILE, like=candidate)
    return release.report.agg(
        count("*").alias("checks_run"),
        count_if(~col("passed")).alias("checks_failed"),
        F.sum("violations").alias("violations"),
    ).withColumns(
        {
            "published": lit(release.published),
            "candidate_rows": candidate.agg(count("*")).scalar(),
            "live_rows": live.agg(count("*")).scalar(),
            "live_spend": live.agg(
                money.total(money.to_exact_decimal(col("total_spend")))
            ).scalar(),
        }
    )
