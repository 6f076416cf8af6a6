"""Write job reports. Existing reports are never overwritten, so use a separate folder for each run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pricewright.session import run_concurrently


def write_report(path: str, report: DataFrame) -> DataFrame:
    """Write a report as Parquet, and return the written table."""
    report.write.parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def write_reports(
    folder: str, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write reports concurrently, each to ``<folder>/<name>``, and return the written tables."""
    spark = next(iter(reports.values())).sparkSession

    def write(name: str) -> DataFrame:
        return write_report(f"{folder}/{name}", reports[name])

    return dict(zip(reports, run_concurrently(spark, write, reports)))
