"""CSV readers and writers that preserve whitespace, quotes, backslashes, line breaks and leading zeros.

The only round-trip loss is the distinction between null and the empty string: both are read back as null.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from patronlake.feeds import FEEDS, Feed
from patronlake.session import run_concurrently
from patronlake.sources import files
from patronlake.sources.archive import Archive
from patronlake.sources.csv_scan import DIALECT, FILE_COLUMN, CsvScan, scan_csv

_EXPORT_PREFIX = "export-"

# Gzip files are not splittable, so keep each one small enough for a single task.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 500_000,
}


def write_csv(
    rows: DataFrame, folder: str, *partition_by: str, gzipped: bool = False
) -> None:
    """Write CSV files with headers to a new folder, optionally partitioned by the given columns."""
    options = {
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    rows.write.options(
        **DIALECT, **options, **(_GZIP_OPTIONS if gzipped else {})
    ).partitionBy(*partition_by).csv(folder)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files using `schema`. An invalid header, field count or value fails the job."""
    return scan_csv(spark, path, schema).rows().drop(FILE_COLUMN)


def export_csv(rows: DataFrame, folder: str) -> str:
    """Write a new versioned export in `folder` and return its path.

    It supersedes the previous export only once complete and does not overwrite it, so consumers
    still downloading the previous version are unaffected.
    """
    existing_exports = _list_exports(rows.sparkSession, folder)
    version = (
        int(existing_exports[-1].removeprefix(_EXPORT_PREFIX)) + 1
        if existing_exports
        else 1
    )
    path = f"{folder}/{_EXPORT_PREFIX}{version:06d}"
    write_csv(rows, path)
    return path


def get_latest_export(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete export in `folder`."""
    for name in reversed(_list_exports(spark, folder)):
        if files.exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    raise FileNotFoundError(f"There is no complete export in {folder}.")


@dataclass(frozen=True)
class CsvFeeds:
    """A source folder containing each feed as `<feed>.csv` or as a `<feed>` subfolder of CSV files.

    `locations` maps feed names to relative paths that override these defaults.
    """

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)

    def has(self, feed: Feed) -> bool:
        """Return whether the feed's file or folder exists."""
        return any(
            files.exists(self.spark, f"{self.folder}/{name}")
            for name in self._names(feed)
        )

    def path(self, feed: Feed) -> str:
        """Return the path of the feed's file or folder."""
        for name in self._names(feed):
            if files.exists(self.spark, f"{self.folder}/{name}"):
                return f"{self.folder}/{name}"
        raise FileNotFoundError(
            f"{self.folder} has no {' or '.join(self._names(feed))}."
        )

    def scan(self, feed: Feed) -> CsvScan:
        """Scan the lines of the feed's files to collect per-file metadata."""
        return scan_csv(self.spark, self.path(feed), feed.schema)

    def rows(self, feed: Feed) -> DataFrame:
        """Read the feed's records using its declared schema."""
        return self.scan(feed).rows().drop(FILE_COLUMN)

    def count_records(self, feed: Feed) -> int:
        """Return the feed's record count, including malformed records that `rows` would reject."""
        return self.scan(feed).count_records().total()

    def counted_rows(self, feed: Feed) -> tuple[DataFrame, int]:
        """Return the feed's records and record count, reusing a single line scan."""
        scan = self.scan(feed)
        return scan.rows().drop(FILE_COLUMN), scan.count_records().total()

    def fingerprint(self) -> str:
        """Return a hash that changes when a file is added, removed or rewritten. Only file metadata is read."""
        listing = self.spark.read.format("binaryFile").load(
            [self.path(feed) for feed in FEEDS]
        )
        (combined_hash,) = listing.agg(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()
        return combined_hash or "0"

    def _names(self, feed: Feed) -> list[str]:
        return (
            [self.locations[feed.name]]
            if feed.name in self.locations
            else [feed.name, f"{feed.name}.csv"]
        )


def write_feeds_as_csv(
    archive: Archive, folder: str, gzipped: bool = False
) -> CsvFeeds:
    """Write the archive's feeds as CSV, in the format delivered by the source systems."""
    write = partial(write_csv, gzipped=gzipped)
    run_concurrently(
        archive.spark,
        (partial(write, archive.rows(feed), f"{folder}/{feed.name}") for feed in FEEDS),
    )
    return CsvFeeds(archive.spark, folder)


def _list_exports(spark: SparkSession, folder: str) -> list[str]:
    names = files.list_names(spark, folder)
    return [
        n
        for n in names
        if n.startswith(_EXPORT_PREFIX) and n.removeprefix(_EXPORT_PREFIX).isdigit()
    ]
