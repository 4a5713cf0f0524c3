"""Storage for CSV price snapshots, one per run and city.

Each attempt writes the following outputs in order, under the same tag::

    outcomes/<attempt>/                                  every processed city, with its error if it failed
    prices/<attempt>/                                    prices of completed cities, as Parquet
    files/<attempt>/run=<run_id>/code=<city>/part-*.csv  the same prices, as exactly one file per city
    manifest/<attempt>/                                  completed cities and their file locations

A city is committed once it appears in the manifest, which happens only after its data is fully written. ``homes``
stores each run's parsed home page. Like the outcomes, it records the number of fetches seen in ``n_pages``,
so pages are reparsed only when a new fetch arrives.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    format_string,
    length,
    lit,
    max_by,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring_index,
    to_csv,
    translate,
    url_encode,
    when,
)

from pricewatch.operators.conform import filter_valid_rows, rejected
from pricewatch.operators.joins import lacking_key, salted_lookup
from pricewatch.schemas import CITY_RUN_KEY
from pricewatch.sources.loose_files import FileTree, is_arrow_accessible
from pricewatch.sources.tables import read_whole_files
from pricewatch.sources.versioned import CommitLog, KeyedTable, AppendOnlyTable

CSV_COLUMNS = ("city_code", "city", "name", "price", "category_code", "category")

# RFC 4180 quoting; by default Spark trims values and escapes with backslashes.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MAX_FOLDER_NAME_LENGTH = 200
_LINES_PER_TASK = 500_000
_CITY_SUMMARY_SCHEMA = (
    "run_id string, city_code string, city string, n_rows bigint, price_sum double"
)
_PRICE_SCHEMA = (
    "run_id string, city_code string, city string, name string, price double, category_code string, "
    "category string, line bigint"
)
_LISTED_CITY_SCHEMA = (
    "run_id string, city_code string, city string, error string, n_pages bigint"
)


class SnapshotStore:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.homes = KeyedTable(spark, f"{path}/homes", ["run_id"], _LISTED_CITY_SCHEMA)
        self._outcomes = AppendOnlyTable(
            spark,
            f"{path}/outcomes",
            f"{_CITY_SUMMARY_SCHEMA}, error string, n_pages bigint",
        )
        self._prices = AppendOnlyTable(spark, f"{path}/prices", _PRICE_SCHEMA)
        self._files = CommitLog(spark, f"{path}/files")
        self._manifest = AppendOnlyTable(
            spark, f"{path}/manifest", f"{_CITY_SUMMARY_SCHEMA}, location string"
        )

    def write(self, outcomes: DataFrame, prices: DataFrame) -> None:
        """Write prices for the cities whose outcome has no error.

        ``prices`` must contain ``run_id``, the CSV columns and ``line``, the sort key within each file.
        """
        attempt_id = uuid4().hex[:12]
        completed_cities = filter_valid_rows(
            self._outcomes.append(outcomes, attempt_id)
        )
        prices = self._prices.append(
            salted_lookup(
                prices, completed_cities, CITY_RUN_KEY, ["line"], "left_semi"
            ),
            attempt_id,
        )
        self._files.write(partial(_write_csv, completed_cities, prices), attempt_id)
        self.recover()

    def recover(self) -> None:
        """Add missing manifest entries for completed files, so a crash between the writes never duplicates a city."""
        manifest_tags = self._manifest.tags()
        for commit in self._files.commits():
            if commit.tag not in manifest_tags:
                folder = lit(commit.path.rpartition("/")[2])
                location = format_string(
                    "%s/run=%s/code=%s", folder, *map(_encode_folder_name, CITY_RUN_KEY)
                )
                completed_cities = filter_valid_rows(self._outcomes.read([commit.tag]))
                self._manifest.append(
                    completed_cities.withColumn("location", location), commit.tag
                )

    def manifest(self) -> DataFrame:
        """Return one row per committed city; ``location`` is its folder, relative to ``files/``."""
        return self._manifest.read()

    def cities(self) -> DataFrame:
        """Return ``(run_id, city_code, city)`` rows from all successfully parsed home pages."""
        return (
            self.homes.read()
            .filter("city_code IS NOT NULL")
            .select(*CITY_RUN_KEY, "city")
        )

    def prices(self) -> DataFrame:
        """Return all committed price rows with their ``run_id``."""
        return self._prices.read(self._manifest.tags()).drop("line")

    def failed_attempts(self) -> DataFrame:
        return rejected(self._outcomes.read())

    def failures(self) -> DataFrame:
        """Return uncommitted cities with their latest error; home page failures have a null ``city_code``."""
        unresolved_failures = lacking_key(
            self.failed_attempts(), self.manifest(), CITY_RUN_KEY
        )
        city_errors = unresolved_failures.groupBy(*CITY_RUN_KEY).agg(
            max_by("error", "n_pages").alias("error")
        )
        return city_errors.union(
            rejected(self.homes.read()).select(
                *CITY_RUN_KEY, format_string("home: %s", "error")
            )
        )

    def read_files(self, entries: DataFrame) -> DataFrame:
        """Read the files for the given manifest entries as ``(run_id, city_code, path, content)`` rows.

        The executors list and read only those files. If Arrow cannot access the filesystem, fall back to scanning
        their attempt folders with Spark.
        """

        def join_manifest_entries(files: DataFrame) -> DataFrame:
            with_location = files.withColumn(
                "location", regexp_extract("path", r"([^/]+/[^/]+/[^/]+)/[^/]+\z", 1)
            )
            return with_location.join(
                entries.select(*CITY_RUN_KEY, "location"), "location"
            )

        if is_arrow_accessible(self._spark, self._files.path):
            tree = FileTree(self._spark, self._files.path)
            files = tree.with_content(
                join_manifest_entries(
                    tree.files(".csv", entries.select("location").distinct())
                )
            )
        else:
            attempts = entries.agg(
                collect_set(substring_index("location", "/", 1))
            ).first()[0]
            folders = [f"{self._files.path}/{attempt}" for attempt in attempts]
            files = join_manifest_entries(
                read_whole_files(self._spark, folders, "*.csv")
            )
        return files.select(*CITY_RUN_KEY, "path", "content")


def _write_csv(cities: DataFrame, prices: DataFrame, folder: str) -> None:
    """Write one CSV file per run and city, emitting headers as rows so cities without prices also get a file.

    A single task streams each city to its file, regardless of size. Range partitioning assigns adjacent keys to the
    same task, which then creates a run's folder only once. Spark's writer has much higher per-file overhead, so it
    is only a fallback for filesystems that Arrow cannot access.
    """
    headers = cities.select(
        struct(*CITY_RUN_KEY).alias("place"),
        lit(-1).alias("line"),
        *map(lit, CSV_COLUMNS),
    )
    records = prices.select(
        struct(*CITY_RUN_KEY),
        "line",
        *(col(column).cast("string") for column in CSV_COLUMNS),
    )
    spark = cities.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        prices.count() // _LINES_PER_TASK,
    )
    lines = (
        headers.union(records)
        .repartitionByRange(n_partitions, "place")
        .withColumns(
            {
                "run": _encode_folder_name("place.run_id"),
                "code": _encode_folder_name("place.city_code"),
            }
        )
        .sortWithinPartitions("run", "code", "line")
        .drop("place", "line")
    )
    if is_arrow_accessible(spark, folder):
        partition_path = concat(lit("run="), "run", lit("/code="), "code").alias(
            "folder"
        )
        text = concat(
            to_csv(struct(*lines.columns[:-2]), _CSV_OPTIONS), lit("\n")
        ).alias("text")
        FileTree(spark, folder).write(
            lines.select(partition_path, text), "part-00000.csv"
        )
    else:
        writer = lines.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).partitionBy("run", "code")
        writer.format("csv").options(**_CSV_OPTIONS, maxRecordsPerFile=0).save(folder)


def _encode_folder_name(column: str) -> Column:
    """URL-encode a value using ``~`` instead of ``%``, so neither Spark nor the filesystem alters the name.

    A value that is empty or too long for a folder name is replaced by its SHA-256 digest.
    """
    encoded = translate(replace(url_encode(column), lit("*"), lit("%2A")), "%", "~")
    digest = concat(lit("~~"), sha2(column, 256))
    return when(length(encoded).between(1, _MAX_FOLDER_NAME_LENGTH), encoded).otherwise(
        digest
    )
