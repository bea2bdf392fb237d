"""Access to the input tables of a folder, read with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollspark.sources.tables import read_table


class Tables:
    """Lazy readers for the tables of ``tables_dir``; each read is pruned and
    filtered by the job that uses it, since Catalyst pushes both into the scan."""

    def __init__(self, spark: SparkSession, tables_dir: str, check: bool = False):
        self.spark = spark
        self.dir = tables_dir
        self.check = check
        # JSON.parse takes objects that repeat a key; so do all jobs over these tables.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name, check=self.check)

    @property
    def vehicles(self) -> DataFrame:
        return self.read("vehicles")

    @property
    def vehicle_candidates(self) -> DataFrame:
        return self.read("vehicle_candidates")

    @property
    def requests(self) -> DataFrame:
        return self.read("lookup_requests")

    @property
    def responses(self) -> DataFrame:
        return self.read("lookup_responses")

    @property
    def failed_batches(self) -> DataFrame:
        return self.read("failed_batches")

    @property
    def session_events(self) -> DataFrame:
        return self.read("session_events")

    @property
    def long_session_events(self) -> DataFrame:
        return self.read("long_session_events")

    @property
    def tag_pages(self) -> DataFrame:
        return self.read("tag_pages")

    @property
    def lookup_log(self) -> DataFrame:
        return self.read("lookup_log")
