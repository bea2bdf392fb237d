"""Tag balance pages as a stream: per-page rows and running totals.

Each micro-batch appends its per-page rows and one partial-totals row to two
tables, both named by the batch id, so a replayed batch writes nothing new.
The running summary is the sum of the partial totals; it equals the summary
over the whole table, repeated pages counted each time they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollspark.operators.tags import page_balances, partial_totals, summary_from_totals
from tollspark.schemas import TAG_PAGES
from tollspark.session import work_dir
from tollspark.sources.store import VersionedTable
from tollspark.sources.tables import table_path
from tollspark.streaming.common import batch_name, file_stream, run_to_end


class TagBalanceStream:
    """Running tag balances kept under ``base`` (tables plus checkpoint)."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.pages = VersionedTable(spark, f"{self.base}/tag_page_balances")
        self.totals = VersionedTable(spark, f"{self.base}/tag_totals")

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch_id)
        written = self.pages.find_append(name) or self.pages.append(batch, name)
        if self.totals.find_append(name) is None:
            self.totals.append(partial_totals(self.pages.read_path(written)), name)

    def run(self, source: str, files_per_batch: int | None = None) -> None:
        stream = page_balances(file_stream(self.spark, TAG_PAGES, source, files_per_batch))
        run_to_end(stream, self._handle, f"{self.base}/checkpoint")

    def summary(self) -> DataFrame:
        """The running summary; zeros before any page has arrived."""
        if not self.totals.exists():
            empty = self.spark.createDataFrame([], "cantidad decimal(12,2)")
            return summary_from_totals(partial_totals(empty))
        return summary_from_totals(self.totals.read())

    def page_rows(self) -> DataFrame:
        return self.pages.read()


def stream_tag_page_balances(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             source: str | None = None) -> DataFrame:
    """Stream the captured tag pages and return the running summary at the end."""
    job = TagBalanceStream(spark, out_dir or work_dir(spark, "tag_balance_stream"))
    job.run(source or table_path(tables_dir, "tag_pages"))
    return job.summary()
