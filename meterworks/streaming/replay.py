"""Replay stored data through a streaming job to rebuild its outputs or test it on historical data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterworks.sources.filesystem import Location
from meterworks.streaming.intake import FileMessageSource
from meterworks.streaming.runner import stopping


class Replay:
    """Moves batches staged under ``base_dir`` into its ``inbox`` directory one at a time, in name order.

    Each staged batch becomes exactly one micro-batch if directory renames are atomic, as on HDFS.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._waiting = Location(spark, f"{base_dir}/waiting")
        self._inbox = Location(spark, f"{base_dir}/inbox")
        self._inbox.make_folder()
        self.inbox = self._inbox.path

    @classmethod
    def by(cls, df: DataFrame, batch_col: Column, base_dir: str) -> "Replay":
        """Create a replay with one staged batch directory per distinct value of ``batch_col``."""
        replay = cls(df.sparkSession, base_dir)
        df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
            replay._waiting.path
        )
        return replay

    def messages(self) -> FileMessageSource:
        """Return a message source for the inbox, with the average pending batch size as its size hint."""
        return FileMessageSource(
            self.inbox,
            batch_bytes=self._waiting.size() // max(len(self._waiting.names()), 1),
        )

    def deliver(self, value: object) -> None:
        """Move the batch for one value of the column passed to :meth:`by` into the inbox, if it exists."""
        if (self._waiting / f"delivery={value}").exists():
            self._hand_over(f"delivery={value}")

    def feed(self, *queries: StreamingQuery) -> None:
        """Feed all pending batches to running queries, waiting for each to be processed, then stop the queries."""
        with stopping(*queries):
            for dir_name in self._waiting.names():
                self._hand_over(dir_name)
                for query in queries:
                    query.processAllAvailable()

    def _hand_over(self, dir_name: str) -> None:
        (self._waiting / dir_name).move_to(self._inbox / dir_name.replace("=", "-"))
