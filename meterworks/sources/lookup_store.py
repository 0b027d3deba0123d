"""A lookup-optimized copy of a document collection, used in place of secondary indexes.

Documents are stored once, clustered by pickup date. Each access path has a narrow key table, sorted so
that Parquet statistics let a lookup skip all files and row groups outside its range.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions import variants
from meterworks.functions.times import TimeRange, utc_date
from meterworks.operators.documents import COLLECTION_COLUMNS, DOC
from meterworks.operators.frames import alias_columns
from meterworks.schemas import to_ddl
from meterworks.session import cached, session_settings
from meterworks.sources.collection import NO_SHREDDING_SETTINGS


@dataclass(frozen=True)
class AccessPath:
    """The document fields used by a lookup: a range filter on ``time`` and an optional exact match on ``location``."""

    time: str
    location: str | None = None


ACCESS_PATHS = {
    "pickup_time": AccessPath("pickup.time"),
    "dropoff_time": AccessPath("dropoff.time"),
    "pickup_location_time": AccessPath("pickup.time", "pickup.location_id"),
    "dropoff_location_time": AccessPath("dropoff.time", "dropoff.location_id"),
    "time_bucket": AccessPath("meta.time_bucket"),
}

_KEY_SCHEMA = "location_id bigint, micros bigint, doc_id bigint, pickup_date date, access_path string"
_KEY_ORDER = ("access_path", "location_id", "micros", "doc_id")


class LookupStore:
    """A write-once lookup store at ``root``. Rebuilding it requires a new root."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._documents_path = f"{root}/documents"
        self._keys_path = f"{root}/keys"

    def write(self, documents_df: DataFrame) -> None:
        """Write all documents and their non-null lookup keys."""
        dated_df = documents_df.withColumn(
            "pickup_date", utc_date(F.col("pickup_time"))
        )
        with session_settings(self._spark, NO_SHREDDING_SETTINGS):
            clustered_df = dated_df.hint(
                "rebalance", "pickup_date"
            ).sortWithinPartitions("pickup_date")
            clustered_df.write.parquet(self._documents_path)
        # Cache the keys because sampling range bounds needs an extra pass. Including doc_id splits hot keys.
        with cached(self._keys()) as keys_df:
            sorted_df = keys_df.repartitionByRange(*_KEY_ORDER).sortWithinPartitions(
                *_KEY_ORDER
            )
            sorted_df.write.partitionBy("access_path").parquet(self._keys_path)

    def documents(self) -> DataFrame:
        """Read all stored documents, including their ``pickup_date``."""
        return self._spark.read.schema(
            to_ddl(COLLECTION_COLUMNS | {"pickup_date": "date"})
        ).parquet(self._documents_path)

    def find(
        self, access_path: str, time_range: TimeRange, location_id: int | None = None
    ) -> DataFrame:
        """Return the keys that match a lookup. ``location_id`` applies only to access paths with a location."""
        keys_df = self._spark.read.schema(_KEY_SCHEMA).parquet(self._keys_path)
        matched_df = keys_df.filter(
            (F.col("access_path") == access_path)
            & time_range.holds_micros(F.col("micros"))
        )
        return (
            matched_df.filter(F.col("location_id") == location_id)
            if ACCESS_PATHS[access_path].location
            else matched_df
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Fetch the documents for the keys returned by :meth:`find`, reading only the matching pickup dates."""
        dates = [date for (date,) in keys_df.select("pickup_date").distinct().collect()]
        date_filter = F.col("pickup_date").isin([date for date in dates if date])
        candidates_df = self.documents().filter(
            date_filter | F.isnull("pickup_date") if None in dates else date_filter
        )
        return candidates_df.join(keys_df, "doc_id", "left_semi").select(
            *COLLECTION_COLUMNS
        )

    def _keys(self) -> DataFrame:
        def build_key(name: str, path: AccessPath) -> Column:
            location = (
                variants.integer_at(DOC, path.location) if path.location else "0L"
            )
            micros = F.unix_micros(variants.date_at(DOC, path.time))
            return F.struct(
                *alias_columns(
                    access_path=F.lit(name), location_id=location, micros=micros
                )
            )

        keys = F.array(*(build_key(name, path) for name, path in ACCESS_PATHS.items()))
        key_arrays_df = self.documents().select(
            "doc_id", "pickup_date", keys.alias("keys")
        )
        return key_arrays_df.select(
            "doc_id", "pickup_date", F.inline_outer("keys")
        ).dropna(subset=["location_id", "micros"])
