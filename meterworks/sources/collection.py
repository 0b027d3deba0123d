"""Storage for trip documents: monthly loads and the mutable document collection."""

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions import times
from meterworks.functions.times import TimeRange
from meterworks.functions.variants import DATE_KEY, date_object
from meterworks.operators.documents import COLLECTION_COLUMNS, NESTED_TRIP_COLUMNS
from meterworks.operators.frames import repartition_if_small
from meterworks.schemas import PARTITION_KEY, PARTITION_COLUMNS, to_ddl
from meterworks.session import materialize, session_settings
from meterworks.sources.filesystem import overwrite_partitions
from meterworks.sources.versioned import Version, VersionedTable

FILE_FORMATS = ("parquet", "orc", "json")

# Documents are usually rewritten in full, and variant shredding doubles the cost of a rewrite.
NO_SHREDDING_SETTINGS = {"spark.sql.variant.inferShreddingSchema": "false"}

_PLAUSIBLE_TIME_RANGE = TimeRange(
    *(second * times.SECOND for second in times.VALID_EPOCH_SECONDS_RANGE)
)
_UNDATED = "undated"
_UNDATED_PARTITIONS = 8
_SINGLE_TASK_BYTES = 128 << 20


@dataclass(frozen=True)
class DocumentStore:
    """A store for nested trips with schema ``columns``, backed by monthly partitions under ``path`` or a connector.

    The file formats are ``parquet``, ``orc`` and ``json``. Any other ``format`` names an installed
    connector, such as ``mongodb``, with the target collection configured in ``options``.
    """

    spark: SparkSession
    path: str | None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=NESTED_TRIP_COLUMNS.copy)

    def write(self, trips_df: DataFrame) -> None:
        """Write nested trips idempotently.

        File formats overwrite the affected monthly partitions. Connectors append only the documents
        missing from the target, preserving duplicate counts. JSON keeps null fields and writes dates
        as objects, which document databases import as dates.
        """
        if self.format not in FILE_FORMATS:
            missing_df = materialize(
                trips_df.select(*self.columns).exceptAll(self.read())
            )
            missing_df.write.options(**self.options).save(
                self.path, self.format, "append"
            )
        elif self.format == "json":
            document = F.struct(*self.columns)
            json_options = {"ignoreNullFields": "false"}
            json_line = F.when(
                F.isnull("meta"), F.to_json(document.dropFields("meta"), json_options)
            )
            encoded_df = self._with_times(trips_df, date_object)
            lines_df = encoded_df.select(
                json_line.otherwise(F.to_json(document, json_options)), *PARTITION_KEY
            )
            overwrite_partitions(
                lines_df, self.path, *PARTITION_KEY, format="text", **self.options
            )
        else:
            overwrite_partitions(
                trips_df, self.path, *PARTITION_KEY, format=self.format, **self.options
            )

    def read(self) -> DataFrame:
        """Read the stored documents."""
        if self.format not in FILE_FORMATS:
            return self.spark.read.options(**self.options).load(
                self.path, self.format, to_ddl(self.columns)
            )
        schema = to_ddl({**self.columns, **PARTITION_COLUMNS})
        if self.format != "json":
            return self.spark.read.load(self.path, self.format, schema)
        encoded_df = self.spark.read.json(
            self.path, schema.replace("timestamp", f"struct<`{DATE_KEY}`: timestamp>")
        )
        return self._with_times(encoded_df, lambda date: date[DATE_KEY])

    def _with_times(
        self, df: DataFrame, convert: Callable[[Column], Column]
    ) -> DataFrame:
        for name, data_type in self.columns.items():
            for field_name in re.findall(r"(\w+): timestamp", data_type):
                df = df.withColumn(
                    name,
                    F.col(name).withField(field_name, convert(F.col(name)[field_name])),
                )
        return df


class DocumentCollection(VersionedTable):
    """Documents stored as parsed variants, partitioned by pickup month and clustered by week.

    Documents without a plausible pickup date are hashed by ID into a few partitions, so outlier dates create
    no extra partitions and updating one such document does not rewrite them all.
    """

    def __init__(self, spark: SparkSession, root: str):
        pickup_time = F.col("pickup_time")
        undated_partition = F.expr(
            f"concat('{_UNDATED}-', pmod(xxhash64(doc_id), {_UNDATED_PARTITIONS}))"
        )
        partition = F.when(
            _PLAUSIBLE_TIME_RANGE.holds(pickup_time),
            times.format_utc_month(pickup_time),
        ).otherwise(undated_partition)
        super().__init__(
            spark,
            root,
            COLLECTION_COLUMNS,
            partition,
            cluster=[times.truncate_timestamp(pickup_time, 7 * times.DAY)],
        )

    def stage(self, rows: DataFrame, replacing: Collection[str] = ()) -> Version:
        with session_settings(rows.sparkSession, NO_SHREDDING_SETTINGS):
            return super().stage(rows, replacing)

    def read_months(self, time_range: TimeRange) -> DataFrame:
        """Read only the partitions that can contain pickups in the time range."""
        clamped_range = TimeRange(
            max(time_range.start, _PLAUSIBLE_TIME_RANGE.start),
            min(time_range.end, _PLAUSIBLE_TIME_RANGE.end),
        )
        undated_partitions = (
            []
            if clamped_range == time_range
            else [name for name in self.current().folders if _UNDATED in name]
        )
        return self.read({*clamped_range.months(), *undated_partitions})

    def read_to_rewrite(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, repartitioning evenly if the scan fits in a single wave of tasks.

        Duplicate documents compress very well, so one small file can account for much of the work.
        """
        return repartition_if_small(
            self.read(partitions),
            self._root.size(),
            "doc_id",
            per_core=_SINGLE_TASK_BYTES,
        )

    def insert(self, documents_df: DataFrame) -> None:
        """Insert documents, assigning new IDs greater than any existing ID."""
        (max_doc_id,) = self.read().selectExpr("nvl(max(doc_id), 0)").first()
        self.append(
            documents_df.withColumn(
                "doc_id", F.monotonically_increasing_id() + max_doc_id + 1
            )
        )
