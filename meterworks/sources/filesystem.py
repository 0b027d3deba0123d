"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Location:
    """A path to a file or directory, which need not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path, child._hadoop_path = (
            f"{self.path}/{name}",
            self._hadoop_path.suffix(f"/{name}"),
        )
        return child

    def in_full(self) -> str:
        """Return the fully qualified absolute path, including the file system scheme."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._hadoop_path)

    def is_local(self) -> bool:
        """Return whether this path is on the local file system rather than HDFS or an object store."""
        return self._system.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files in this directory tree."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names in this directory, excluding hidden files such as markers and checksums."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matches(self, pattern: str) -> list[str]:
        """Return the full paths under this directory that match a glob pattern."""
        statuses = self._system.globStatus(self._hadoop_path.suffix(f"/{pattern}"))
        return [status.getPath().toString() for status in statuses or ()]

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._system.mkdirs(self._hadoop_path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"Cannot move {self.path} to {target.path}.")

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, which must not already exist."""
        stream = self._system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return spark.sql(
        f"SELECT nothing.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS nothing) LIMIT 0"
    )


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet dataset, or return an empty DataFrame if the path does not exist. Other errors propagate."""
    return (
        spark.read.schema(schema).parquet(path)
        if Location(spark, path).exists()
        else no_rows(spark, schema)
    )


def normalize_file_uri(uri: Column) -> Column:
    """Decode percent escapes and strip an empty authority from a file URI, as Spark emits both inconsistently."""
    return F.url_decode(
        F.replace(
            F.regexp_replace(uri, r"^(\w+):///", "$1:/"), F.lit("+"), F.lit("%2B")
        )
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every input file of a DataFrame. The listing stays in the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris_jdf = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(uris_jdf, spark).select(
        normalize_file_uri(F.col("value")).alias("file_path")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the text files under a path as ``line_id``, ``file_path`` and ``line_text``.

    Line IDs are unique and increase monotonically within a file.
    """
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        normalize_file_uri(F.col("_metadata.file_path")).alias("file_path"),
        F.col("value").alias("line_text"),
    )


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    *partition_cols: str,
    format: str = "parquet",
    **options: str,
) -> None:
    """Write Hive-style partitions with dynamic overwrite, replacing only the partitions present in ``rows``.

    Spark stages the files and commits them once all tasks finish, so retrying an interrupted write
    leaves no partial partitions or duplicate rows.
    """
    root = Location(rows.sparkSession, path)
    # With nothing to overwrite, append mode can commit the whole tree instead of one partition at a time.
    mode = "overwrite" if root.exists() else "append"
    root.make_folder()
    rows.write.save(
        path,
        format,
        mode,
        list(partition_cols),
        partitionOverwriteMode="dynamic",
        **options,
    )
