"""Versioned Parquet tables with atomic commits, so readers never see a partial update.

A job cannot safely overwrite the files it reads. Each write therefore goes to a new directory under
``data/`` and becomes visible once a commit file under ``commits/`` lists the table's active
directories. A failure before the commit leaves the table unchanged. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.keyed import upserted
from meterworks.schemas import to_ddl
from meterworks.session import cached
from meterworks.sources.filesystem import Location, no_rows

_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class Version:
    """A table snapshot: the data directories of each partition and the writer's committed progress."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A versioned table stored at ``root``. It is empty until the first write.

    ``partition`` must evaluate to a short, non-null value such as a month or date. An update reads
    and rewrites only the affected partitions. Within a partition, rows with the same
    ``cluster`` values are written together.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Mapping[str, str],
        partition: Column | None = None,
        cluster: Sequence[Column] = (),
    ):
        self.spark = spark
        self.columns = columns
        self._is_partitioned = partition is not None
        self.partition = (
            F.lit(_DEFAULT_PARTITION) if partition is None else partition.cast("string")
        )
        self._cluster = {
            f"cluster_{index}": column for index, column in enumerate(cluster)
        }
        self._root = Location(spark, root)
        self._known = Version()

    def current(self) -> Version:
        """Return the latest version, using binary search because streams create too many commits to list."""

        def is_commit_missing(offset: int) -> bool:
            return not self._commit_file(self._known.number + offset).exists()

        upper_bound = 1
        while not is_commit_missing(upper_bound):
            upper_bound *= 2
        if (
            n_new_commits := bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_commit_missing
            )
            - 1
        ):
            self._known = Version(
                **json.loads(
                    self._commit_file(self._known.number + n_new_commits).read_text()
                )
            )
        return self._known

    def is_empty(self) -> bool:
        """Return whether the table is empty, without running a Spark job."""
        return not self.current().folders

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later commits do not affect the result."""
        paths = [
            f"{self._root.path}/data/{folder}"
            for name, folders in (version or self.current()).folders.items()
            if partitions is None or name in partitions
            for folder in folders
        ]
        schema = to_ddl(self.columns)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else no_rows(self.spark, schema)
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that the rows of ``df`` belong to."""
        existing_partitions = set(self.current().folders)
        if not existing_partitions or not self._is_partitioned:
            return existing_partitions
        return existing_partitions & {
            name for (name,) in df.select(self.partition).distinct().collect()
        }

    def stage(
        self, df: DataFrame, replaced_partitions: Collection[str] = ()
    ) -> Version:
        """Write ``df`` and return an uncommitted version that adds it and drops the old ``replaced_partitions``."""
        base, write_id = self.current(), uuid.uuid4().hex
        output_dir = self._root / f"data/{write_id}"
        output_df = df.selectExpr(*self.columns).withColumns(
            {"part": self.partition, **self._cluster}
        )
        rebalance_cols = ("part", *self._cluster) if self._is_partitioned else ()
        output_df.hint("rebalance", *rebalance_cols).drop(
            *self._cluster
        ).write.partitionBy("part").parquet(output_dir.path)
        folders = {
            name: list(paths)
            for name, paths in base.folders.items()
            if name not in replaced_partitions
        }
        for name in output_dir.names():
            folders.setdefault(name.removeprefix("part="), []).append(
                f"{write_id}/{name}"
            )
        return Version(base.number + 1, folders, base.progress)

    def stage_merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> Version:
        """Stage a version that replaces the partitions affected by ``df`` with ``merge_fn(existing_df, df)``."""
        should_cache = self._is_partitioned and not self.is_empty()
        with cached(df) if should_cache else nullcontext():
            affected_partitions = self.partitions_of(df)
            return self.stage(
                merge_fn(self.read(affected_partitions), df), affected_partitions
            )

    def stage_upsert(self, df: DataFrame, key: Sequence[str]) -> Version:
        """Stage an :meth:`upsert` so the new version can be inspected before it is committed."""
        return self.stage_merge(df, partial(upserted, key=key))

    def publish(
        self, version: Version, progress: Mapping[str, int] | None = None
    ) -> None:
        """Commit a staged version. Fails if the table has changed since the version was staged.

        ``progress`` is stored in the same commit, so a writer can always tell what it has already applied.
        """
        version = replace(version, progress={**version.progress, **(progress or {})})
        temp_file = self._root / f"commits/_{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(asdict(version)))
        temp_file.move_to(self._commit_file(version.number))
        self._known = version

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without rewriting existing data."""
        self.publish(self.stage(df))

    def overwrite(self, df: DataFrame) -> None:
        """Replace the entire table with ``df``."""
        self.publish(self.stage(df, self.current().folders))

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows with new keys and update rows with existing keys. No rows are deleted."""
        self.publish(self.stage_upsert(df, key))

    def unused_folders(self) -> list[str]:
        """List directories left by old or uncommitted versions, for a retention job. Does not delete them."""
        active_folders = {
            folder for folders in self.current().folders.values() for folder in folders
        }
        data_dir = self._root / "data"
        all_folders = (
            f"{write_id}/{name}"
            for write_id in data_dir.names()
            for name in (data_dir / write_id).names()
        )
        return [
            f"{data_dir.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _commit_file(self, version_number: int) -> Location:
        return self._root / f"commits/{version_number:010d}.json"
