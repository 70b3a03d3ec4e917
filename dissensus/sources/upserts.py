"""A Parquet table with one row per key, updated by atomic, idempotent batch upserts."""

import json
from collections import deque
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dissensus.operators.joins import semi_join
from dissensus.operators.ranking import get_top_n_per_group
from dissensus.session import create_small_dataframe
from dissensus.sources import filesystem

# A bucket's directories as (version, compaction level) pairs, oldest first.
Folders = list[tuple[int, int]]


class UpsertTable:
    """A snapshot of the table at a path, taken on open and advanced by batches applied through this instance.

    Rows are bucketed by a hash of the first key column. The bucket count is the number of shuffle partitions
    when the table was created. Each batch writes a `version=<n>/bucket=<b>` directory per affected bucket and a
    manifest of all live directories. A version is committed only once its marker file exists, so an interrupted
    write leaves the table unchanged. A bucket's newest directories are compacted once `merge_every` of them share
    a compaction level, which limits write amplification. The table tracks the last `remembered` batch IDs, or
    all of them if it is None.

    Concurrent writers are not supported. A writer deletes its own files once they have been superseded for
    `grace` versions, which gives readers time to finish. `superseded_folders` lists what else can be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        merge_every: int = 8,
        remembered: int | None = None,
        grace: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.merge_every = merge_every
        self.grace = grace
        markers = filesystem.list_names(spark, f"{path}/_applied")
        self.version = max(map(int, markers), default=0)
        state = (
            json.loads(filesystem.read_bytes(spark, self._state_file(self.version)))
            if markers
            else {}
        )
        self.buckets = state.get("buckets") or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.deliveries = deque(state.get("deliveries", ()), remembered)
        self._live: dict[int, Folders] = {
            int(bucket): folders for bucket, folders in state.get("live", {}).items()
        }
        self._last_needed: dict[str, int] = {}

    def apply(self, batch_id: str, updates_df: DataFrame) -> bool:
        """Upsert rows by key. Return True if the batch was committed, or False if it had already been applied."""
        if batch_id in self.deliveries:
            return False
        version = self.version + 1
        to_compact = self._due_for_merging()
        df = updates_df.select(*self.schema.names)
        if to_compact:
            df = self._latest(
                self._scan(to_compact).unionByName(
                    df.withColumn("version", F.lit(version))
                )
            )
        bucketed_df = df.withColumn("bucket", self._bucket()).repartitionById(
            self.buckets, "bucket"
        )
        writer = bucketed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("bucket").parquet(self._folder(version))

        live = {
            bucket: folders[: len(folders) - len(to_compact.get(bucket, ()))]
            for bucket, folders in self._live.items()
        }
        written_buckets = self._buckets_of(version)
        for bucket in written_buckets:
            live.setdefault(bucket, []).append(
                (version, to_compact[bucket][0][1] + 1 if bucket in to_compact else 0)
            )
        batch_ids = deque([*self.deliveries, batch_id], self.deliveries.maxlen)
        state = {"buckets": self.buckets, "deliveries": list(batch_ids), "live": live}
        filesystem.write_bytes(
            self.spark, self._state_file(version), json.dumps(state).encode()
        )
        filesystem.write_bytes(self.spark, self._marker(version), b"")
        self.version, self.deliveries, self._live = version, batch_ids, live
        self._retire(
            [
                self._marker(version),
                self._folder(version),
                *(self._folder(version, b) for b in written_buckets),
            ]
        )
        return True

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows.

        If given, `keys_df` holds values of the first key column, used to prune buckets and filter rows.
        """
        live = self._live
        if keys_df is not None:
            matching_buckets = {
                bucket
                for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
            }
            live = {
                bucket: folders
                for bucket, folders in live.items()
                if bucket in matching_buckets
            }
        df = (
            self._scan(live)
            if keys_df is None
            else semi_join(self._scan(live), keys_df, spread_by=self.key[-1])
        )
        return (
            self._latest(df)
            if any(len(folders) > 1 for folders in live.values())
            else df.drop("version")
        )

    def superseded_folders(self) -> list[str]:
        """List the directories that the current snapshot no longer references, for retention cleanup."""
        stored_paths = (
            self._folder(version, bucket)
            for version in self._numbered(self.path, "version")
            for bucket in self._buckets_of(version)
            if version <= self.version
        )
        return sorted(set(stored_paths) - set(self._paths(self._live)))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), F.lit(self.buckets)).cast("int")

    def _folder(self, version: int, bucket: int | None = None) -> str:
        return f"{self.path}/version={version}" + (
            "" if bucket is None else f"/bucket={bucket}"
        )

    def _state_file(self, version: int) -> str:
        return f"{self._folder(version)}/_state.json"

    def _marker(self, version: int) -> str:
        return f"{self.path}/_applied/{version:09d}"

    def _numbered(self, folder: str, partition_col: str) -> list[int]:
        names = filesystem.list_names(self.spark, folder)
        return [
            int(name.removeprefix(f"{partition_col}="))
            for name in names
            if name.startswith(f"{partition_col}=")
        ]

    def _buckets_of(self, version: int) -> list[int]:
        return self._numbered(self._folder(version), "bucket")

    def _paths(self, live: dict[int, Folders]) -> list[str]:
        return [
            self._folder(version, bucket)
            for bucket, folders in live.items()
            for version, _ in folders
        ]

    def _due_for_merging(self) -> dict[int, Folders]:
        threshold = self.merge_every
        candidates = {
            bucket: folders[-threshold:]
            for bucket, folders in self._live.items()
            if len(folders) >= threshold
        }
        return {
            bucket: folders
            for bucket, folders in candidates.items()
            if len({level for _, level in folders}) == 1
        }

    def _scan(self, live: dict[int, Folders]) -> DataFrame:
        schema = StructType(list(self.schema)).add("version", "integer")
        if not live:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*self._paths(live))
            .drop("bucket")
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_top_n_per_group(
            df, self.key, [F.desc("version")], 1, rank="_age"
        ).select(*self.schema.names)

    def _retire(self, new_paths: Iterable[str]) -> None:
        version_paths = {
            self._folder(version)
            for folders in self._live.values()
            for version, _ in folders
        }
        referenced_paths = self._last_needed.keys() & version_paths.union(
            self._paths(self._live)
        )
        self._last_needed |= dict.fromkeys(
            [*referenced_paths, *new_paths], self.version
        )
        for path in [
            path
            for path, version in self._last_needed.items()
            if version + self.grace < self.version
        ]:
            filesystem.remove(self.spark, path)
            del self._last_needed[path]
