"""A Parquet table with atomic partition overwrite, so readers never see a missing or partially written partition.

Spark's built-in partition overwrite deletes a directory and then moves the new one in; a failure between
the two steps loses the partition. This table writes new rows to a new directory, and a small manifest maps
each partition to its directory. Changes become visible to readers only when the manifest is committed::

    <root>/manifests/00000002.json    {"parts": {"2015-07-20": "data/<id>", ...}, "schema": ...}
    <root>/data/<id>/load_day=2015-07-20/*.parquet
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stormcell.functions.sql import with_columns
from stormcell.sinks.parquet import write_partitioned
from stormcell.sources.filesystem import Location, UniqueFolder
from stormcell.workspace import create_small_df


class VersionedTable:
    """A single-writer table with one partition level per ``name=expression`` in ``split_by``.

    The expressions must produce low-cardinality values (days, hours, hash buckets) of letters, digits and dashes.
    A partition's name is its values joined by slashes; ``part_of`` is the SQL expression for a row's partition name.
    """

    def __init__(self, spark: SparkSession, root: str, **split_by: str) -> None:
        self.spark = spark
        self.root = root
        self.split_by = {
            name: f"string({expr})"
            for name, expr in (split_by or {"part": "'all'"}).items()
        }
        self.part_of = f"concat_ws('/', {', '.join(self.split_by.values())})"
        self._written: list[tuple[str, UniqueFolder]] = []

    @classmethod
    def stored_at(cls, spark: SparkSession, root: str) -> VersionedTable:
        """Open the table at ``root`` using the partition spec from its manifest."""
        return cls(spark, root, **cls(spark, root)._manifest().get("split_by", {}))

    def exists(self) -> bool:
        return self._manifest()["version"] > 0

    def parts(self) -> list[str]:
        """Return the sorted names of the non-empty partitions."""
        return sorted(self._manifest()["parts"])

    def parts_touched_by(self, rows: DataFrame) -> list[str]:
        """Return the sorted names of the partitions that ``rows`` belong to."""
        return sorted(
            row[0] for row in rows.selectExpr(self.part_of).distinct().collect()
        )

    def read(
        self,
        parts: Collection[str] | None = None,
        schema_if_new: StructType | str | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally restricted to the partitions in ``parts``."""
        manifest = self._manifest()
        if manifest["schema"] is None:
            if schema_if_new is None:
                raise FileNotFoundError(f"nothing is stored in {self.root}")
            return create_small_df(self.spark, [], schema_if_new)
        schema = StructType.fromJson(manifest["schema"])
        partition_paths = [
            self._part_folder(data_dir, partition)
            for partition, data_dir in manifest["parts"].items()
            if parts is None or partition in parts
        ]
        if not partition_paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *partition_paths, recursiveFileLookup=True
        )

    def replace(
        self,
        rows: DataFrame,
        parts: Collection[str] | None = None,
        is_gathered: bool = False,
    ) -> None:
        """Atomically overwrite the partitions in ``parts``, or the whole table by default, with ``rows``.

        Set ``is_gathered`` to skip the shuffle when each task already holds rows for only a few partitions.
        """
        manifest = self._manifest()
        target = UniqueFolder(self.spark, f"{self.root}/data")
        data_dir = f"data/{target.name}"
        output_df = with_columns(rows, **self.split_by)
        partitions_per_task = (
            1 if is_gathered else None if parts is None else len(parts)
        )
        write_partitioned(
            output_df, target.path, *self.split_by, n_folders=partitions_per_task
        )
        written_partitions = self._parts_in(data_dir)
        self._written += [(partition, target) for partition in written_partitions]
        unchanged_partitions = {
            partition: old_data_dir
            for partition, old_data_dir in manifest["parts"].items()
            if parts is not None and partition not in parts
        }
        current_partitions = unchanged_partitions | dict.fromkeys(
            written_partitions, data_dir
        )
        self._commit(
            manifest,
            schema=rows.schema.jsonValue(),
            split_by=self.split_by,
            parts=current_partitions,
        )

    def drop(self, parts: Collection[str]) -> None:
        """Atomically drop the partitions in ``parts``, then delete every version of them written by this instance.

        Versions written by other runs are never deleted here; :meth:`superseded_folders` lists them.
        """
        manifest = self._manifest()
        remaining = {
            partition: data_dir
            for partition, data_dir in manifest["parts"].items()
            if partition not in parts
        }
        drop_counts = Counter(manifest.get("dropped")) + Counter(
            manifest["parts"].keys() - remaining.keys()
        )
        self._commit(manifest, parts=remaining, dropped=drop_counts)
        for partition, data_dir in self._written:
            if partition in parts:
                data_dir.remove(self._levels(partition))
        self._written = [
            (partition, data_dir)
            for partition, data_dir in self._written
            if partition not in parts
        ]

    def times_dropped(self) -> dict[str, int]:
        """Return the drop count of each partition that :meth:`drop` has removed at least once."""
        return self._manifest().get("dropped", {})

    def superseded_folders(self, parts: Collection[str] | None = None) -> list[str]:
        """List unreferenced partition directories, optionally only for ``parts``. A retention job may delete them."""
        current_partitions = self._manifest()["parts"]
        data_dirs = [
            f"data/{name}"
            for name in Location(self.spark, f"{self.root}/data").child_names()
        ]
        return [
            self._part_folder(data_dir, partition)
            for data_dir in data_dirs
            for partition in self._parts_in(data_dir)
            if current_partitions.get(partition) != data_dir
            and (parts is None or partition in parts)
        ]

    def _commit(self, manifest: dict[str, Any], **changes: Any) -> None:
        new_manifest = manifest | changes | {"version": manifest["version"] + 1}
        temp_file = Location(
            self.spark, f"{self.root}/manifests/_draft-{uuid.uuid4().hex}.json"
        )
        temp_file.write_text(json.dumps(new_manifest))
        temp_file.move_to(self._manifest_file(new_manifest["version"]))

    def _levels(self, partition: str) -> str:
        return "/".join(
            f"{column}={value}"
            for column, value in zip(self.split_by, partition.split("/"))
        )

    def _part_folder(self, data_dir: str, partition: str) -> str:
        return f"{self.root}/{data_dir}/{self._levels(partition)}"

    def _parts_in(self, data_dir: str) -> list[str]:
        first_column, *subpartition_columns = self.split_by
        partitions = Location(self.spark, f"{self.root}/{data_dir}").partition_values(
            first_column
        )
        for column in subpartition_columns:
            partitions = [
                f"{partition}/{value}"
                for partition in partitions
                for value in Location(
                    self.spark, self._part_folder(data_dir, partition)
                ).partition_values(column)
            ]
        return partitions

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/manifests/{version:08d}.json")

    def _manifest(self) -> dict[str, Any]:
        """Load the latest manifest. Versions are contiguous, so exponential search avoids listing thousands of files."""
        upper_bound = 1
        while self._manifest_file(upper_bound).exists():
            upper_bound *= 2
        latest_version = bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._manifest_file(n).exists(),
        )
        if latest_version == 0:
            return {"version": 0, "schema": None, "parts": {}}
        return json.loads(self._manifest_file(latest_version).read_text())
