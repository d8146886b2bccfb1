"""A versioned Parquet table that replaces partitions by writing new versions instead of overwriting them."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from trunkwatch.sources import files

_RETAINED_VERSIONS = 2


class VersionedTable:
    """A table stored as ``path/version=<n>/<partition_by>=<value>/``. Reads use each partition's latest version.

    Commits are atomic and idempotent, so readers never see a partial update and replaying a
    micro-batch after a failure is a no-op. Without ``partition_by``, each version is a full
    snapshot of the table. Concurrent writers are not supported.

    A writer deletes only the outdated versions that it wrote itself. Versions from earlier runs are
    retained; :meth:`outdated` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._writer = files.AtomicFolderWriter(spark, path)
        self.partition_by = partition_by

    def latest_version(self) -> int:
        """Return the latest version number, or -1 if the table has never been written."""
        return max(self._versions(), default=-1)

    def partitions(self) -> list[str]:
        """Return the values of all partitions ever written, as strings."""
        return sorted(
            partition_dir.partition("=")[2]
            for partition_dir in self._versions_by_partition()
        )

    def read(
        self, partitions: Iterable[object] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions at their latest version, or their latest version below ``before``."""
        selected_dirs = None if partitions is None else self._folder_names(partitions)
        paths = []
        for partition_dir, versions in self._versions_by_partition().items():
            visible_versions = [
                version for version in versions if before is None or version < before
            ]
            if visible_versions and (
                selected_dirs is None or partition_dir in selected_dirs
            ):
                paths.append(self._folder(visible_versions[-1], partition_dir))
        return self._spark.read.schema(self._schema).parquet(*paths)

    def commit(
        self, version: int, df: DataFrame, replacing: Iterable[object] = ()
    ) -> None:
        """Replace the partitions present in ``df``, and truncate any others listed in ``replacing``."""
        writer = df.write.format("parquet")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        self._writer.write_once(
            f"version={version}", writer, tuple(self._folder_names(replacing))
        )
        for outdated_version in self.outdated():
            self._writer.discard_if_own(f"version={outdated_version}")

    def outdated(self) -> list[int]:
        """Return the versions that are no longer needed by readers or for recovery after a restart."""
        partition_versions = self._versions_by_partition().values()
        retained_versions = {
            version
            for versions in partition_versions
            for version in versions[-_RETAINED_VERSIONS:]
        }
        return [
            version
            for version in self._versions()[:-1]
            if version not in retained_versions
        ]

    def _versions(self) -> list[int]:
        return sorted(
            int(path.rpartition("=")[2])
            for path in files.glob(self._spark, f"{self._path}/version=*")
        )

    def _folder(self, version: int, partition_dir: str) -> str:
        return f"{self._path}/version={version}/{partition_dir}"

    def _folder_names(self, partitions: Iterable[object]) -> set[str]:
        return {f"{self.partition_by}={value}" for value in partitions}

    def _versions_by_partition(self) -> dict[str, list[int]]:
        partition_versions = defaultdict(list)
        for path in files.glob(
            self._spark,
            f"{self._path}/version=*" + ("/*=*" if self.partition_by else ""),
        ):
            version, _, partition_dir = path.rpartition("/version=")[2].partition("/")
            if partition_dir and not partition_dir.startswith(f"{self.partition_by}="):
                raise ValueError(
                    f"{self._path} is split by {partition_dir.partition('=')[0]}, not by {self.partition_by}"
                )
            partition_versions[partition_dir].append(int(version))
        return {
            partition_dir: sorted(versions)
            for partition_dir, versions in partition_versions.items()
        }
