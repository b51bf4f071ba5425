"""Partitioned Parquet tables with explicit schemas."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadstead.errors import MissingDatasetError
from roadstead.frames import with_columns, create_small_df, union_by_name
from roadstead.operators.joins import LookupTable
from roadstead.runtime import materialize
from roadstead.schemas import STRING, project
from roadstead.sources.files import HadoopPath

# Characters that Spark escapes as %XX in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def build_partition_path(**values: object) -> str:
    """Build the Hive-style path for these partition values, relative to the table root."""
    segments = []
    for column, value in values.items():
        text = "" if value is None else str(value)
        escaped = _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", text
        )
        segments.append(f"{column}={escaped or _HIVE_DEFAULT_PARTITION}")
    return "/".join(segments)


def compute_data_version(df: DataFrame) -> str:
    """Hash the input file paths of ``df`` into a version. Every write produces new file names."""
    return hashlib.sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()


@dataclass(frozen=True)
class Table:
    """A single-writer Parquet dataset. ``schema`` includes the partition columns."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    @property
    def location(self) -> HadoopPath:
        """The table's root directory."""
        return HadoopPath(self.spark, self.path)

    def read(self, missing_ok: bool = False) -> DataFrame:
        """Read all rows. A missing table raises an error, or reads as empty with ``missing_ok``.

        A failed overwrite leaves a ``_temporary`` directory behind. This always raises, so that it
        is not mistaken for an empty table.
        """
        if (self.location / "_temporary").exists():
            raise MissingDatasetError(
                f"the dataset at {self.path} is not completely written"
            )
        if self.location.has_content():
            return self._scan([self.path])
        if missing_ok:
            return self._scan([])
        raise MissingDatasetError(f"no dataset at {self.path}")

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partition paths without listing files in other partitions."""
        locations = [self.location / partition for partition in sorted(partitions)]
        return self._scan(
            [location.path for location in locations if location.exists()]
        )

    def validate_files(self) -> None:
        """Validate the stored files' schema, since ``read`` returns nulls for missing columns."""
        data_fields = [
            field for field in self.schema if field.name not in self.partition_by
        ]
        project(self.spark.read.parquet(self.path), StructType(data_fields))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the relative partition paths for the rows in ``df``."""
        partition_rows = df.select(*self.partition_by).distinct().collect()
        return {build_partition_path(**row.asDict()) for row in partition_rows}

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, "static")

    def replace_partitions(self, df: DataFrame, also: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, leaving the others untouched.

        Partition paths listed in ``also`` are overwritten even if ``df`` has no rows for them.
        """
        # Commit any pending upsert first, or a later recovery would overwrite these rows.
        self.recover()
        self._swap_in(df, also)

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        outdated: DataFrame | None = None,
        change_id: str | None = None,
    ) -> None:
        """Upsert ``df`` by ``key_columns``, rewriting only the affected partitions.

        ``outdated`` holds the key and partition columns of additional rows to delete, such as
        those moving to another partition. ``change_id`` is recorded for ``has_applied``.

        Spark replaces partitions one at a time, so a crash mid-write could lose unchanged rows.
        The new content is therefore staged first, allowing ``recover`` to complete the commit.
        Call ``recover`` before reading the stored rows used to compute a change.
        """
        self.recover()
        df = materialize(project(df, self.schema))
        lookup_columns = list(dict.fromkeys([*key_columns, *self.partition_by]))
        change_dfs = [df] if outdated is None else [df, outdated]
        affected_keys = LookupTable.of(
            union_by_name(change_df.select(*lookup_columns) for change_df in change_dfs)
        )
        partitions = self.partitions_of(affected_keys.rows)
        unchanged_df = affected_keys.attach_to(
            self.read_partitions(partitions), key_columns, "left_anti"
        )

        staged_df = unchanged_df.unionByName(df).hint("rebalance", *self.partition_by)
        staged_df.write.mode("overwrite").parquet((self._changes / "staged").path)
        manifest = {"id": change_id or uuid.uuid4().hex, "folders": sorted(partitions)}
        (self._changes / "staged.json").write_json(manifest)
        self.recover()

    def recover(self) -> None:
        """Commit the staged upsert, if one is pending."""
        manifest = (self._changes / "staged.json").read_json()
        if manifest is None or self.has_applied(manifest["id"]):
            return
        staged_df = self.spark.read.schema(self.schema).parquet(
            (self._changes / "staged").path
        )
        self._swap_in(staged_df, also=manifest["folders"])
        self._receipt(manifest["id"]).touch()

    def has_applied(self, change_id: str) -> bool:
        """Return whether the upsert with this ID has been fully committed."""
        return self._receipt(change_id).exists()

    @property
    def _changes(self) -> HadoopPath:
        # Spark's readers skip directories whose names begin with an underscore.
        return self.location / "_changes"

    def _receipt(self, change_id: str) -> HadoopPath:
        return self._changes / "applied" / build_partition_path(change=change_id)

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        if paths != [self.path]:
            reader = reader.option("basePath", self.path)
        # Empty strings share the default partition with nulls and would be read back as null.
        string_columns = [
            name for name in self.partition_by if self.schema[name].dataType == STRING
        ]
        fill_exprs = {name: f"coalesce({name}, '')" for name in string_columns}
        return with_columns(reader.parquet(*paths), **fill_exprs).selectExpr(
            *self.schema.names
        )

    def _swap_in(self, df: DataFrame, also: Collection[str]) -> None:
        existing = {
            partition for partition in also if (self.location / partition).exists()
        }
        partitions_to_clear = existing - self.partitions_of(df) if existing else set()
        self._write(df, "dynamic")
        for partition in sorted(partitions_to_clear):
            empty_df = self._scan([]).drop(*self.partition_by)
            empty_df.write.mode("overwrite").parquet((self.location / partition).path)

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = project(df, self.schema).write.partitionBy(*self.partition_by)
        writer = writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.path, compression="zstd")
