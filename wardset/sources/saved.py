"""Versioned Parquet tables with atomic, idempotent writes.

Each write goes to a new numbered folder of plain Parquet and is committed only once its small
commit file exists. Nothing is overwritten or deleted, so a failed job leaves the previous
version readable, and a DataFrame that was read before a write keeps its snapshot.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from wardset.functions.columns import named, select_columns
from wardset.sources.buckets import BucketSpec
from wardset.sources.filesystem import ScratchFolder, SharedPath
from wardset.sources.tables import MissingTableError
from wardset.sources.workspace import resolve_output_folder

# Maximum number of part folders in a table before the newest are compacted into one.
MAX_PARTS = 16

_COMMIT_FILE = "_finished.json"

# By default Parquet buffers 100 rows before it checks their size, too many for decoded X-rays.
WRITE_OPTIONS = {"parquet.page.size.row.check.min": "1"}

# Used unless the session sets a codec. Snappy only compresses repeats, which are rare in vectors.
_CODEC = "zstd"


class VersionLog:
    """A log of numbered version folders, each committed by a JSON record. Single writer only."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = SharedPath(spark, folder)

    def names(self) -> Iterator[str]:
        """Return all version names, committed or not, newest first."""
        return self.folder.names_descending("v" + "[0-9]" * 8)

    def next_name(self) -> str:
        latest_version = next(self.names(), "v0")
        return f"v{int(latest_version[1:]) + 1:08d}"

    def finish(self, name: str, commit: dict) -> None:
        content = json.dumps({"version": name, **commit}, indent=1)
        (self.folder / name / _COMMIT_FILE).create(content.encode())

    def record(self, name: str | None = None) -> dict | None:
        """Return the commit record of the named version, or of the latest committed one."""
        for candidate in [name] if name else self.names():
            path = self.folder / candidate / _COMMIT_FILE
            if path.exists():
                return json.loads(path.read_bytes())
        return None

    def superseded(self) -> list[str]:
        """Return the folders older than the latest commit that are not among its ``parts``."""
        commit = self.record() or {"version": "", "parts": []}
        older_versions = [name for name in self.names() if name < commit["version"]]
        return [
            str(self.folder / name)
            for name in older_versions
            if name not in commit["parts"]
        ]


class VersionDiff(NamedTuple):
    """The rows of the parts kept, dropped and added between two versions of a table."""

    kept: DataFrame
    dropped: DataFrame
    added: DataFrame


class SavedTable:
    """A versioned Parquet table stored in a dedicated folder.

    A write may carry an idempotency ``tag``, such as a settings digest or a streaming batch ID.
    The write is skipped if the latest commit has the same tag. Each file is sorted by
    ``sort_by`` to enable data skipping for filters on those columns.

    A table of wide rows can be bucketed with a ``BucketSpec``. Rows added later use the same
    buckets, and produce the fewest files if they are already partitioned by bucket.
    """

    def __init__(self, spark: SparkSession, folder: str, sort_by: Sequence[str] = ()):
        self._spark = spark
        self._sort_by = list(sort_by)
        self._versions = VersionLog(spark, folder)

    @property
    def version(self) -> str | None:
        """The name of the latest committed version, as accepted by ``read``."""
        return (self._versions.record() or {}).get("version")

    @property
    def tag(self) -> str | None:
        """The tag of the latest commit."""
        return (self._versions.record() or {}).get("tag")

    @property
    def parts(self) -> list[str]:
        """The names of the version folders that make up the table, oldest first."""
        return (self._versions.record() or {}).get("parts", [])

    def tag_of(self, version: str) -> str | None:
        return self._versions.record(version)["tag"]

    def buckets(self, version: str | None = None) -> BucketSpec | None:
        """Return the bucket spec, if any, of the given version (default: latest)."""
        layout = (self._versions.record(version) or {}).get("buckets")
        return layout and BucketSpec(*layout)

    def exists(self) -> bool:
        return self.version is not None

    def has_tag(self, tag: str | None) -> bool:
        return tag is not None and self.tag == tag

    def read(self, version: str | None = None) -> DataFrame:
        """Read the table as of the given version (default: latest)."""
        commit = self._versions.record(version)
        if commit is None:
            raise MissingTableError(f"{self._versions.folder} holds no finished table")
        return self._read_parts(commit, commit["parts"])

    def read_in_buckets(self, version: str | None = None) -> DataFrame:
        """Like ``read``, but load a bucketed table through the catalog to enable bucketed joins.

        Superseded rows are then dropped within each bucket, without a shuffle.
        """
        if not self.buckets(version):
            return self.read(version)
        commit = self._versions.record(version)
        return self._read_parts(commit, commit["parts"], in_buckets=True)

    def difference(self, version: str) -> VersionDiff:
        """Return the part-level diff since ``version``. An upsert counts as replacing all parts."""
        old_commit = self._versions.record(version)
        new_commit = self._versions.record()
        common_parts = [
            part for part in old_commit["parts"] if part in new_commit["parts"]
        ]
        if (old_commit["key"] or new_commit["key"]) and old_commit[
            "parts"
        ] != new_commit["parts"]:
            common_parts = []

        def read_rows(commit: dict, parts: list[str]) -> DataFrame:
            df = self._read_parts(commit, parts or commit["parts"][-1:])
            return df if parts else df.limit(0)

        diff_dfs = (
            read_rows(c, c["parts"][len(common_parts) :])
            for c in (old_commit, new_commit)
        )
        return VersionDiff(read_rows(new_commit, common_parts), *diff_dfs)

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), tag: str | None = None
    ) -> None:
        """Replace the table's contents with ``df``. A partitioned table can only be replaced."""
        if not self.has_tag(tag):
            self._write(df, [], [], tag, None, partition_by)

    def rewrite(
        self, df: DataFrame, tag: str | None, buckets: BucketSpec | None = None
    ) -> None:
        """Like ``replace``, but write even if the latest commit has the same tag."""
        self._write(df, [], [], tag, buckets)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append the rows of ``df``."""
        self.upsert(df, [], tag)

    def extend(self, df: DataFrame, tag: str, after: str) -> bool:
        """Replace the parts that follow ``after`` with ``df``, without rewriting existing rows.

        Return False without writing if the schemas differ or that version is keyed or partitioned.
        """
        commit = self._versions.record(after)
        base_df = self.read(after)
        if (
            dict(df.dtypes) != dict(base_df.dtypes)
            or commit["key"]
            or commit["partition_by"]
        ):
            return False
        self._write(
            _conform_to_schema(df, base_df.schema),
            commit["parts"],
            [],
            tag,
            self.buckets(after),
        )
        return True

    def revert(self, part: str) -> None:
        """Roll back the table's rows and tag to the commit that added ``part``."""
        name = self._versions.next_name()
        self._versions.finish(name, self._versions.record(part) | {"version": name})

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        tag: str | None = None,
        skip_empty: bool = False,
    ) -> None:
        """Upsert the rows of ``df`` on ``key``, which must be unique and non-null in ``df``.

        Only the new rows are written; they are merged on read. With ``skip_empty``, an empty
        ``df`` creates no version, and ``df`` is still computed only once.
        """
        if not self.has_tag(tag):
            self.amend(df, key, tag, skip_empty)

    def amend(
        self,
        df: DataFrame,
        key: Sequence[str],
        tag: str | None,
        skip_empty: bool = False,
    ) -> None:
        """Like ``upsert``, but write even if the latest commit has the same tag."""
        commit = self._versions.record()
        parts = commit["parts"] if commit else []
        if commit:
            if commit["partition_by"] or (
                len(parts) > 1 and commit["key"] != list(key)
            ):
                raise ValueError(
                    f"{self._versions.folder} is partitioned or has another key"
                )
            df = _conform_to_schema(df, StructType.fromJson(commit["schema"]))
        parts = self._write(df, parts, key, tag, self.buckets(), skip_empty=skip_empty)
        if len(parts) > MAX_PARTS:
            self._merge_newest(parts, df.schema, key, tag)

    def compact(self) -> int:
        """Compact the newest parts, which ``extend`` accumulates, and return the new part count.

        The rows and the tag are unchanged. Tables with at most two parts are not compacted, nor
        is any part larger than all newer parts combined.
        """
        commit = self._versions.record()
        parts, key = commit["parts"], commit["key"]
        if len(parts) > 2:
            parts = self._merge_newest(
                parts, StructType.fromJson(commit["schema"]), key, self.tag
            )
        return len(parts)

    def superseded(self) -> list[str]:
        """Return the folders the table no longer references, for a retention policy to remove."""
        return self._versions.superseded()

    def _merge_newest(
        self, parts: list[str], schema: StructType, key: Sequence[str], tag: str | None
    ) -> list[str]:
        num_kept = self._parts_to_keep(parts)
        buckets = self.buckets()
        merged_df = self._combine(parts[num_kept:], schema, key)
        merged_df = (
            buckets.arrange(merged_df) if buckets else merged_df.hint("rebalance")
        )
        return self._write(merged_df, parts[:num_kept], key, tag, buckets)

    def _write(
        self,
        df: DataFrame,
        existing_parts: list[str],
        key: Sequence[str],
        tag: str | None,
        buckets: BucketSpec | None,
        partition_by: Sequence[str] = (),
        skip_empty: bool = False,
    ) -> list[str]:
        """Commit ``df`` as a new part after ``existing_parts``, and return all parts."""
        name = self._versions.next_name()
        output_df = df.sortWithinPartitions(self._sort_by) if self._sort_by else df
        codec = self._spark.conf.get("spark.sql.parquet.compression.codec", _CODEC)
        writer = output_df.write.options(**WRITE_OPTIONS, compression=codec)

        def write_part(folder: SharedPath) -> None:
            if buckets:
                buckets.write(df.sparkSession, writer, folder)
            else:
                writer.partitionBy(*partition_by).parquet(str(folder))

        if not skip_empty:
            write_part(self._versions.folder / name)
        elif not self._write_unless_empty(write_part, name, df.schema):
            return existing_parts
        parts = [*existing_parts, name]
        metadata = {
            "parts": parts,
            "key": list(key),
            "partition_by": list(partition_by),
        }
        metadata |= {"buckets": buckets, "schema": df.schema.jsonValue()}
        self._versions.finish(name, {**metadata, "tag": tag})
        return parts

    def _write_unless_empty(
        self, write_part: Callable[[SharedPath], None], name: str, schema: StructType
    ) -> bool:
        """Stage the named part, move it into place if non-empty, and return whether it has rows."""
        staging_folder = ScratchFolder(self._versions.folder, "draft")
        try:
            write_part(staging_folder / name)
            if (
                self._spark.read.schema(schema)
                .parquet(str(staging_folder / name))
                .isEmpty()
            ):
                return False
            (staging_folder / name).rename(self._versions.folder / name)
            return True
        finally:
            staging_folder.remove()

    def _read_parts(
        self, commit: dict, parts: list[str], in_buckets: bool = False
    ) -> DataFrame:
        """Read ``parts``. For a bucketed table, superseded rows are always dropped per bucket."""
        schema = StructType.fromJson(commit["schema"])
        key = commit["key"]
        needs_dedup = key and len(parts) > 1
        if not (commit.get("buckets") and (in_buckets or needs_dedup)):
            return self._combine(parts, schema, key)
        df = BucketSpec(*commit["buckets"]).read(
            self._spark, self._versions.folder, parts, schema
        )
        return _conform_to_schema(
            _drop_superseded_rows(df, key) if needs_dedup else df, schema
        )

    def _combine(
        self, parts: list[str], schema: StructType, key: Sequence[str]
    ) -> DataFrame:
        paths = [str(self._versions.folder / part) for part in parts]
        reader = self._spark.read.schema(schema)
        if key and len(paths) > 1:
            base_df, *change_dfs = (reader.parquet(path) for path in paths)
            df = _apply_changes(base_df, change_dfs, list(key))
        else:
            df = reader.parquet(*paths)
        return select_columns(df, schema.names)

    def _parts_to_keep(self, parts: list[str]) -> int:
        """Return how many of the oldest parts to exclude from compaction.

        Parts larger than all newer parts combined are kept, so large parts are rarely rewritten.
        """
        sizes = [(self._versions.folder / part).size() for part in parts]
        num_kept = len(parts) - 2
        while num_kept and sizes[num_kept - 1] <= sum(sizes[num_kept:]):
            num_kept -= 1
        return num_kept


def save_table(
    df: DataFrame, output: str | None, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Save ``df`` as the table in ``output``, or in a new folder, and read it back."""
    table = SavedTable(
        df.sparkSession, resolve_output_folder(df.sparkSession, output, label)
    )
    table.replace(df, partition_by)
    return table.read()


def materialize_table(
    table: SavedTable,
    compute: Callable[[], DataFrame],
    settings: dict,
    is_current: Callable[[], bool] = lambda: True,
    buckets: Callable[[], BucketSpec | None] = lambda: None,
) -> bool:
    """Save ``compute()`` unless ``table`` can be reused, and return whether it was reused.

    The table is reused if it was committed with the same settings and passes ``is_current``, a
    check for staleness that settings cannot capture. ``buckets`` is called after ``compute`` to
    get the bucket spec for the write.
    """
    tag = settings_tag(settings)
    can_reuse = table.has_tag(tag) and is_current()
    if not can_reuse:
        table.rewrite(compute(), tag, buckets())
    return can_reuse


def settings_tag(settings: dict) -> str:
    """Return the tag that ``materialize_table`` uses for a table built with these settings."""
    return json.dumps(settings, sort_keys=True)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` against ``schema``, and apply the schema's column order and metadata."""
    expected = {field.name: field.dataType.simpleString() for field in schema}
    if dict(df.dtypes) != expected:
        raise ValueError(
            f"The saved table has the columns {expected}, not {dict(df.dtypes)}"
        )
    return df.select(
        *(named(f.name).alias(f.name, metadata=f.metadata) for f in schema)
    )


def _drop_superseded_rows(files: DataFrame, key: list[str]) -> DataFrame:
    """Drop the rows of a multi-part file scan whose key also appears in a later part."""
    df = files.withColumn("_part", expr("split_part(_metadata.file_path, '/', -2)"))
    later_df = df.select(
        *(named(name).alias(f"_later{name}") for name in [*key, "_part"])
    )
    join_conditions = [named(name) == named(f"_later{name}") for name in key]
    join_conditions.append(col("_part") < col("_later_part"))
    return df.join(later_df.hint("shuffle_hash"), join_conditions, "left_anti").drop(
        "_part"
    )


def _apply_changes(
    base_df: DataFrame, change_dfs: list[DataFrame], key: list[str]
) -> DataFrame:
    """Upsert ``change_dfs`` into ``base_df``, keeping the latest row for each key.

    Only the changes are aggregated; ``base_df`` goes through a single anti join.
    """
    numbered_dfs = (df.withColumn("_order", lit(i)) for i, df in enumerate(change_dfs))
    all_changes_df = reduce(DataFrame.unionByName, numbered_dfs)
    if len(change_dfs) == 1:
        latest_df = change_dfs[0]
    else:
        latest_row = max_by(struct(*map(named, base_df.columns)), "_order")
        latest_df = (
            all_changes_df.groupBy(*key).agg(latest_row.alias("_row")).select("_row.*")
        )
    return base_df.join(all_changes_df.select(*key), key, "left_anti").unionByName(
        latest_df
    )
