"""An image store bucketed by path, so that fetching files never shuffles their content.

Joining requested paths to an unbucketed table either broadcasts the paths, which only scales to a
few million, or shuffles the files. Here the files are hash-bucketed by path, so only the requested
paths are shuffled. They form the build side of a shuffle hash join against each bucket.
"""

import math
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from wardset.sources.image_store import FileTransform, ImageTable
from wardset.sources.saved import WRITE_OPTIONS, VersionLog
from wardset.sources.sizes import estimated_bytes
from wardset.sources.tables import MissingTableError
from wardset.sources.workspace import temporary_table

BUCKETS_PREFIX = "buckets:"

# Target bucket size. One task reads each bucket, so this is also the typical task input size.
BUCKET_BYTES = 256 << 20

_SCHEMA = "path string, content binary, modified_at timestamp_ntz, part int, is_withdrawn boolean"


@dataclass(frozen=True)
class BucketedImageStore:
    """An image store in ``folder``. As in ``SavedTable``, new parts are visible once committed.

    Spark only reads bucketing metadata from a catalog, so each read or write creates an external
    table and drops it immediately afterwards. All state is stored in the folder.
    """

    spark: SparkSession
    folder: str

    def update(self, files: DataFrame, buckets: int | None = None) -> None:
        """Upsert new or changed files, given as ``path``, ``content`` and ``modified_at`` columns.

        ``files`` must have one row per path. A file has changed if its ``modified_at`` differs, and
        then supersedes its previous version. Only new and changed files are shuffled, once. The
        first update sets the number of ``buckets``, by default based on the size of ``files``.
        """
        version_log = VersionLog(self.spark, self.folder)
        if manifest := version_log.record():
            existing = self.files().select("path", struct("modified_at").alias("time"))
            incoming = files.select(
                "path", "modified_at", struct("modified_at").alias("time")
            )
            changed = incoming.join(existing, existing.columns, "left_anti").drop(
                "time"
            )
            with temporary_table(changed, self.spark) as changed:
                if not changed.isEmpty():
                    self._write(
                        ImageTable(files).fetch(changed),
                        manifest["parts"],
                        manifest["buckets"],
                    )
        else:
            self._write(files, [], buckets or self._buckets_for(files))

    def withdraw(self, paths: DataFrame) -> None:
        """Soft-delete the file at each ``path`` until an update re-adds it; ignore unknown paths.

        Only a tombstone is written. The content remains until ``compact`` has made its part
        ``superseded`` and the store's owner has deleted that part.
        """
        manifest = self._record()
        existing = self.files().select("path").join(paths, "path", "left_semi")
        with temporary_table(existing, self.spark) as existing:
            if not existing.isEmpty():
                tombstones = existing.selectExpr(
                    "path", "binary(NULL) AS content", "NULL AS modified_at"
                )
                self._write(
                    tombstones, manifest["parts"], manifest["buckets"], withdraw=True
                )

    def mirror(self, files: DataFrame, buckets: int | None = None) -> None:
        """Upsert ``files``, then soft-delete every stored file that is missing from ``files``."""
        self.update(files, buckets)
        self.withdraw(self.files().select("path").join(files, "path", "left_anti"))

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite the store as one part, dropping superseded and soft-deleted files.

        Unless ``buckets`` is given, the bucket count doubles until the average size is at most
        ``BUCKET_BYTES``. If the new count is a multiple of the old one, each task splits the bucket
        it reads, avoiding a shuffle. This is a no-op for a single part with the target count.
        """
        manifest = self._record()
        buckets = buckets or self._buckets_to_grow_to(manifest)
        if len(manifest["parts"]) > 1 or buckets != manifest["buckets"]:
            self._write(
                self.files(), [], buckets, shuffle=buckets % manifest["buckets"] != 0
            )

    def superseded(self) -> list[str]:
        """List the folders that the store no longer reads, for a retention policy to remove."""
        return VersionLog(self.spark, self.folder).superseded()

    def files(self) -> DataFrame:
        """Return ``path``, ``content`` and ``modified_at`` for the latest version of each file."""
        manifest = self._record()
        name = _generate_table_name()
        location = f"{self.folder}/{{{','.join(manifest['parts'])}}}"
        layout = f"CLUSTERED BY (path) INTO {manifest['buckets']} BUCKETS LOCATION {_quote_sql_string(location)}"
        self.spark.sql(f"CREATE TABLE {name} ({_SCHEMA}) USING parquet {layout}")
        try:
            files = self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")
        if len(manifest["parts"]) > 1:
            latest_parts = files.groupBy("path").agg(F.max("part").alias("newest"))
            # Use >= because an equality would become a second join key, which is not bucketed.
            files = files.join(latest_parts.hint("shuffle_hash"), "path").where(
                "part >= newest"
            )
            files = files.where("is_withdrawn IS NOT TRUE")
        return files.select("path", "content", "modified_at")

    def fetch(self, images: DataFrame) -> DataFrame:
        requested = images.repartition(self._record()["buckets"], "path").hint(
            "shuffle_hash"
        )
        joined = requested.join(self.files().select("path", "content"), "path", "left")
        return joined.select(*images.columns, "content")

    def process(self, images: DataFrame, step: FileTransform) -> DataFrame:
        return step(self.fetch(images))

    def _record(self) -> dict:
        manifest = VersionLog(self.spark, self.folder).record()
        if manifest is None or "buckets" not in manifest:
            raise MissingTableError(f"{self.folder} holds no finished image buckets")
        return manifest

    def _buckets_for(self, files: DataFrame) -> int:
        buckets = math.ceil(estimated_bytes(files) / BUCKET_BYTES)
        return min(
            max(buckets, self.spark.sparkContext.defaultParallelism),
            self._most_buckets(),
        )

    def _buckets_to_grow_to(self, manifest: dict) -> int:
        folder = VersionLog(self.spark, self.folder).folder
        buckets = manifest["buckets"]
        total_bytes = sum((folder / part).size() for part in manifest["parts"])
        while (
            total_bytes > buckets * BUCKET_BYTES and 2 * buckets <= self._most_buckets()
        ):
            buckets *= 2
        return buckets

    def _most_buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))

    def _write(
        self,
        files: DataFrame,
        existing_parts: list[str],
        buckets: int,
        withdraw: bool = False,
        shuffle: bool = True,
    ) -> None:
        version_log = VersionLog(self.spark, self.folder)
        name = _generate_table_name()
        part = version_log.next_name()
        modified_at = col("modified_at").cast("timestamp_ntz")
        part_index = lit(len(existing_parts))
        rows = files.select("path", "content", modified_at, part_index.alias("part"))
        rows = rows.withColumn("is_withdrawn", lit(withdraw))
        if shuffle:
            # Partitions and buckets use the same hash, so each bucket gets one file.
            rows = rows.repartition(buckets, "path")
        writer = rows.write.bucketBy(buckets, "path")
        writer.saveAsTable(
            name, "parquet", path=str(version_log.folder / part), **WRITE_OPTIONS
        )
        self.spark.sql(f"DROP TABLE {name}")
        version_log.finish(part, {"parts": [*existing_parts, part], "buckets": buckets})


def _generate_table_name() -> str:
    return f"wardset_images_{uuid4().hex}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
