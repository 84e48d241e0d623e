"""Image stores backed by a table with one row per file, or by a nested folder of files."""

import logging
import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.types import BinaryType, StructField, StructType

from wardset.operators.bloom import BloomFilter
from wardset.sources.buckets import BucketSpec
from wardset.sources.filesystem import SharedPath
from wardset.sources.sizes import estimated_bytes, repartition_if_small, will_broadcast

log = logging.getLogger(__name__)

# Keep Arrow batches small, because a single file can be many megabytes.
_FILES_PER_BATCH = 64

FileTransform = Callable[[DataFrame], DataFrame]


class ImageStore(Protocol):
    def fetch(self, images: DataFrame) -> DataFrame:
        """Add a ``content`` column with the bytes at each ``path``, or null for a missing file."""

    def process(self, images: DataFrame, transform: FileTransform) -> DataFrame:
        """Return the equivalent of ``transform(fetch(images))``.

        The transform must reduce the size of ``content`` and propagate nulls. To avoid shuffling
        file contents, a store may also apply it to a few files that were not requested.
        """


@dataclass(frozen=True)
class ImageTable:
    """An image store backed by a table of ``path`` and ``content``, with one row per path."""

    files: DataFrame

    def fetch(self, images: DataFrame) -> DataFrame:
        # A left join would shuffle the contents of every file. An inner join lets Spark filter
        # the files without a shuffle whenever the requested paths are small enough to broadcast.
        files = self.files if will_broadcast(images) else self._likely_files(images)
        matched = images.join(files.select("path", "content"), "path")
        unmatched = images.join(files.select("path"), "path", "left_anti")
        fetched = matched.unionByName(unmatched, allowMissingColumns=True)
        return repartition_if_small(
            fetched.select(*images.columns, "content"), like=self.files
        )

    def process(self, images: DataFrame, transform: FileTransform) -> DataFrame:
        if will_broadcast(images):
            return transform(self.fetch(images))
        results = transform(
            repartition_if_small(self._likely_files(images), like=self.files)
        )
        added_columns = results.drop("path").columns
        return images.join(results, "path", "left").select(
            *images.columns, *added_columns
        )

    def fetch_into(
        self, buckets: BucketSpec, images: DataFrame, key_expr: Column
    ) -> DataFrame:
        """Like ``fetch``, but partition by ``buckets``, shuffling the requested files only once.

        ``key_expr`` must derive the bucket key of each row of ``images`` from its ``path``.
        """
        files = self._likely_files(images).select(
            key_expr.alias(buckets.key), "path", "content"
        )
        # Rename after the shuffle: joining two bare shuffles would use the session's partition count.
        files = buckets.arrange(files).toDF("_key", "_path", "content")
        # An equality predicate would make the path a join key, and Spark would reshuffle both sides.
        conditions = [
            col(buckets.key) == col("_key"),
            expr("path <= _path AND path >= _path"),
        ]
        joined = (
            buckets.arrange(images).hint("shuffle_hash").join(files, conditions, "left")
        )
        return joined.select(*images.columns, "content")

    def mean_file_bytes(self) -> float:
        """Estimate the mean stored size of a file without reading any file contents."""
        return estimated_bytes(self.files) / max(self.files.count(), 1)

    def _likely_files(self, images: DataFrame) -> DataFrame:
        """Bloom-filter the scan down to the requested files, plus a few false positives."""
        bloom_filter = BloomFilter(images, xxhash64("path"))
        if bloom_filter.is_crowded:
            log.warning(
                "Too many paths to pick their files well; use the store of bucket_images"
            )
        return bloom_filter.thin(self.files.select("path", "content"), xxhash64("path"))


@dataclass(frozen=True)
class ImageFolder:
    """An image store backed by files under ``root`` on a shared mount, HDFS or an object store.

    Tasks open only the paths they are given. This avoids the directory listing that a file source
    would run on a single machine before reading anything.
    """

    root: str

    def fetch(self, images: DataFrame) -> DataFrame:
        root = _resolve_uri(images.sparkSession, self.root)
        filesystem, base = _open_folder(root)
        if filesystem.get_file_info(base).type != fs.FileType.Directory:
            raise FileNotFoundError(f"The image folder {self.root} does not exist")

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, base = _open_folder(root)
            for batch in batches:
                for start in range(0, batch.num_rows, _FILES_PER_BATCH):
                    chunk = batch.slice(start, _FILES_PER_BATCH)
                    content = [
                        _read_file(filesystem, base, p)
                        for p in chunk["path"].to_pylist()
                    ]
                    yield chunk.append_column("content", pa.array(content, pa.binary()))

        schema = StructType([*images.schema, StructField("content", BinaryType())])
        # Repartition explicitly: paths are tiny, so the input size does not reflect the read cost.
        cores = images.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            cores, int(images.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return images.repartition(num_partitions).mapInArrow(read_partition, schema)

    def process(self, images: DataFrame, transform: FileTransform) -> DataFrame:
        return transform(self.fetch(images))

    def write(self, files: DataFrame) -> int:
        """Write each row's ``content`` to its ``path`` and return the number of files written."""
        root = _resolve_uri(files.sparkSession, self.root)
        filesystem, base = _open_folder(root)
        filesystem.create_dir(base)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, base = _open_folder(root)
            for batch in batches:
                for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                    _write_file(filesystem, base, path, content.as_buffer())
                yield pa.record_batch({"files": [batch.num_rows]})

        counts = repartition_if_small(files.select("path", "content")).mapInArrow(
            write_partition, "files long"
        )
        return counts.agg(F.sum("files")).first()[0] or 0


def _resolve_uri(spark: SparkSession, root: str) -> str:
    """Qualify a path without a scheme as Spark does, so that tasks do not treat it as local."""
    return str(root) if "://" in str(root) else SharedPath(spark, root).uri()


def _open_folder(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def _is_below_root(path: str | None) -> bool:
    return (
        bool(path) and "\0" not in path and not {"", ".", ".."} & set(path.split("/"))
    )


def _read_file(filesystem: fs.FileSystem, base: str, path: str | None) -> bytes | None:
    """Return the file's bytes, or None if missing. Other errors fail the task so Spark retries it."""
    if not _is_below_root(path):
        return None
    try:
        with filesystem.open_input_stream(f"{base}/{path}", compression=None) as stream:
            return stream.readall()
    except OSError:
        if filesystem.get_file_info(f"{base}/{path}").is_file:
            raise
        return None


def _write_file(
    filesystem: fs.FileSystem, base: str, path: str, content: pa.Buffer
) -> None:
    if not _is_below_root(path):
        raise ValueError(
            f"The path {path!r} does not name a file below the image folder"
        )
    filesystem.create_dir(posixpath.dirname(f"{base}/{path}"))
    with filesystem.open_output_stream(f"{base}/{path}", compression=None) as stream:
        stream.write(content)
