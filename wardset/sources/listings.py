"""File listings of raw tables, used to detect files added since a previous snapshot."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, unix_micros, xxhash64

_ENTRY_COLUMNS = ["path", "length", "modified_micros"]

# This metadata column is only available on direct file scans.
_FILE_PATH = "_metadata.file_path"


@dataclass(frozen=True)
class FileListing:
    """A snapshot of a table's ``files``: path, length and modification time. No file is opened."""

    files: DataFrame

    @staticmethod
    def of(spark: SparkSession, paths: list[str]) -> FileListing:
        """List the files that Spark would read from ``paths``."""
        files = spark.read.format("binaryFile").load(paths)
        entries = files.select("path", "length", unix_micros("modificationTime"))
        return FileListing(entries.toDF(*_ENTRY_COLUMNS))

    @cached_property
    def signature(self) -> str:
        """A short fingerprint that changes when any entry changes."""
        count, digest = self.files.agg(
            F.count("*"), F.hex(bit_xor(xxhash64(*_ENTRY_COLUMNS)))
        ).first()
        return f"{count}-files-{digest}"

    def paths(self) -> list[str]:
        """Return all paths, glob-escaped for Spark's readers."""
        return _paths(self.files)

    def includes(self, previous: FileListing) -> bool:
        """Return whether every file in ``previous`` is still present and unchanged."""
        return previous.files.join(self.files, _ENTRY_COLUMNS, "left_anti").isEmpty()

    def gained_since(self, previous: FileListing) -> list[str]:
        """Return the paths of the files added since ``previous``."""
        return _paths(self.files.join(previous.files, "path", "left_anti"))


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without transferring their names from the JVM."""
    return len(df._jdf.inputFiles())


def get_scan_paths(df: DataFrame) -> list[str]:
    """Return the input paths of a direct file scan, or an empty list otherwise (e.g. a view)."""
    try:
        return [
            _escape_glob(unquote(uri)) for uri in df.select(_FILE_PATH).inputFiles()
        ]
    except AnalysisException:
        return []


def filter_by_files(df: DataFrame, paths: list[str]) -> DataFrame:
    """Filter a direct file scan of any format to the given files. Spark prunes all others."""
    files = df.sparkSession.read.format("binaryFile").load(paths).select(_FILE_PATH)
    return df.where(col(_FILE_PATH).isin([uri for (uri,) in files.collect()]))


def _paths(files: DataFrame) -> list[str]:
    return [_escape_glob(row.path) for row in files.select("path").collect()]


def _escape_glob(path: str) -> str:
    """Escape wildcards, because Spark's readers interpret paths as glob patterns."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
