"""Load raw tables by name from a folder or a catalog."""

from collections.abc import Mapping, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardset.sources.filesystem import SharedPath
from wardset.sources.listings import (
    FileListing,
    count_input_files,
    filter_by_files,
    get_scan_paths,
)

CATALOG_PREFIX = "catalog:"


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class Source:
    """The raw tables at one location, each loaded on first access and then reused.

    ``location`` is either a folder that holds each table as Parquet, under ``NAME.parquet`` or
    ``NAME``, or ``catalog:NAMESPACE`` for the tables of a Spark catalog. The latter supports
    any format or warehouse that the session has a connector for.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self._tables: dict[str, DataFrame] = {}
        self._listings: dict[str, FileListing | None] = {}
        self._identity = uuid4().hex

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def listing(self, name: str) -> FileListing | None:
        """Return the table's file listing as of the first call, or None if it is not file-based.

        A folder table that is loaded afterwards reads only these files and ignores newer ones.
        """
        if name not in self._listings:
            paths = self._paths(name)
            self._listings.setdefault(
                name, FileListing.of(self.spark, paths) if paths else None
            )
        return self._listings[name]

    def signature(self, name: str) -> str:
        """Return a fingerprint of the paths, sizes and modification times of the table's files.

        Views and tables that are not file-based have no comparable version. Their fingerprint is
        unique to each ``Source``, so outputs derived from them are always stale in later runs.
        """
        listing = self.listing(name)
        return listing.signature if listing else self._identity

    def delivered_since(self, name: str, previous: FileListing) -> DataFrame | None:
        """Read the files added to a table since ``previous``, or return None if there are none.

        Previously listed files are never opened, even for schema inference.
        """
        paths = self.listing(name).gained_since(previous)
        if paths and self.location.startswith(CATALOG_PREFIX):
            return filter_by_files(self[name], paths)
        return self._read_files(name, paths) if paths else None

    def _paths(self, name: str) -> list[str]:
        if self.location.startswith(CATALOG_PREFIX):
            return get_scan_paths(self[name])
        return [str(self._find(name))]

    def _read_files(self, name: str, paths: list[str]) -> DataFrame:
        return self.spark.read.option("basePath", str(self._find(name))).parquet(*paths)

    def _open(self, name: str) -> DataFrame:
        if not self.location.startswith(CATALOG_PREFIX):
            df = self.spark.read.parquet(str(self._find(name)))
            listing = self._listings.get(name)
            has_new_files = listing and count_input_files(df) > count_input_files(
                listing.files
            )
            return self._read_files(name, listing.paths()) if has_new_files else df
        qualified_name = f"{self.location.removeprefix(CATALOG_PREFIX)}.{name}"
        if not self.spark.catalog.tableExists(qualified_name):
            raise MissingTableError(f"The catalog has no table {qualified_name}")
        self.spark.catalog.refreshTable(qualified_name)
        return self.spark.table(qualified_name)

    def _find(self, name: str) -> SharedPath:
        folder = SharedPath(self.spark, self.location)
        for path in (folder / f"{name}.parquet", folder / name):
            if path.exists():
                return path
        raise MissingTableError(f"{self.location} has no table {name}")


def scan_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read all rows and columns of one ``Source`` table, using its stored schema."""
    return Source(spark, source)[name]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {name: [row[name] for row in rows] for name in struct_type.names}
    return spark.createDataFrame(pa.table(columns), struct_type)
