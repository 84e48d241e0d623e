"""A collection of annotated tables and split cutoffs, with support for saving and loading."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardset.functions.columns import select_columns
from wardset.operators.joins import lookup_join
from wardset.operators.splits import Cutoffs, split_cutoffs
from wardset.session import map_concurrently
from wardset.sources.saved import SavedTable, VersionLog
from wardset.sources.tables import MissingTableError

_MANIFEST = "manifest"


class Database(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames. Use ``table_keys`` to get keys and time columns."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        cutoffs: Cutoffs | None = None,
    ):
        self.spark = spark
        self._tables = dict(tables)
        self._cutoffs = cutoffs

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def __contains__(self, name: object) -> bool:
        return name in iter(self)

    @property
    def cutoffs(self) -> Cutoffs:
        """Start times of the validation and test splits, derived from study times by default."""
        if self._cutoffs is None:
            self._cutoffs = split_cutoffs(self.bare_studies(), "study_time")
        return self._cutoffs

    def bare_studies(self) -> DataFrame:
        """Return the studies for callers that do not need image embeddings."""
        return self["studies"]

    def attach(
        self, df: DataFrame, name: str, key: str, columns: Sequence[str]
    ) -> DataFrame:
        """Left join ``columns`` of table ``name`` to ``df`` on ``key``; unmatched rows get nulls."""
        return lookup_join(df, self[name].select(key, *columns), [key])

    def save(self, folder: str) -> None:
        """Write each table to ``folder/<name>`` and publish them with the split cutoffs."""
        cutoffs = self.cutoffs if "studies" in self else self._cutoffs

        def write_table(name: str) -> None:
            get_saved_table(self.spark, folder, name).replace(self[name])

        map_concurrently(self.spark, write_table, self)
        publish(self.spark, folder, self, cutoffs)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> Database:
        """Load the database last saved or built in ``folder``. Raw tables are not required."""
        return _SavedDatabase(spark, folder)


class _SavedDatabase(Database):
    """A database backed by published table versions, using bucketed joins where possible."""

    def __init__(self, spark: SparkSession, folder: str):
        manifest = read_manifest(spark, folder)
        versions = manifest["tables"]
        cutoff_times = manifest["cutoffs"]
        tables = map_concurrently(
            spark,
            lambda name: get_saved_table(spark, folder, name).read(versions[name]),
            versions,
        )
        super().__init__(
            spark,
            tables,
            cutoff_times and Cutoffs(*map(datetime.fromisoformat, cutoff_times)),
        )
        self._folder, self._versions = folder, versions

    def attach(
        self, df: DataFrame, name: str, key: str, columns: Sequence[str]
    ) -> DataFrame:
        table = get_saved_table(self.spark, self._folder, name)
        version = self._versions[name]
        buckets = table.buckets(version)
        if not buckets or buckets.key != key:
            return super().attach(df, name, key, columns)
        joined_df = buckets.join(
            df, table.read_in_buckets(version).select(key, *columns), "left"
        )
        return select_columns(joined_df, [*df.columns, *columns])


def get_saved_table(spark: SparkSession, folder: str, name: str) -> SavedTable:
    """Return a handle to table ``name`` of the database in ``folder``."""
    return SavedTable(spark, f"{folder}/{name}")


def publish(
    spark: SparkSession,
    folder: str,
    table_names: Iterable[str],
    cutoffs: Cutoffs | None,
    **metadata,
) -> None:
    """Commit the current versions of the given tables to the database manifest.

    This is the last step of every save and build, so readers never see tables from different runs.
    """
    manifest = VersionLog(spark, f"{folder}/{_MANIFEST}")
    record = {
        "tables": {
            name: get_saved_table(spark, folder, name).version for name in table_names
        },
        "cutoffs": cutoffs and [cutoffs.val.isoformat(), cutoffs.test.isoformat()],
        **metadata,
    }
    current_record = manifest.record() or {}
    if any(current_record.get(key) != value for key, value in record.items()):
        manifest.finish(manifest.next_name(), record)


def is_saved_database(spark: SparkSession, folder: str) -> bool:
    """Return whether a database has been published in ``folder``."""
    return VersionLog(spark, f"{folder}/{_MANIFEST}").record() is not None


def read_manifest(spark: SparkSession, folder: str) -> dict:
    """Read the latest manifest that ``publish`` wrote to ``folder``."""
    manifest = VersionLog(spark, f"{folder}/{_MANIFEST}").record()
    if manifest is None:
        raise MissingTableError(f"{folder} holds no finished database")
    return manifest
