"""Parquet files bucketed by a join key, so that joins avoid shuffling the bucketed side.

Spark only reads bucketing metadata from a catalog, so each read or write creates an external table
and drops it immediately afterwards. Other readers see plain Parquet files.
"""

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from wardset.functions.columns import named, quoted
from wardset.sources.filesystem import SharedPath


class BucketSpec(NamedTuple):
    """A layout that assigns each row to one of ``number`` buckets by hashing its ``key``."""

    key: str
    number: int

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket, using the same hash as bucketing."""
        return df.repartition(self.number, named(self.key))

    def join(self, narrow_df: DataFrame, bucketed_df: DataFrame, how: str) -> DataFrame:
        """Hash join to ``bucketed_df``, shuffling only ``narrow_df``, which is the build side."""
        return (
            self.arrange(narrow_df)
            .hint("shuffle_hash")
            .join(bucketed_df, self.key, how)
        )

    def write(
        self, spark: SparkSession, writer: DataFrameWriter, folder: SharedPath
    ) -> None:
        """Write to a new folder. Each task writes one file per bucket for which it has rows."""
        name = _generate_table_name()
        writer.bucketBy(self.number, self.key).saveAsTable(
            name, "parquet", path=folder.qualified()
        )
        spark.sql(f"DROP TABLE {name}")

    def read(
        self,
        spark: SparkSession,
        folder: SharedPath,
        parts: Sequence[str],
        schema: StructType,
    ) -> DataFrame:
        """Read the given subfolders as one table, dropping the column metadata in ``schema``."""
        name = _generate_table_name()
        location = f"{folder.qualified()}/{{{','.join(parts)}}}"
        ddl = (
            StructType([StructField(f.name, f.dataType) for f in schema])
            .toNullable()
            .toDDL()
        )
        bucketing = f"CLUSTERED BY ({quoted(self.key)}) INTO {self.number} BUCKETS"
        location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({ddl}) USING parquet {bucketing} LOCATION '{location}'"
        )
        try:
            return spark.table(name)
        finally:
            spark.sql(f"DROP TABLE {name}")


def _generate_table_name() -> str:
    return f"wardset_buckets_{uuid4().hex}"
