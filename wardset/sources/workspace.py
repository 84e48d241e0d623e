"""The cluster's shared working folder and the intermediate tables stored in it."""

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardset.sources.filesystem import ScratchFolder, SharedPath
from wardset.sources.sizes import will_broadcast

log = logging.getLogger(__name__)

SaveFn = Callable[[DataFrame], DataFrame]

_PENDING_CLEANUP: ContextVar[list[ScratchFolder]] = ContextVar("spent_at_end")


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """This library's part of the folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardset-"))
        folder = sc.getCheckpointDir()
    return SharedPath(spark, folder) / "wardset"


def resolve_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    if not output:
        output = get_shared_folder(spark) / f"{label}-{uuid4().hex}"
        log.info("No output folder was named; saving in %s", output)
    return str(output)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder and read it back.

    Like ``checkpoint``, this truncates the lineage and survives executor loss. It also enables
    column pruning and gives Spark an accurate size when it chooses a join strategy.
    """
    spark = df.sparkSession
    folder = ScratchFolder(get_shared_folder(spark), "intermediate")
    _PENDING_CLEANUP.get([]).append(folder)
    return _write_and_read(df, folder / "rows", spark)


@contextmanager
def removing_intermediates() -> Iterator[None]:
    """On exit, delete the tables that this thread checkpointed inside the block.

    Use this for work that saves its own result, such as a micro-batch. Otherwise an intermediate
    table is retained until the application ends, because a returned DataFrame may still read it.
    """
    folders: list[ScratchFolder] = []
    token = _PENDING_CLEANUP.set(folders)
    try:
        yield
    finally:
        _PENDING_CLEANUP.reset(token)
        for folder in folders:
            folder.remove()


def checkpoint_if_large(df: DataFrame) -> DataFrame:
    """Apply ``checkpoint_table`` unless ``df`` is already known to be small enough to broadcast.

    Spark overestimates the size of filtered and aggregated tables. Materializing them gives an
    accurate size, which can avoid an unnecessary shuffle of the other side of a join.
    """
    return df if will_broadcast(df) else checkpoint_table(df)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function like ``checkpoint_table`` whose tables are deleted on exit.

    The tables are read through ``spark``. A result that outlives the block must not depend on them.
    """
    folder = ScratchFolder(get_shared_folder(spark), "temporary")
    try:
        yield lambda df: _write_and_read(df, folder / uuid4().hex, spark)
    finally:
        folder.remove()


@contextmanager
def temporary_table(df: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like ``checkpoint_table``, but read the table through ``spark`` and delete it on exit."""
    with scratch_tables(spark) as save:
        yield save(df)


def _write_and_read(df: DataFrame, path: SharedPath, spark: SparkSession) -> DataFrame:
    df.write.parquet(str(path))
    return spark.read.schema(df.schema).parquet(str(path))
