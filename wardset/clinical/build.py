"""Build the cohort database incrementally, reusing tables completed by previous builds."""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Collection
from contextvars import Context
from dataclasses import asdict, dataclass
from functools import cache, partial
from threading import Lock
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from wardset.clinical.database import (
    Database,
    is_saved_database,
    publish,
    read_manifest,
    get_saved_table,
)
from wardset.clinical.extract import CohortExtract
from wardset.clinical.schema import DATABASE_TABLES
from wardset.clinical.settings import DEFAULT_SETTINGS, Settings
from wardset.clinical.studies import resolve_image_store, refresh_study_vectors
from wardset.functions.vectors import is_nonzero_vector
from wardset.operators.cohort import COHORT_KEYS
from wardset.operators.embeddings import (
    EMBEDDING_COL,
    EMBEDDING_OK_COL,
    Embedder,
    attach_embeddings,
)
from wardset.operators.ranking import sort_table
from wardset.session import map_concurrently, run_jobs_concurrently
from wardset.sources.buckets import BucketSpec
from wardset.sources.listings import FileListing
from wardset.sources.saved import SavedTable, materialize_table, settings_tag
from wardset.sources.tables import Source
from wardset.sources.workspace import checkpoint_table, removing_intermediates

log = logging.getLogger(__name__)

# Raw tables that determine cohort membership and the stays used to filter the other tables.
_COHORT_SOURCES = ("icustay_detail", "cxr_metadata", "icustays")
_COHORT_TABLES = ("patients", "icustays")

# These tables process each raw row independently, so new rows can be appended incrementally.
_ROW_WISE_TABLES = (
    "admissions",
    "procedureevents",
    "d_items",
    "chartevents",
    "findings",
)


class StudyVectorProvider(Protocol):
    """Interface for supplying study image embeddings to a build."""

    def attach(self, studies: DataFrame, source: Source, folder: str) -> DataFrame:
        """Add the embedding and its success flag to ``studies``."""

    def signature(self, source: Source) -> list[str]:
        """Return all embedding dependencies that can be determined without reading an image."""

    def is_current(
        self,
        saved_df: DataFrame,
        studies: Callable[[], DataFrame],
        source: Source,
        folder: str,
    ) -> bool:
        """Check that the saved embeddings are current for ``studies()``, given the same signature."""


@dataclass(frozen=True)
class ComputedVectors:
    """Compute image embeddings, caching them per model in the build folder for later builds."""

    embedder: Embedder = Embedder()
    image_folder: str | None = None

    def attach(self, studies: DataFrame, source: Source, folder: str) -> DataFrame:
        vectors = self._refresh(studies, source, folder).select(
            "study_id", EMBEDDING_COL, EMBEDDING_OK_COL
        )
        # Every study now has a row. Only an inner join lets Spark avoid shuffling the embeddings.
        if buckets := self.buckets(source, folder):
            joined_df = buckets.join(studies, vectors, "inner")
        else:
            joined_df = studies.join(vectors, "study_id")
        return joined_df.select(*studies.columns, EMBEDDING_COL, EMBEDDING_OK_COL)

    def buckets(self, source: Source, folder: str) -> BucketSpec | None:
        """Return the embedding store's bucket spec, which the output of ``attach`` also follows."""
        return self._store(source, folder).buckets()

    def signature(self, source: Source) -> list[str]:
        return [
            self.embedder.model.name,
            self.image_folder or source.signature("cxr_files"),
        ]

    def is_current(
        self,
        saved_df: DataFrame,
        studies: Callable[[], DataFrame],
        source: Source,
        folder: str,
    ) -> bool:
        """Check freshness by retrying failed images, since an image folder is too large to list."""
        if not self.image_folder:
            return True
        failed_df = saved_df.where(~col(EMBEDDING_OK_COL))
        if "dicom_id" not in saved_df.columns:
            failed_df = studies().join(failed_df, "study_id", "left_semi")
        embedded_df = self._refresh(
            failed_df.drop(EMBEDDING_COL), source, folder
        ).where(EMBEDDING_OK_COL)
        return embedded_df.join(failed_df, "study_id", "left_semi").isEmpty()

    def _refresh(self, studies: DataFrame, source: Source, folder: str) -> DataFrame:
        store = self._store(source, folder)
        refresh_study_vectors(
            studies,
            store,
            resolve_image_store(source, self.image_folder),
            self.embedder,
        )
        return store.read_in_buckets()

    def _store(self, source: Source, folder: str) -> SavedTable:
        return SavedTable(
            source.spark, f"{folder}/embeddings/{self.embedder.model.name}"
        )


@dataclass(frozen=True)
class CachedVectors:
    """Load precomputed embeddings from a source table without reading any images."""

    table: str = "embedding_cache"

    def attach(self, studies: DataFrame, source: Source, folder: str) -> DataFrame:
        return attach_embeddings(studies, source[self.table], "study_id")

    def signature(self, source: Source) -> list[str]:
        return [source.signature(self.table)]

    def is_current(
        self,
        saved_df: DataFrame,
        studies: Callable[[], DataFrame],
        source: Source,
        folder: str,
    ) -> bool:
        return True


class DatabaseBuild(CohortExtract):
    """A cohort extract that saves each table to ``folder`` as it is computed.

    A table completed by a previous build is reused if its source files, the cohort keys and all
    relevant settings are unchanged. If source files were only added, just those are read and
    appended. If a file was modified or deleted, rows from the batches before that file's batch are
    retained. Late-arriving images rewrite only the affected studies. Rerunning a build therefore
    resumes or updates it. ``reused`` records whether each table was left unchanged.

    Ingested files are listed under ``source_files`` by raw table and signature. A table's version
    record references that signature, which ties its rows to their file listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        vectors: StudyVectorProvider | None = ComputedVectors(),
    ):
        super().__init__(spark, source, settings)
        self.folder = str(folder)
        self.vectors = vectors
        self.reused: dict[str, bool] = {}
        self._bare_studies: DataFrame | None = None
        self._bare_lock = Lock()
        self._cohort: str | None = None
        self._cohort_lock = Lock()

    def run(self) -> Database:
        """Save all requested tables and the split cutoffs, and return the saved database.

        ICU stays are built first because they filter the other tables. The remaining work runs
        concurrently with image embedding.
        """
        raw_tables = {table for name in self for table in _get_source_tables(name)}
        map_concurrently(self.spark, self.source.listing, raw_tables)
        steps = [self.source.signature]
        if not is_saved_database(self.spark, self.folder):
            # An initial build reads every table, so open them concurrently.
            steps.append(self.source.__getitem__)
        run_jobs_concurrently(
            self.spark,
            *(partial(step, table) for step in steps for table in raw_tables),
        )
        initial_tables = [name for name in ("icustays", "d_items") if name in self]
        map_concurrently(self.spark, self.__getitem__, initial_tables)
        cutoffs, orphan_count, *_ = run_jobs_concurrently(
            self.spark,
            lambda: self.cutoffs if "studies" in self else None,
            lambda: self._count_orphan_findings() if "findings" in self else None,
            partial(self._save_listings, raw_tables),
            *(partial(self.__getitem__, name) for name in self),
        )
        publish(self.spark, self.folder, self, cutoffs, orphan_findings=orphan_count)
        return Database.load(self.spark, self.folder)

    def bare_studies(self) -> DataFrame:
        """Return the studies without waiting for embeddings, reusing the saved table if current."""
        if "studies" not in self or not self.vectors:
            return self["studies"]
        with self._bare_lock:
            if self._bare_studies is None:
                table = get_saved_table(self.spark, self.folder, "studies")
                if table.has_tag(settings_tag(self._inputs("studies"))):
                    self._bare_studies = table.read().drop(
                        EMBEDDING_COL, EMBEDDING_OK_COL
                    )
                else:
                    # The checkpoint must outlive the first caller's ``removing_intermediates`` block.
                    self._bare_studies = Context().run(self._checkpoint_studies)
        return self._bare_studies

    def _checkpoint_studies(self) -> DataFrame:
        return checkpoint_table(self.cut("studies"))

    def _provide(self, name: str) -> DataFrame:
        if name not in self:
            return super()._provide(name)
        table = get_saved_table(self.spark, self.folder, name)
        inputs = self._inputs(name)
        compute = partial(self._finish, name)
        get_buckets = partial(self._buckets, name)
        is_current = cache(partial(self._is_current, name, table))
        with removing_intermediates():
            if name == "studies":
                updated = self._add_late_vectors(table, inputs, is_current)
            else:
                updated = name in _ROW_WISE_TABLES and self._append_new_files(
                    name, table, inputs
                )
            reused = not updated and materialize_table(
                table, compute, inputs, is_current, get_buckets
            )
        self.reused[name] = reused
        log.info(
            "%s table %s",
            "Updated" if updated else "Reused" if reused else "Saved",
            name,
        )
        return table.read()

    def _add_late_vectors(
        self, table: SavedTable, inputs: dict, is_current: Callable[[], bool]
    ) -> bool:
        """Upsert just the newly embedded studies if only the images have changed."""
        buckets = self._buckets("studies")
        tag = settings_tag(inputs)
        if not buckets or buckets != table.buckets():
            return False
        previous_inputs = json.loads(table.tag or "{}")
        if _strip_image_signature(previous_inputs) != _strip_image_signature(inputs):
            return False
        if table.has_tag(tag) and is_current():
            return False
        missing_df = (
            table.read_in_buckets()
            .where(~is_nonzero_vector(col(EMBEDDING_COL)))
            .select("study_id")
        )
        embedded_df = self._finish("studies").where(EMBEDDING_OK_COL)
        updates_df = embedded_df.join(
            missing_df.hint("shuffle_hash"), "study_id", "left_semi"
        )
        table.amend(updates_df, ["study_id"], tag)
        return True

    def _append_new_files(self, name: str, table: SavedTable, inputs: dict) -> bool:
        """Retain parts up to the last valid one and append rows from the remaining source files."""
        raw_table = DATABASE_TABLES[name]
        tag = settings_tag(inputs)
        if table.has_tag(tag) or not (
            part := self._last_standing_part(raw_table, table, inputs)
        ):
            return False
        batch_df = self.source.delivered_since(
            raw_table, self._taken_in(raw_table, table.tag_of(part), inputs)
        )
        if batch_df is not None:
            return table.extend(self.cut(name, batch_df), tag, after=part)
        table.revert(part)
        return True

    def _last_standing_part(
        self, raw_table: str, table: SavedTable, inputs: dict
    ) -> str | None:
        """Return the latest part up to which no ingested file has been modified or deleted."""
        listing = self.source.listing(raw_table)
        parts = table.parts

        def is_stale(part: str) -> bool:
            ingested_files = self._taken_in(raw_table, table.tag_of(part), inputs)
            return not (ingested_files and listing.includes(ingested_files))

        if not (listing and parts):
            return None
        if not is_stale(parts[-1]):
            return parts[-1]
        # File listings are cumulative, so every part after a stale one is also stale.
        num_valid_parts = bisect_left(parts[:-1], True, key=is_stale)
        return parts[num_valid_parts - 1] if num_valid_parts else None

    def _taken_in(
        self, raw_table: str, tag: str | None, inputs: dict
    ) -> FileListing | None:
        """Return the files ingested under ``tag``, provided all other inputs are unchanged."""
        previous_inputs = json.loads(tag or "{}")
        if previous_inputs | {raw_table: inputs[raw_table]} != inputs:
            return None
        saved_listing = self._saved_listing(raw_table, previous_inputs[raw_table])
        return FileListing(saved_listing.read()) if saved_listing.exists() else None

    def _saved_listing(self, raw_table: str, signature: str) -> SavedTable:
        return SavedTable(
            self.spark, f"{self.folder}/source_files/{raw_table}/{signature}"
        )

    def _save_listings(self, raw_tables: Collection[str]) -> None:
        for raw_table in raw_tables:
            if listing := self.source.listing(raw_table):
                self._saved_listing(raw_table, listing.signature).replace(
                    listing.files, tag="listed"
                )

    def _count_orphan_findings(self) -> int:
        """Count orphan findings, reusing the published count if current to avoid a raw table scan."""
        table = get_saved_table(self.spark, self.folder, "findings")
        is_current = table.has_tag(settings_tag(self._inputs("findings")))
        if is_current and is_saved_database(self.spark, self.folder):
            manifest = read_manifest(self.spark, self.folder)
            if manifest["tables"].get("findings") == table.version:
                return manifest["orphan_findings"]
        return self.report_orphan_findings()

    def _finish(self, name: str) -> DataFrame:
        if name == "studies" and self.vectors:
            return self.vectors.attach(self.bare_studies(), self.source, self.folder)
        df = self.cut(name)
        return sort_table(df, ["subject_id"]) if name == "icustays" else df

    def _buckets(self, name: str) -> BucketSpec | None:
        if name == "studies" and isinstance(self.vectors, ComputedVectors):
            return self.vectors.buckets(self.source, self.folder)
        return None

    def _is_current(self, name: str, table: SavedTable) -> bool:
        if name != "studies" or not self.vectors:
            return True
        get_studies = partial(self.cut, name)
        return self.vectors.is_current(
            table.read(), get_studies, self.source, self.folder
        )

    def _inputs(self, name: str) -> dict:
        """Return exactly the inputs that determine a table's rows and columns."""
        inputs = {"drop": sorted(self.settings.drop.get(name, ()))}
        if name in _COHORT_TABLES:
            inputs["cohort"] = asdict(self.settings.cohort)
        elif name != "d_items":
            inputs["cohort"] = self._cohort_digest()
        if name == "chartevents":
            inputs["numeric_match"] = self.settings.numeric_match
        if name == "studies" and self.vectors:
            inputs["vectors"] = self.vectors.signature(self.source)
        return inputs | {
            table: self.source.signature(table) for table in _get_source_tables(name)
        }

    def _cohort_digest(self) -> str:
        """Hash the cohort keys that filter the other tables. Most new files leave them unchanged."""
        stays_df = self["icustays"]
        with self._cohort_lock:
            if self._cohort is None:
                key_hash = xxhash64(*COHORT_KEYS).cast("decimal(38, 0)")
                self._cohort = str(stays_df.agg(F.sum(key_hash)).first()[0])
        return self._cohort


def _strip_image_signature(inputs: dict) -> dict:
    """Return the study inputs with the computed embedding signature reduced to the model name."""
    return inputs | {"vectors": inputs.get("vectors", [])[:1]}


def _get_source_tables(name: str) -> Collection[str]:
    """Return the raw tables a table depends on, excluding dependencies via the cohort keys."""
    if name in _COHORT_TABLES:
        return _COHORT_SOURCES
    return [DATABASE_TABLES[name], *(["cxr_metadata"] if name == "findings" else [])]
