"""Extract a cohort from the raw tables."""

import logging
from collections.abc import Iterator
from contextvars import Context
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from wardset.clinical.database import Database, is_saved_database
from wardset.clinical.schema import DATABASE_TABLES, KEY_OWNERS
from wardset.clinical.settings import DEFAULT_SETTINGS, Settings
from wardset.clinical.studies import get_first_images
from wardset.operators import cleaning
from wardset.operators.annotations import TableKeys, annotate_table, detect_time_column
from wardset.operators.cohort import (
    COHORT_KEYS,
    enrich_stays,
    scope_to_cohort,
    select_cohort,
)
from wardset.operators.embeddings import (
    EMBEDDING_COL,
    EMBEDDING_OK_COL,
    attach_embeddings,
)
from wardset.operators.integrity import drop_orphans, integrity_report
from wardset.sources.tables import CATALOG_PREFIX, Source
from wardset.sources.workspace import checkpoint_if_large, checkpoint_table

log = logging.getLogger(__name__)

# Other tables and most jobs read these several times, so they are computed only once.
SHARED_TABLES = ("icustays", "studies")


class CohortExtract(Database):
    """The cohort database as a view over the raw tables.

    Each table is extracted lazily by the first thread that accesses it.
    """

    def __init__(
        self, spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
    ):
        super().__init__(spark, {})
        self.source = Source(spark, source)
        self.settings = settings
        self._locks = {name: Lock() for name in DATABASE_TABLES}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._tables:
                # The table must outlive any ``removing_intermediates`` block of the first caller.
                self._tables[name] = Context().run(self._provide, name)
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return (name for name in DATABASE_TABLES if name in self.settings.tables)

    def cut(self, name: str, raw_df: DataFrame | None = None) -> DataFrame:
        """Build the query plan for an annotated table from its raw table or an incremental batch."""
        df = self._rows(
            name,
            self._raw(DATABASE_TABLES[name], raw_df),
            is_delivery=raw_df is not None,
        )
        df = cleaning.drop_columns(df, self.settings.drop.get(name, ()))
        df = cleaning.coerce_timestamps(cleaning.normalize_types(df, KEY_OWNERS))
        return annotate_table(df, _infer_table_keys(name, df))

    def scope(self, df: DataFrame, **options) -> DataFrame:
        """Filter ``df`` to rows whose patient, admission and stay keys match the cohort's stays."""
        return scope_to_cohort(df, self["icustays"], **options)

    def report_orphan_findings(self) -> int:
        """Count and log the cohort's findings that are dropped for having no matching study."""
        findings_df = self.scope(self._raw("cxr_findings"))
        orphan_count = (
            integrity_report(findings_df, self.bare_studies(), "study_id")
            .first()
            .rows_dropped
        )
        log.info("Dropped %d findings that have no study", orphan_count)
        return orphan_count

    def _provide(self, name: str) -> DataFrame:
        df = self.cut(name)
        if name == "patients":
            return checkpoint_if_large(df)
        return checkpoint_table(df) if name in SHARED_TABLES else df

    def _raw(self, table: str, df: DataFrame | None = None) -> DataFrame:
        """Return the raw table, or ``df`` if provided, with lowercase key column names."""
        df = self.source[table] if df is None else df
        return cleaning.standardize_names(df, KEY_OWNERS)

    def _rows(self, name: str, raw_df: DataFrame, is_delivery: bool) -> DataFrame:
        match name:
            case "patients":
                details_df = cleaning.coerce_timestamps(raw_df)
                return select_cohort(
                    details_df, self._raw("cxr_metadata"), self.settings.cohort
                )
            case "icustays":
                stays_df = raw_df.select(*COHORT_KEYS, "intime", "first_careunit")
                stays_df = scope_to_cohort(stays_df, self["patients"])
                return enrich_stays(
                    stays_df, self._raw("icustay_detail"), "stay_id", "los_icu"
                )
            case "d_items":
                return raw_df
            case "chartevents":
                filter_options = {
                    "text": "value",
                    "number": "valuenum",
                    "match": self.settings.numeric_match,
                }
                filter_numeric = partial(
                    cleaning.filter_numeric_events, **filter_options
                )
                return self.scope(
                    raw_df, shrink=filter_numeric, shuffle_once=is_delivery
                )
            case "studies":
                return get_first_images(self.scope(raw_df))
            case "findings":
                findings_df = drop_orphans(
                    self.scope(raw_df), self.bare_studies(), "study_id"
                )
                return cleaning.replace_nan(
                    cleaning.canonicalize_key(findings_df, "study_id")
                )
            case _:
                return self.scope(raw_df, shuffle_once=is_delivery)


def open_database(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> Database:
    """Load the database saved in ``source``, or fall back to an extract of its raw tables."""
    if str(source).startswith(CATALOG_PREFIX) or not is_saved_database(spark, source):
        return CohortExtract(spark, source, settings)
    if settings != DEFAULT_SETTINGS:
        raise ValueError(
            f"{source} is already built; other settings need the raw tables"
        )
    return Database.load(spark, source)


def with_vectors(db: Database, studies: DataFrame) -> DataFrame:
    """Add embeddings and success flags to ``studies`` from a built database or the source cache."""
    if isinstance(db, CohortExtract):
        return attach_embeddings(studies, db.source["embedding_cache"], "study_id")
    if EMBEDDING_COL not in db["studies"].columns:
        raise ValueError("The database was built without image vectors")
    return db.attach(studies, "studies", "study_id", [EMBEDDING_COL, EMBEDDING_OK_COL])


def _infer_table_keys(name: str, df: DataFrame) -> TableKeys:
    """Infer a table's keys and time column. The root table, ``patients``, has no foreign keys."""
    key_owners = {key: owner for key, owner in KEY_OWNERS.items() if key in df.columns}
    primary_key = next(
        (key for key, owner in key_owners.items() if owner == name), None
    )
    foreign_keys = {
        key: owner
        for key, owner in key_owners.items()
        if name not in (owner, "patients")
    }
    return TableKeys(primary_key, foreign_keys, detect_time_column(df))
