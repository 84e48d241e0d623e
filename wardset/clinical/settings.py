"""Settings that control the contents of a cohort database."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from wardset.clinical.schema import DATABASE_TABLES, DEFAULT_DROP_COLUMNS, KEY_OWNERS
from wardset.operators.cleaning import NumericMatch
from wardset.operators.cohort import CohortRules


@dataclass(frozen=True)
class Settings:
    """Cohort criteria, output tables, and column and row filters for a build.

    ``drop`` maps table names to the columns to drop and replaces all default drop lists.
    ``numeric_match`` is the matching rule that ``filter_numeric_events`` applies to chart events.
    """

    cohort: CohortRules = CohortRules()
    tables: Collection[str] = tuple(DATABASE_TABLES)
    drop: Mapping[str, Collection[str]] = field(
        default_factory=DEFAULT_DROP_COLUMNS.copy
    )
    numeric_match: NumericMatch = "text"

    def __post_init__(self):
        unknown_tables = {*self.tables, *self.drop} - set(DATABASE_TABLES)
        if unknown_tables:
            raise ValueError(
                f"{sorted(unknown_tables)} are not among the tables {list(DATABASE_TABLES)}"
            )
        for table in ("patients", "icustays", "studies"):
            dropped_keys = sorted(set(self.drop.get(table, ())) & set(KEY_OWNERS))
            if dropped_keys:
                raise ValueError(
                    f"{dropped_keys} of {table} cut other tables and cannot be dropped"
                )


DEFAULT_SETTINGS = Settings()
