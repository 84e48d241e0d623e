"""Primary key, foreign key and event-time annotations, stored as column metadata."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Names of event-time columns, in order of preference.
TIME_COLUMNS = (
    "admittime",
    "startdate",
    "chartdate",
    "transfertime",
    "charttime",
    "intime",
    "starttime",
    "study_time",
)

_ROLES_METADATA_KEY = "wardset.roles"


@dataclass(frozen=True)
class TableKeys:
    """A table's key and time columns. ``foreign_keys`` maps a column to the table it references."""

    primary_key: str | None = None
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    time_column: str | None = None


def detect_time_column(
    df: DataFrame, priority: Sequence[str] = TIME_COLUMNS
) -> str | None:
    """Return the first name in ``priority`` that is a column of ``df`` (case-sensitive)."""
    return next((name for name in priority if name in df.columns), None)


def annotate_table(df: DataFrame, keys: TableKeys) -> DataFrame:
    """Annotate ``df`` with ``keys``, replacing earlier annotations. Parquet preserves them."""
    missing_columns = {keys.primary_key, keys.time_column, *keys.foreign_keys} - {
        None,
        *df.columns,
    }
    if missing_columns:
        raise ValueError(f"The table has no columns {sorted(missing_columns)}")

    for column in df.schema:
        role_values = {
            "primary_key": column.name == keys.primary_key,
            "points_to": keys.foreign_keys.get(column.name),
            "time_column": column.name == keys.time_column,
        }
        roles = {role: value for role, value in role_values.items() if value}
        if roles != column.metadata.get(_ROLES_METADATA_KEY, {}):
            df = df.withMetadata(
                column.name, {**column.metadata, _ROLES_METADATA_KEY: roles}
            )
    return df


def table_keys(df: DataFrame) -> TableKeys:
    """Read the keys that ``annotate_table`` stored in the column metadata of ``df``."""
    roles = {
        column.name: column.metadata.get(_ROLES_METADATA_KEY, {})
        for column in df.schema
    }

    def find_column(role: str) -> str | None:
        return next((name for name in roles if roles[name].get(role)), None)

    foreign_keys = {
        name: role["points_to"] for name, role in roles.items() if role.get("points_to")
    }
    return TableKeys(
        find_column("primary_key"), foreign_keys, find_column("time_column")
    )
