"""Column expressions for building and parsing image store paths."""

from pyspark.sql import Column
from pyspark.sql.functions import col, format_string, regexp_extract, substring

# Directories are nested by two-character patient ID prefix, patient and study; one file per image.
IMAGE_PATH_FORMAT = "files/p%s/p%s/s%s/%s.jpg"


def image_path(
    subject_col: str = "subject_id",
    study_col: str = "study_id",
    image_col: str = "dicom_id",
) -> Column:
    """Build an image's path relative to the image store root."""
    prefix = substring(col(subject_col).cast("string"), 1, 2)
    return format_string(IMAGE_PATH_FORMAT, prefix, subject_col, study_col, image_col)


def parse_study_id(path_col: str = "path") -> Column:
    """Extract the integer study ID from an ``image_path`` path, or null if there is none."""
    return regexp_extract(path_col, r"^(?:[^/]*/){3}s(-?[0-9]+)/", 1).try_cast("long")
