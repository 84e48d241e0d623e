"""Streaming file sources that read raw rows from Parquet files in a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from wardset.clinical.schema import FINDINGS

# Schemas cannot be inferred, because the folder may still be empty when the stream starts.
FEED_SCHEMAS = {
    "chartevents": """
        subject_id long, hadm_id long, stay_id long, caregiver_id long, itemid long,
        charttime timestamp_ntz, storetime timestamp_ntz, value string, valuenum double,
        valueuom string, warning int
    """,
    "procedureevents": """
        orderid long, subject_id long, hadm_id long, stay_id long, caregiver_id long, itemid long,
        starttime timestamp_ntz, endtime timestamp_ntz, storetime timestamp_ntz, value double,
        valueuom string, location string, locationcategory string, linkorderid long, isopenbag int,
        statusdescription string, originalamount double, originalrate double
    """,
    "cxr_metadata": """
        dicom_id string, subject_id long, study_id long, exam_description string,
        viewposition string, n_rows int, n_columns int, studydate long, studytime double
    """,
    "cxr_findings": "study_id long, subject_id long, "
    + ", ".join(f"{f} double" for f in FINDINGS),
    "cxr_files": "path string, content binary, modified_at timestamp_ntz",
}

# By default Spark skips a file whose timestamp is a week older than the newest one it has seen.
_MAX_FILE_AGE = "100000d"


def read_feed(
    spark: SparkSession,
    landing_folder: str,
    table: str,
    bytes_per_batch: int = 64 * 2**30,
) -> DataFrame:
    """Stream one raw table from the files in ``landing_folder/table`` and its subfolders."""
    return (
        spark.readStream.schema(FEED_SCHEMAS[table])
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=bytes_per_batch,
            maxFileAge=_MAX_FILE_AGE,
        )
        .parquet(f"{landing_folder}/{table}")
    )
