"""Streaming counterparts of the labeling tasks.

Each micro-batch reads existing labels only for its own patients and upserts only changed rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    sort_array,
)
from pyspark.sql.streaming import StreamingQuery

from wardset.clinical.extract import CohortExtract
from wardset.clinical.tasks import (
    PNEUMONIA,
    PROCEDURE_LINKS,
    VENTILATION,
    EventOnsetTask,
    LinkTask,
    ProgressionTask,
    build_item_index,
    get_timestamped_studies,
)
from wardset.operators.joins import lookup_join, filter_by_batch_keys
from wardset.operators.labels import align_labels, is_positive
from wardset.streaming.sinks import BatchTransform, StreamSink

_PATIENT_KEY = "subject_id"


def stream_onset_labels(
    orders: DataFrame,
    db: CohortExtract,
    sink: StreamSink,
    task: EventOnsetTask = VENTILATION,
) -> StreamingQuery:
    """Initialize each study's label to 0, and set it to 1 when an onset in its window arrives."""
    labels = sink.table(sort_by=[_PATIENT_KEY])
    if not labels.exists():
        labels.replace(get_timestamped_studies(db).withColumn(task.target, lit(0)))

    def upsert_positive_labels(onsets: DataFrame, tag: str) -> None:
        existing = filter_by_batch_keys(labels.read(), onsets, _PATIENT_KEY)
        negatives = existing.where(col(task.target) == 0).drop(task.target)
        labels.upsert(
            task.flag(negatives, onsets).where(col(task.target) == 1), ["study_id"], tag
        )

    cohort_filter = _make_cohort_filter(
        db, "procedureevents", _PATIENT_KEY, "starttime"
    )
    return sink.process(
        task.onsets(orders, db["d_items"]), upsert_positive_labels, cohort_filter
    )


def stream_progression_labels(
    findings: DataFrame,
    db: CohortExtract,
    sink: StreamSink,
    task: ProgressionTask = PNEUMONIA,
) -> StreamingQuery:
    """Label each study when its findings arrive, and relabel earlier studies if it is positive.

    The table also stores each study's own ``reading_count`` and ``is_positive`` flag, which is
    all the state that later micro-batches need about previous findings.
    """
    labels = sink.table(sort_by=[_PATIENT_KEY])
    studies = get_timestamped_studies(db)

    def upsert_labels(readings: DataFrame, tag: str) -> None:
        reading_stats = readings.groupBy("study_id").agg(
            count("*").alias("reading_count"),
            bool_or("is_positive").alias("is_positive"),
        )
        df = align_labels(studies, reading_stats, "study_id").withColumn(
            "saved_label", lit(None)
        )
        if labels.exists():
            existing = filter_by_batch_keys(labels.read(), df, _PATIENT_KEY)
            df = df.unionByName(existing.withColumnRenamed(task.target, "saved_label"))
        merged = df.groupBy(*studies.columns).agg(
            F.sum("reading_count").alias("reading_count"),
            bool_or("is_positive").alias("is_positive"),
            # Null for a study with a new reading, so it is written even if its label is unchanged.
            expr(
                "if(every(saved_label IS NOT NULL), max(saved_label), NULL) AS saved_label"
            ),
        )
        changed = task.flag(merged).where(
            ~col(task.target).eqNullSafe(col("saved_label"))
        )
        labels.upsert(changed.drop("saved_label"), ["study_id"], tag)

    positive_flag = is_positive(task.finding, task.uncertain).alias("is_positive")
    return sink.process(
        findings,
        upsert_labels,
        _make_cohort_filter(db, "findings", "study_id", positive_flag),
    )


def stream_links(
    orders: DataFrame,
    db: CohortExtract,
    sink: StreamSink,
    task: LinkTask = PROCEDURE_LINKS,
) -> StreamingQuery:
    """Incrementally update the list of subsequent procedures for each patient and X-ray time."""
    links = sink.table(sort_by=[_PATIENT_KEY])
    key = ["study_time", "subject_id"]
    studies = get_timestamped_studies(db)
    item_index = build_item_index(db)

    def upsert_links(procedures: DataFrame, tag: str) -> None:
        updates = task.link(
            filter_by_batch_keys(studies, procedures, _PATIENT_KEY),
            procedures,
            item_index,
        )
        if links.exists():
            existing = filter_by_batch_keys(links.read(), procedures, _PATIENT_KEY)
            existing = existing.withColumnRenamed(task.target, "saved")
            merged = concat(task.target, coalesce("saved", array()))
            updates = lookup_join(updates, existing, key).select(
                *key, sort_array(merged).alias(task.target)
            )
        links.upsert(updates, key, tag)

    cohort_filter = _make_cohort_filter(
        db, "procedureevents", _PATIENT_KEY, "starttime", "itemid"
    )
    return sink.process(orders, upsert_links, cohort_filter)


def _make_cohort_filter(
    db: CohortExtract, table: str, *columns: Column | str
) -> BatchTransform:
    """Build a per-batch cohort filter. Unlike a stream, a batch is shuffled once for all keys."""
    return lambda batch: db.cut(table, batch).select(*columns)
