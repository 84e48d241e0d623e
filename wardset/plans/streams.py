"""Streaming jobs that read from ``inbox`` and incrementally update a table in ``output``.

New Parquet files for a raw table land under ``inbox/TABLE``. Without an ``interval``, a job
processes the files added since its last run and returns the table, which suits scheduled runs.
With one, such as ``"1 minute"``, it runs until stopped. The cohort, studies and dictionary come
from ``source``; they and the settings must not change while an ``output`` is in use.
"""

from pyspark.sql import DataFrame, SparkSession

from wardset.clinical.extract import CohortExtract
from wardset.clinical.settings import DEFAULT_SETTINGS, Settings
from wardset.operators.embeddings import Embedder
from wardset.streaming import labels, tables
from wardset.streaming.deliveries import ProcedureUpsertStore
from wardset.streaming.feeds import read_feed
from wardset.streaming.sinks import StreamSink


def run_measurements_stream(
    spark: SparkSession,
    source: str,
    inbox: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> DataFrame:
    """Update the cohort's numeric measurements as chart events arrive."""
    db = CohortExtract(spark, source, settings)
    sink = StreamSink(spark, output, interval)
    chart_events = read_feed(spark, inbox, "chartevents")
    return sink.result_of(tables.stream_measurements(chart_events, db, sink))


def run_studies_stream(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain one row per X-ray study as image metadata arrives."""
    sink = StreamSink(spark, output, interval)
    return sink.result_of(
        tables.stream_studies(read_feed(spark, inbox, "cxr_metadata"), sink)
    )


def run_findings_stream(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> DataFrame:
    """Emit incoming findings once image metadata for their study has arrived."""
    sink = StreamSink(spark, output, interval)
    findings, images = (
        read_feed(spark, inbox, name) for name in ("cxr_findings", "cxr_metadata")
    )
    return sink.result_of(tables.stream_findings(findings, images, sink))


def follow_image_files(
    spark: SparkSession,
    inbox: str,
    output: str,
    embedder: Embedder = Embedder(),
    interval: str | None = None,
) -> DataFrame:
    """Compute embeddings for image files as they arrive."""
    sink = StreamSink(spark, output, interval)
    files = read_feed(spark, inbox, "cxr_files")
    return sink.result_of(tables.stream_embeddings(files, sink, embedder))


def run_ventilation_labels_stream(
    spark: SparkSession,
    source: str,
    inbox: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> DataFrame:
    """Update the ventilation labels as procedure orders arrive."""
    db = CohortExtract(spark, source, settings)
    sink = StreamSink(spark, output, interval)
    orders = read_feed(spark, inbox, "procedureevents")
    return sink.result_of(labels.stream_onset_labels(orders, db, sink))


def run_pneumonia_labels_stream(
    spark: SparkSession,
    source: str,
    inbox: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> DataFrame:
    """Update the pneumonia labels as findings arrive."""
    db = CohortExtract(spark, source, settings)
    sink = StreamSink(spark, output, interval)
    findings = read_feed(spark, inbox, "cxr_findings")
    return sink.result_of(labels.stream_progression_labels(findings, db, sink))


def run_procedure_links_stream(
    spark: SparkSession,
    source: str,
    inbox: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> DataFrame:
    """Update the list of procedures that follow each X-ray as orders arrive."""
    db = CohortExtract(spark, source, settings)
    sink = StreamSink(spark, output, interval)
    return sink.result_of(
        labels.stream_links(read_feed(spark, inbox, "procedureevents"), db, sink)
    )


def merge_procedures(
    spark: SparkSession,
    source: str,
    delivery: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert a batch of late or corrected orders by ID, and return the ventilation labels."""
    store = ProcedureUpsertStore(CohortExtract(spark, source, settings), output)
    store.merge(spark.read.parquet(delivery))
    return store.labels.read()
