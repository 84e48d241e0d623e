"""Streaming counterparts of the extraction and embedding jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from wardset.clinical.extract import CohortExtract
from wardset.clinical.studies import image_sort_keys, image_time
from wardset.operators.cleaning import replace_nan
from wardset.operators.embeddings import Embedder
from wardset.operators.groups import first_row
from wardset.operators.joins import lookup_join, filter_by_batch_keys
from wardset.sources.sizes import repartition_if_small
from wardset.sources.workspace import checkpoint_table
from wardset.streaming.sinks import StreamSink


def stream_measurements(
    chartevents_df: DataFrame, extract: CohortExtract, sink: StreamSink
) -> StreamingQuery:
    """Append the cohort's purely numeric measurements as chart events arrive."""
    return sink.append(
        chartevents_df, lambda batch_df: extract.cut("chartevents", batch_df)
    )


def stream_studies(images_df: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Upsert one row per study, updating it when an earlier image of the study arrives late."""
    first_image = first_row(["subject_id", "dicom_id", "study_time"], image_sort_keys())
    studies_df = (
        images_df.withColumn("study_time", image_time())
        .groupBy("study_id")
        .agg(first_image.alias("first"), count("*").alias("image_count"))
    )
    return sink.upsert(
        studies_df.select("study_id", "first.*", "image_count"), ["study_id"]
    )


def stream_embeddings(
    files_df: DataFrame, sink: StreamSink, embedder: Embedder = Embedder()
) -> StreamingQuery:
    """Append an embedding for each incoming image file; corrupt files get a zero vector."""
    # Micro-batches run in a cloned session, so the decoder must be registered before it is cloned.
    embedder = replace(embedder, decoder=embedder.decoder_for(sink.spark))
    return sink.append(
        files_df.select("path", "content"),
        lambda df: embedder.embed(repartition_if_small(df)),
    )


def stream_findings(
    findings_df: DataFrame, images_df: DataFrame, sink: StreamSink
) -> StreamingQuery:
    """Append each findings row once both it and its study have arrived, in either order.

    A row that arrives before its study is buffered once in the auxiliary table ``held`` and emitted
    by the batch in which that study first appears; ``get_pending_findings`` returns the rows still
    pending. A stream-stream join would have to keep every findings row in state indefinitely.
    """
    output_table = sink.table()
    buffer_table, studies_table = (
        sink.table(name, sort_by=["study_id"]) for name in ("held", "studies")
    )
    finding_events_df = replace_nan(findings_df).withColumn("is_image", lit(False))
    image_events_df = images_df.select("study_id", lit(True).alias("is_image"))
    events_df = finding_events_df.unionByName(image_events_df, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        known_studies_df = batch_df.limit(0)
        if studies_table.exists():
            known_studies_df = filter_by_batch_keys(
                studies_table.read(), batch_df, "study_id"
            )
        known_studies_df = known_studies_df.select(
            "study_id", lit(True).alias("is_known")
        )
        flagged_df = checkpoint_table(
            lookup_join(batch_df, known_studies_df, ["study_id"]).fillna(
                {"is_known": False}
            )
        )
        new_studies_df = (
            flagged_df.where("is_image AND NOT is_known").select("study_id").distinct()
        )
        matched_df = flagged_df.where("is_known AND NOT is_image").select(
            findings_df.columns
        )
        unmatched_df = flagged_df.where("NOT is_known AND NOT is_image").select(
            findings_df.columns
        )
        pending_df = unmatched_df
        if buffer_table.exists():
            pending_df = unmatched_df.unionByName(
                filter_by_batch_keys(buffer_table.read(), new_studies_df, "study_id")
            )
        output_table.append(
            matched_df.union(
                lookup_join(pending_df, new_studies_df, ["study_id"], "left_semi")
            ),
            tag,
        )
        buffer_table.append(
            lookup_join(unmatched_df, new_studies_df, ["study_id"], "left_anti"), tag
        )
        # Write studies last, so a batch replayed after an earlier failure still sees them as new.
        studies_table.append(new_studies_df, tag)

    return sink.process(events_df, process_batch)


def get_pending_findings(sink: StreamSink) -> DataFrame:
    """Return the rows buffered by ``stream_findings`` whose study has not arrived yet."""
    buffered_df = sink.table("held").read()
    studies_df = sink.table("studies").read()
    return lookup_join(buffered_df, studies_df, ["study_id"], "left_anti")
