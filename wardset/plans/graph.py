"""Jobs that prepare the tables for graph learning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from wardset.clinical.database import Database
from wardset.clinical.extract import open_database, with_vectors
from wardset.clinical.recording import open_with_recording_times, with_known_time
from wardset.clinical.schema import KEY_OWNERS
from wardset.clinical.settings import DEFAULT_SETTINGS, Settings
from wardset.clinical.tasks import get_timestamped_studies
from wardset.operators import graph, ranking
from wardset.operators.embeddings import EMBEDDING_COL, EMBEDDING_OK_COL
from wardset.operators.joins import stack_tables
from wardset.operators.splits import temporal_split
from wardset.operators.subgraphs import TemporalGraph, inherit_parent_time, index_nodes
from wardset.session import map_concurrently
from wardset.sources.saved import save_table
from wardset.sources.tables import Source
from wardset.sources.workspace import (
    checkpoint_table,
    resolve_output_folder,
    removing_intermediates,
)

_INDEXED_KEYS = {
    "itemid": "d_items",
    "study_id": "cxr_metadata",
    "orderid": "procedureevents",
}


def dense_index(spark: SparkSession, source: str) -> DataFrame:
    """Assign contiguous zero-based node indices to all item codes, studies and orders."""
    tables = Source(spark, source)
    keys = {
        key: tables[name].select(key).toDF("key_value")
        for key, name in _INDEXED_KEYS.items()
    }
    return ranking.dense_index(
        stack_tables(keys, "key_name"), "key_value", by=["key_name"]
    )


def remap_keys(spark: SparkSession, source: str) -> DataFrame:
    """Map each measurement's stay and item keys to node indices, dropping unmatched rows."""
    tables = Source(spark, source)
    measurements = tables["chartevents"].select(
        "stay_id", "itemid", "charttime", "value"
    )
    for key, index_col in (("itemid", "item_index"), ("stay_id", "stay_index")):
        # Checkpoint to get size statistics, so a small index is broadcast to avoid a shuffle.
        index = checkpoint_table(ranking.dense_index(tables[KEY_OWNERS[key]], key))
        measurements = ranking.remap_keys(measurements, index, key, index_col)
    return measurements


def graph_edges(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save the database as a graph in ``output/nodes`` and ``output/edges``; return the edges."""
    folder = resolve_output_folder(spark, output, "graph")
    db = open_database(spark, source, settings)
    tables = {name: db[name] for name in db if name in KEY_OWNERS.values()}
    nodes = save_table(
        graph.graph_nodes(tables), f"{folder}/nodes", "nodes", ["table_name"]
    )
    return save_table(graph.graph_edges(tables, nodes), f"{folder}/edges", "edges")


def sample_study_subgraphs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    hops: int = 2,
    neighbours: int = 128,
) -> DataFrame:
    """Sample and save a temporal subgraph for each study, using its patient as the seed node.

    Each hop samples the latest ``neighbours`` per node and table, excluding nodes after the study
    time. Findings inherit their study's timestamp. Each table's nodes, with their columns and the
    image embeddings, are written to ``output/nodes/TABLE``. Sampled edges are written to
    ``output/subgraphs``, partitioned by split.
    """
    db = open_database(spark, source, settings)
    return _save_subgraphs(db, output, hops, neighbours, as_recorded=False)


def sample_recorded_subgraphs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    hops: int = 2,
    neighbours: int = 128,
) -> DataFrame:
    """Sample and save each study's subgraph using only events recorded by the study time.

    Like ``sample_study_subgraphs``, but measurements and procedures use ``known_time`` as their
    timestamp, so neighbours are ranked by when they became known. If the source is a built
    database, it must include recording times.
    """
    db = open_with_recording_times(spark, source, settings)
    return _save_subgraphs(db, output, hops, neighbours, as_recorded=True)


def _save_subgraphs(
    db: Database, output: str | None, hops: int, neighbours: int, as_recorded: bool
) -> DataFrame:
    folder = resolve_output_folder(db.spark, output, "subgraphs")

    def get_timestamped_table(name: str) -> DataFrame:
        if name == "findings":
            return inherit_parent_time(db, name, "study_id")
        return with_known_time(db, name) if as_recorded else db[name]

    def save_nodes(name: str) -> DataFrame:
        df = get_timestamped_table(name)
        with removing_intermediates():
            indexed = index_nodes(df.drop(EMBEDDING_COL, EMBEDDING_OK_COL))
            indexed = with_vectors(db, indexed) if name == "studies" else indexed
            return save_table(indexed, f"{folder}/nodes/{name}", name)

    nodes = map_concurrently(db.spark, save_nodes, db)
    studies = temporal_split(get_timestamped_studies(db), "study_time", db.cutoffs)
    seeds = ranking.remap_keys(studies, nodes["patients"], "subject_id")
    seeds = seeds.select(struct("study_id", "split"), "study_time", "subject_id")
    with removing_intermediates():
        sampled_edges = TemporalGraph.of(nodes).sample(
            seeds, "patients", hops, neighbours
        )
        keys = "seed.study_id", "hop", "src_table", "dst_table", "seed.split"
        subgraphs = sampled_edges.select(*keys, "src_indices", "dst_indices")
        return save_table(
            subgraphs, f"{folder}/subgraphs", "subgraphs", partition_by=["split"]
        )
