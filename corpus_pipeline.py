"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the directory of the source
tables (``documents``, ``labels`` and ``benchmark``). Every stage but the last preserves the input
schema, regardless of column names. Text is never truncated, and null text is treated as empty.
An empty input passes through every stage and produces no shards.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardset.llm.decontamination import drop_contaminated, match_benchmark
from wardset.llm.domains import fit_domain_classifier
from wardset.llm.frames import unique_column_name
from wardset.llm.jobs import SHARD_BYTES, THRESHOLD, train_quality_model
from wardset.llm.mixing import apply_mix, plan_mix
from wardset.llm.near_duplicates import drop_near_duplicates
from wardset.llm.quality import score_quality
from wardset.llm.sharding import assign_shards, build_shard_directory
from wardset.sources.tables import scan_table
from wardset.sources.workspace import checkpoint_table, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below the quality threshold. Keep all if none are labelled.

    Scores depend only on ``text`` and ``n_chars`` (both nullable), so duplicates score the same.
    """
    model = train_quality_model(docs, scan_table(spark, sf_dir, "labels"))
    score_col = unique_column_name()
    return (
        score_quality(docs, model, score_col=score_col)
        .where(col(score_col) >= THRESHOLD)
        .drop(score_col)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Blank texts are not treated as duplicates, and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or reparameterised benchmark item.

    Rows sharing an id are kept or dropped together. Blank texts and rows with a null id are kept.
    """
    return drop_contaminated(
        docs, match_benchmark(docs, scan_table(spark, sf_dir, "benchmark"))
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant languages to rebalance the corpus, including rows with a null ``lang``.

    Rows sharing an id (including null) are kept or dropped together. Blank texts are sampled at
    the average rate. Rare languages are kept in full, as is a corpus with at most one language.
    """
    return apply_mix(docs, plan_mix(docs, fit_domain_classifier(docs, "lang")))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard_id`` and co-locate the documents of each shard.

    Every row gets a shard, and duplicate rows share one. An existing ``shard_id`` is overwritten.
    """
    return assign_shards(docs, build_shard_directory(docs, SHARD_BYTES))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_domains),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, saving each output as Parquet for the next stage to read."""
    docs = scan_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as save:
        for stage in upstream_stages:
            docs = save(stage(spark, docs, sf_dir))
        return checkpoint_table(final_stage(spark, docs, sf_dir))
