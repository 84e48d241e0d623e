import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.compare import assert_rows, values
from tests.llm.prose import generate_prose, with_clashing_columns
from wardset.sources.tables import scan_table
from wardset.sources.workspace import checkpoint_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

CLEAN_TEXTS = {
    n: generate_prose(n, 100, "north" if n % 6 else "south") for n in range(300)
}
# Synthetic low-quality, duplicate and benchmark-contaminated texts.
LOW_QUALITY_TEXTS = {
    n: generate_prose(n).upper().replace(" ", "!! ") for n in range(300, 340)
}
DUPLICATE_TEXTS = {
    400: CLEAN_TEXTS[1],
    401: CLEAN_TEXTS[2] + " more",
    402: "one " + CLEAN_TEXTS[2],
}
CONTAMINATED_TEXTS = {500: f"{generate_prose(500)} {generate_prose('question', 20)}"}

EDGE_CASE_ROWS = {
    "only nulls": (None, None, None, None, None),
    "null id": (None, CLEAN_TEXTS[1], "north", "web", len(CLEAN_TEXTS[1])),
    "null text": (340, None, "north", "web", None),
    "empty text": (342, "", None, None, 0),
    "null facts": (2, CLEAN_TEXTS[2], None, None, None),
    "repeated": (4, CLEAN_TEXTS[4], "north", "web", len(CLEAN_TEXTS[4])),
    "repeated again": (4, CLEAN_TEXTS[4], "north", "web", len(CLEAN_TEXTS[4])),
    "tied text": (8, CLEAN_TEXTS[4], "north", "web", len(CLEAN_TEXTS[4])),
    "long leak": (
        10,
        f"{generate_prose(10, 100_000)} {generate_prose('question', 20)}",
        "north",
        "web",
        500_000,
    ),
}

# Column names used in the operators' outputs or in the stages' other input tables.
RESULT_COLUMN_NAMES = (
    "quality score component_id item_id n_tokens posteriors rate shard_id".split()
)


def write_source(table, output_dir, texts: dict) -> str:
    def make_row(doc_id: int, text: str | None) -> tuple:
        lang = None if doc_id % 7 == 0 else "north" if doc_id % 6 else "south"
        return doc_id, text, lang, None, None if text is None else len(text)

    rows = [make_row(doc_id, text) for doc_id, text in texts.items()]
    tables = {
        "documents": with_clashing_columns(table(DOCUMENT_SCHEMA, *rows, *rows[:1])),
        "labels": table(
            "doc_id long, quality int", *((n, int(n < 300)) for n in range(0, 343, 2))
        ),
        "benchmark": table(
            "item_id long, text string", (1, generate_prose("question", 20))
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_each_stage_drops_expected_documents(spark, table, tmp_path):
    source_dir = write_source(
        table,
        tmp_path,
        CLEAN_TEXTS
        | LOW_QUALITY_TEXTS
        | {340: None, 342: ""}
        | DUPLICATE_TEXTS
        | CONTAMINATED_TEXTS,
    )
    docs = input_docs = scan_table(spark, source_dir, "documents")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = checkpoint_table(stage(spark, docs, source_dir))
        ids_by_stage[name] = values(docs, "doc_id")
    assert ids_by_stage["quality"] == [
        0,
        *CLEAN_TEXTS,
        *DUPLICATE_TEXTS,
        *CONTAMINATED_TEXTS,
    ]
    assert ids_by_stage["near_duplicates"] == [*CLEAN_TEXTS, *CONTAMINATED_TEXTS]
    assert ids_by_stage["decontamination"] == [*CLEAN_TEXTS]
    n_south = sum(n % 6 == 0 for n in ids_by_stage["mixing"])
    assert n_south / len(ids_by_stage["mixing"]) == pytest.approx(
        1 / (1 + 5**0.7), abs=0.04
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"] and docs.columns == [
        *input_docs.columns,
        "shard_id",
    ]


@pytest.fixture(scope="module")
def source_without_documents(table, tmp_path_factory) -> str:
    return write_source(table, tmp_path_factory.mktemp("corpus"), {})


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality", {"only nulls", "null text", "empty text"}),
        ("near_duplicates", {"repeated again", "tied text"}),
        ("decontamination", {"long leak"}),
        ("mixing", set()),
        ("sharding", set()),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(
    spark, table, source_without_documents, name, dropped
):
    base_docs = table(DOCUMENT_SCHEMA, *EDGE_CASE_ROWS.values())
    docs = with_clashing_columns(base_docs).withColumns(
        dict.fromkeys(RESULT_COLUMN_NAMES, lit("extra"))
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, source_without_documents)
    if name == "sharding":
        assert set(values(result, "shard_id")) == {1}
        result = result.drop("shard_id")
        docs = docs.drop("shard_id")
    extra_values = ("extra",) * (len(docs.columns) - len(base_docs.columns))
    assert result.dtypes == docs.dtypes
    assert_rows(
        result,
        [
            row + extra_values
            for case, row in EDGE_CASE_ROWS.items()
            if case not in dropped
        ],
    )


def test_mixing_with_edge_cases_downsamples_dominant_language_and_keeps_rare_language(
    spark, table
):
    rows = [
        (1_000 + n, CLEAN_TEXTS[n], "north" if n % 6 else "south", None, None)
        for n in CLEAN_TEXTS
    ]
    rows += [row for case, row in EDGE_CASE_ROWS.items() if case != "long leak"]
    docs = table(
        DOCUMENT_SCHEMA, *rows, (9, generate_prose(9, 12, "east"), "east", None, None)
    )
    sampled_ids = values(
        corpus_pipeline.mix_domains(spark, with_clashing_columns(docs), ""), "doc_id"
    )
    assert (
        9 in sampled_ids
        and sampled_ids.count(4) in (0, 2)
        and sampled_ids.count(None) in (0, 2)
    )
    assert len(sampled_ids) == pytest.approx(50 * (1 + 5**0.7), rel=0.12)


def test_empty_corpus_produces_no_shards(spark, source_without_documents):
    assert corpus_pipeline.run(spark, source_without_documents).isEmpty()
