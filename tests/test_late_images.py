"""Tests that late-arriving images rewrite only the affected studies, regardless of table size."""

import shutil

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows
from tests.test_scale import shuffled_columns
from wardset.clinical.build import ComputedVectors, DatabaseBuild
from wardset.clinical.settings import Settings
from wardset.operators.embeddings import EMBEDDING_COL, EMBEDDING_OK_COL
from wardset.plans.database import refresh_database
from wardset.sources.image_store import ImageFolder
from wardset.sources.saved import SavedTable

STUDIES_ONLY = Settings(tables=["studies"])


@pytest.mark.parametrize("in_folder", [False, True])
def test_refresh_writes_only_newly_embedded_studies(
    spark, hospital, tmp_path, large_scale, in_folder
):
    source = shutil.copytree(hospital, tmp_path / "source")
    db_dir = tmp_path / "db"
    files = pq.read_table(source / "cxr_files.parquet")
    image_dir = str(tmp_path / "images")

    def write_images(count: int) -> None:
        pq.write_table(files[:count], source / "cxr_files.parquet")
        if in_folder:
            ImageFolder(image_dir).write(
                spark.read.parquet(str(source / "cxr_files.parquet"))
            )

    vector_provider = ComputedVectors(image_folder=image_dir if in_folder else None)
    build_args = spark, str(source), str(db_dir), STUDIES_ONLY, vector_provider
    studies = SavedTable(spark, str(db_dir / "studies"))
    write_images(len(files) // 3)
    DatabaseBuild(*build_args).run()
    for count in (2 * len(files) // 3, len(files)):
        num_embedded_before = studies.read().where(EMBEDDING_OK_COL).count()
        write_images(count)
        changes = refresh_database(*build_args)
        num_new = studies.read().where(EMBEDDING_OK_COL).count() - num_embedded_before
        assert (
            spark.read.parquet(str(db_dir / "studies" / studies.version)).count()
            == num_new
            > 0
        )
        assert_rows(changes.select("rows_added", "rows_removed"), [(num_new, num_new)])
        for df in (changes, studies.read()):
            assert not any(EMBEDDING_COL in columns for columns in shuffled_columns(df))
    write_images(len(files))
    assert_rows(
        refresh_database(*build_args).select("rows_added", "rows_removed"), [(0, 0)]
    )
    rebuilt = DatabaseBuild(spark, hospital, tmp_path / "fresh", STUDIES_ONLY).run()[
        "studies"
    ]
    assert_rows(studies.read(), rebuilt.collect(), tolerance=0)
