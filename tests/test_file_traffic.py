"""Test that small image files are shuffled directly into their study's bucket."""

from tests.compare import assert_rows
from tests.test_scale import shuffled_columns
from wardset.clinical.extract import CohortExtract
from wardset.clinical.studies import embed_studies, resolve_image_store
from wardset.functions.paths import image_path, parse_study_id
from wardset.operators.embeddings import Embedder
from wardset.sources.buckets import BucketSpec
from wardset.sources.image_store import ImageTable

BUCKETS = BucketSpec("study_id", 3)


def test_files_are_bucketed_in_one_shuffle(spark, hospital, large_scale):
    db = CohortExtract(spark, hospital)
    args = db["studies"], resolve_image_store(db.source), Embedder()
    vectors = embed_studies(*args, buckets=BUCKETS)
    assert sum("content" in columns for columns in shuffled_columns(vectors)) == 1
    assert vectors.rdd.getNumPartitions() == BUCKETS.number
    assert_rows(vectors, embed_studies(*args).collect(), tolerance=0)


def test_bucketed_fetch_matches_exact_paths_only(table):
    rows = [
        *[(10, 5, "a")] * 2,
        (11, 5, "a"),
        (10, -6, "s7/b"),
        (None, 8, "c"),
        (1, None, "d"),
    ]
    images = table("subject_id long, study_id long, dicom_id string", *rows)
    images = images.withColumn("path", image_path())
    paths = [
        "p10/p10/s5/a.jpg",
        "p10/p10/s5/a.JPG",
        "p10/p10/s05/a.jpg",
        "p10/p10/s-6/s7/b.jpg",
    ]
    paths += ["pnull/pnull/s8/c.jpg", f"p10/p10/s{'9' * 30}/a.jpg", "notes.txt"]
    files = [(f"files/{path}", path.encode()) for path in paths]
    store = ImageTable(
        table("path string, content binary", *files, files[0], (None, b"x"))
    )
    assert_rows(
        store.fetch_into(BUCKETS, images, parse_study_id()),
        store.fetch(images).collect(),
    )
