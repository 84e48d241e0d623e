"""DuckDB reference queries used to test the jobs that read cached embeddings."""

from wardset.plans.extraction_sql import WITH_TABLES

VECTOR_COLUMNS = """
    coalesce(image_embedding, list_resize([]::FLOAT[], 1024, 0)) AS image_embedding,
    coalesce(len(list_filter(image_embedding, lambda x: x <> 0)) > 0, false) AS embedding_ok
"""

STUDIES_WITH_VECTORS = f"""
    {WITH_TABLES}
    SELECT study_id, subject_id, study_time, {VECTOR_COLUMNS}
    FROM studies LEFT JOIN embedding_cache USING (study_id)
"""

POOLED_FEATURES = """
    SELECT study_id, CASE WHEN len(image_embedding) = 1024 AND list_count(image_embedding) = 1024
        THEN list_transform(
            range(16), lambda c: list_avg(image_embedding[64 * c + 1 : 64 * c + 64])::FLOAT)
        END AS pooled
    FROM embedding_cache
"""
