"""DuckDB reference queries used to test the image jobs that require no decoding."""

from wardset.plans.extraction_sql import TIMED_IMAGES

_PATH = """
    'files/p' || left(subject_id::VARCHAR, 2) || '/p' || subject_id || '/s' || study_id || '/'
    || dicom_id || '.jpg'
"""

IMAGE_CATALOG = f"""
    SELECT dicom_id, subject_id, study_id, image_time, {_PATH} AS path, place = 1 AS is_earliest
    FROM ({TIMED_IMAGES})
"""

IMAGE_CHECKSUMS = f"""
    SELECT dicom_id, path, content IS NOT NULL AS found, octet_length(content) AS byte_count,
           sha256(content) AS sha256
    FROM (SELECT dicom_id, {_PATH} AS path FROM cxr_metadata) LEFT JOIN cxr_files USING (path)
"""

# Supports baseline JPEG and 8-bit non-palette PNG. The list maps each PNG color type to its
# channel count.
MEMORY_REQUIREMENTS = """
    WITH headers AS (
        SELECT path,
            regexp_extract(hex(content), '^FFD8(?:..)*?FFC0....08(....)(....)(..)(?:..)*?FFDA',
                           ['height', 'width', 'channels']) AS jpeg,
            regexp_extract(hex(content), '^89504E47.{24}(.{8})(.{8})08(..)',
                           ['width', 'height', 'color']) AS png
        FROM cxr_files
    )
    SELECT path, try_cast('0x' || jpeg.height || png.height AS INTEGER) AS height,
           try_cast('0x' || jpeg.width || png.width AS INTEGER) AS width,
           coalesce(try_cast(jpeg.channels AS INTEGER),
                    [1, NULL, 3, NULL, 2, NULL, 4][try_cast(png.color AS INTEGER) + 1]) AS channels,
           height::BIGINT * width * channels AS whole_bytes,
           if(height::BIGINT * width > 4 * 224 * 224, least(height, 32), height)::BIGINT
               * width * channels AS square_bytes,
           CASE WHEN whole_bytes <= 64 * 1024 * 1024 THEN 'whole'
                WHEN square_bytes <= 64 * 1024 * 1024 THEN 'square'
                WHEN height IS NOT NULL THEN 'nothing' END AS fits
    FROM headers
"""

STORED_FILES = """
    SELECT path, modified_at, octet_length(content) AS byte_count, sha256(content) AS sha256
    FROM cxr_files
"""
