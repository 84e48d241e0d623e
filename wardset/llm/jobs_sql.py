"""DuckDB reference queries used by tests to verify the corpus jobs that are expressible in SQL."""

EXACT_DUPLICATE_GROUPS = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS digest
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, digest AS text_sha256
FROM digests
WINDOW copies AS (PARTITION BY digest)
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), in_common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT c.doc_id, c.other
    FROM in_common c JOIN sizes a ON a.doc_id = c.doc_id JOIN sizes b ON b.doc_id = c.other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(other) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sizes s
"""

# Quality rule columns that can be computed without compressing the text.
TEXT_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS first,
           unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS run
    FROM texts
), repeated AS (
    SELECT doc_id, unnest(range(first, first + 8)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts
LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS places FROM repeated GROUP BY ALL) USING (doc_id)
"""


def build_variant_groups_sql(words_query: str) -> str:
    """Build a query that groups spelling variants in the ``word`` column of ``words_query``.

    Words at edit distance 1 are found by deleting each character in turn.
    """
    return f"""
    WITH RECURSIVE words AS (
        SELECT word, count(*) AS n FROM ({words_query})
        WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
    ), gaps AS (
        SELECT word, word[:place - 1] AS front, word[place + 1:] AS back
        FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
    ), shortened AS (
        SELECT gaps.word, words.word AS other FROM gaps JOIN words ON words.word = front || back
    ), near AS (
        SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (front, back)
        WHERE a.word <> b.word
        UNION SELECT word, other FROM shortened
        UNION SELECT other, word FROM shortened
    ), neighbours AS (
        SELECT near.word, count(*) AS near_count, first(other ORDER BY n DESC, other) AS best,
               max(n) AS best_n
        FROM near JOIN words ON words.word = other GROUP BY ALL
    ), forms AS (
        SELECT word, if(best_n >= 5 * n, best, NULL) AS form, n, coalesce(near_count, 0) AS n_near,
               if(best_n >= 5 * n, best_n, NULL) AS form_n
        FROM words LEFT JOIN neighbours USING (word)
    ), roots AS (
        SELECT word, word AS root FROM forms WHERE form IS NULL
        UNION ALL SELECT forms.word, root FROM forms JOIN roots ON roots.word = forms.form
    )
    SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
    """


DOCUMENT_WORDS = r"""
SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[a-z\x{C0}-\x{FF}]+')) AS word
FROM documents
"""

SPELLING_VARIANTS = build_variant_groups_sql(DOCUMENT_WORDS)
