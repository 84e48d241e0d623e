"""Group spelling variants: rare words within edit distance 1 of a much more frequent word.

Candidate pairs come from the pivotal prefix filter of Deng, Li and Feng (2014). Bigrams are ranked
by ascending global frequency, and a word's three rarest form its prefix. Two non-overlapping prefix
bigrams are its pivots, and a single edit cannot affect both. For any pair at edit distance 1, the
word whose prefix ends at the lower rank therefore has a pivot in the other's prefix, offset by at
most one position. Pivots are indexed, prefixes probe the index, and the candidates are verified.

All steps are DataFrame expressions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_sort,
    col,
    collect_list,
    explode,
    expr,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    when,
    zeroifnull,
)

from wardset.functions.columns import named
from wardset.llm.frames import sanitise_text
from wardset.operators.joins import salted_join, lookup_join
from wardset.operators.ranking import dense_index
from wardset.sources.workspace import SaveFn, checkpoint_table, scratch_tables

# Matches runs of ASCII letters and the upper quarter of Latin-1, which has the accented letters.
LATIN_WORD = r"[A-Za-zÀ-ÿ]+"

_GRAM_LENGTH, _PREFIX_GRAMS, _PIVOTS = 2, 3, 2

# Possible (word length change, position shift of an unaffected bigram) pairs for a single edit.
_EDIT_OFFSETS = ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))

_BUCKET_KEYS = ["rank", "position", "length"]


def split_words(
    docs: DataFrame, text_col: str = "text", pattern: str = LATIN_WORD
) -> DataFrame:
    """A row per match of ``pattern``: the other columns, and the ``word`` with A-Z in lower case.

    A null text, or one without a match, gives no row.
    """
    matches = explode(regexp_extract_all(sanitise_text(text_col), lit(pattern), 0))
    # ASCII fast path: ``lower`` is equivalent to ``translate`` here and many times faster.
    lowercased = when(octet_length("word") == length("word"), lower("word"))
    lowercased = lowercased.otherwise(
        translate("word", ascii_uppercase, ascii_lowercase)
    )
    words = docs.withColumn("word", matches).withColumn("word", lowercased)
    return words if text_col == "word" else words.drop(text_col)


def group_spelling_variants(
    occurrences: DataFrame,
    word_col: str = "word",
    min_length: int = 6,
    min_count: int = 5,
    factor: float = 5,
    bucket_words: int = 16,
) -> DataFrame:
    """Return one row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Only words with at least ``min_length`` code points and a row count ``n`` of at least
    ``min_count`` are included. Duplicate rows are counted and nulls are ignored. ``n_near`` is the
    number of neighbours at Levenshtein distance 1, measured in code points. The most frequent
    neighbour (ties broken by code-point order) becomes the ``form`` if its count ``form_n`` is at
    least ``factor * n``; otherwise both are null. ``root`` is the end of the chain of forms and
    identifies the group. The result is empty if no word qualifies.

    Candidates are never capped or sampled. Index buckets larger than ``bucket_words`` are split,
    which does not affect the result.
    """
    if min_length <= _PREFIX_GRAMS or factor <= 1:
        raise ValueError(f"min_length must exceed {_PREFIX_GRAMS}, and factor 1")
    words = occurrences.select(named(word_col).cast("string").alias("word"))
    counts = (
        words.where(length("word") >= min_length)
        .groupBy("word")
        .count()
        .toDF("word", "n")
    )
    with scratch_tables(occurrences.sparkSession) as save:
        frequent_words = counts.where(col("n") >= min_count)
        vocabulary = save(
            frequent_words.withColumn("id", monotonically_increasing_id())
        )
        pairs = _find_similar_pairs(
            save(_with_prefixes(vocabulary, save)), bucket_words, save
        )
        symmetric_pairs = pairs.selectExpr("inline(array((a, b), (b AS a, a AS b)))")
        neighbours = symmetric_pairs.groupBy("a.word").agg(
            F.count("*").alias("n_near"), expr("min_by(b, (-b.n, b.word)) AS best")
        )
        form = when(col("best.n") >= factor * col("n"), col("best"))
        forms = save(
            vocabulary.join(neighbours, "word", "left").select(
                *("word", form["word"].alias("form"), "n"),
                *(zeroifnull("n_near").alias("n_near"), form["n"].alias("form_n")),
            )
        )
        forms_with_roots = forms.join(_resolve_roots(forms, save), "word", "left")
        columns = (
            "word",
            "form",
            "coalesce(root, word) AS root",
            "n",
            "n_near",
            "form_n",
        )
        return checkpoint_table(forms_with_roots.selectExpr(*columns))


def select_rarest_disjoint_ngrams(grams: list[Column], count: int) -> Column:
    """Select the ``count`` non-overlapping n-grams with the lowest total ``frequency``.

    ``grams`` are structs sorted by ascending ``position``. Uses dynamic programming: each iteration
    grows the selections by one n-gram and keeps the lowest-cost selection ending at each n-gram.
    """

    def build_selection(cost: Column, selected: Column) -> Column:
        return when(
            cost.isNotNull(), struct(cost.alias("cost"), selected.alias("grams"))
        )

    def extend_selection(gram: Column, previous: list[tuple[Column, Column]]) -> Column:
        max_pos = gram["position"] - _GRAM_LENGTH
        best = array_min(
            array(*(when(last["position"] <= max_pos, s) for last, s in previous))
        )
        return build_selection(
            best["cost"] + gram["frequency"], array_append(best["grams"], gram)
        )

    states = [(gram, build_selection(gram["frequency"], array(gram))) for gram in grams]
    for _ in range(count - 1):
        states = [
            (g, extend_selection(g, states[:i])) for i, (g, _) in enumerate(states) if i
        ]
    return array_min(array(*(best for _, best in states)))["grams"]


def _with_prefixes(vocabulary: DataFrame, save: SaveFn) -> DataFrame:
    """Return each ``entry`` with its ``prefix``, ``pivots`` and ``order`` (last prefix rank, id)."""
    bigrams_expr = (
        "zip_with(letters, slice(letters, 2, size(letters)), (a, b) -> a || b)"
    )
    grams = (
        vocabulary.selectExpr("id", "split(word, '') AS letters")
        .selectExpr("id", f"posexplode({bigrams_expr}) AS (position, gram)")
        .where("gram IS NOT NULL")
    )
    gram_counts = save(
        grams.groupBy("gram").count().selectExpr("(count AS frequency, gram) AS key")
    )
    ranks = save(dense_index(gram_counts, "key", index="rank").select("key.*", "rank"))
    ranked_grams = sort_array(collect_list(struct("rank", "position", "frequency")))
    # An edit can add two bigrams, so a duplicate of a pivot can sort two entries past the prefix.
    rarest = F.slice(ranked_grams, 1, _PREFIX_GRAMS + _GRAM_LENGTH).alias("rarest")
    words = (
        lookup_join(grams, ranks, ["gram"], "inner")
        .groupBy("id")
        .agg(rarest)
        .join(vocabulary, "id")
    )
    last_rank = col("rarest")[_PREFIX_GRAMS - 1]["rank"]
    prefix_by_position = array_sort(
        F.slice("rarest", 1, _PREFIX_GRAMS), lambda a, b: a["position"] - b["position"]
    )
    pivot_candidates = [col("choices")[i] for i in range(_PREFIX_GRAMS)]
    return words.withColumn("choices", prefix_by_position).select(
        struct("word", "n").alias("entry"),
        struct(last_rank.alias("rank"), "id").alias("order"),
        F.filter("rarest", lambda gram: gram["rank"] <= last_rank).alias("prefix"),
        select_rarest_disjoint_ngrams(pivot_candidates, _PIVOTS).alias("pivots"),
    )


def _find_similar_pairs(words: DataFrame, bucket_words: int, save: SaveFn) -> DataFrame:
    """Return the distinct word pairs at edit distance 1, as entries ``a`` and ``b``.

    Bigrams have low cardinality, so even rare ones produce large buckets in a large vocabulary.
    An edit leaves one half of a word unchanged, so splitting those buckets by half loses no pairs.
    """
    index = words.selectExpr(
        "entry", "order", "length(entry.word) AS length", "inline(pivots)"
    )
    offsets_sql = ", ".join(
        f"({delta} AS grow, {shift} AS shift)" for delta, shift in _EDIT_OFFSETS
    )
    probes = (
        words.selectExpr("entry", "order", "inline(prefix)")
        .selectExpr("*", f"inline(array({offsets_sql}))")
        .withColumn("position", expr("position + shift"))
        .withColumn("length", expr("length(entry.word) + grow"))
    )
    buckets = save(
        index.groupBy(_BUCKET_KEYS).agg(
            (F.count("*") > bucket_words).alias("is_crowded")
        )
    )
    left_half = "left(entry.word, length DIV 2)"
    right_half = "right(entry.word, (length + 1) DIV 2)"
    half_hashes = (
        f"if(is_crowded, array(hash(0, {left_half}), hash(1, {right_half})), array(0))"
    )

    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        return lookup_join(df, buckets, _BUCKET_KEYS, "inner").selectExpr(
            *_BUCKET_KEYS,
            f"explode({half_hashes}) AS half",
            f"entry AS {alias}",
            f"order AS {alias}_order",
        )

    return (
        salted_join(
            prepare_join_side(index, "a"),
            prepare_join_side(probes, "b"),
            [*_BUCKET_KEYS, "half"],
            slice_rows=1_024,
        )
        .where("a_order < b_order AND levenshtein(a.word, b.word, 1) = 1")
        .select("a", "b")
        .distinct()
    )


def _resolve_roots(forms: DataFrame, save: SaveFn) -> DataFrame:
    """Resolve the root of each ``word`` that has a form, using pointer jumping (path doubling)."""
    roots = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = save(lookup_join(roots, roots.toDF("root", "next"), ["root"]))
        if next_hops.where("next IS NOT NULL").isEmpty():
            return roots
        roots = next_hops.selectExpr("word", "coalesce(next, root) AS root")
