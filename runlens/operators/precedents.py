"""Match each unsolved failure to the most similar failure that an engineer has fixed.

Similarity is the Jaccard index of two error messages' word sets. Errors come from a few templates,
so almost all pairs share words. Failures are deduplicated by word set, then matched in two steps:

1. MinHash LSH finds an initial match cheaply. For each hash function, a set is bucketed by its
   1, 2, 4 and 8 lowest word hashes, and the smallest solved sets in each bucket become candidates.
2. An exact prefix-filter join (Bayardo, Ma and Srikant, 2007) finds the best of all solved sets.
   The initial match only gives a lower bound on similarity, which limits the rare words to join on.

Broadcast joins are deliberately avoided. Arrays of template words take a few bytes each in Parquet
but hundreds in memory, so a table that Spark estimates to be small can exhaust driver memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from runlens.functions.text import distinct_words
from runlens.operators.ordering import top_n_per_group
from runlens.operators.reviews import get_latest_fix_notes
from runlens.session import as_work_table, cut_lineage

_KEY_LENGTHS = (1, 2, 4, 8)
_CANDIDATES_PER_BUCKET = 2
_BLOCK_ROWS = 512


def similar_reviewed_failures(
    runs: DataFrame, reviews: DataFrame, min_similarity: float = 0.5, bands: int = 32
) -> DataFrame:
    """Return each unsolved failure with its best solved match's ID, `similarity` and `fix_note`.

    The match columns are null only if no solved failure shares a word and reaches `min_similarity`.
    The match and its similarity are exact. `bands` affects performance but never the result.
    """
    failures_df = cut_lineage(
        runs.filter("is_failure")
        .select("query_id", distinct_words("error_message").alias("words"))
        .filter(size("words") > 0)
        .join(
            _with_shuffle_hint(get_latest_fix_notes(reviews).drop("fixed_at")),
            "query_id",
            "left",
        )
    )
    solution = when(isnotnull("fix_note"), struct("query_id", "fix_note"))
    set_id = F.min("query_id").alias("set_id")
    word_sets_df = cut_lineage(
        failures_df.groupBy("words").agg(set_id, F.min(solution).alias("solution"))
    )
    solved_df = word_sets_df.filter("solution IS NOT NULL")
    match_lookup_df = solved_df.selectExpr(
        "set_id AS match_id", "words AS match_words", "solution"
    )
    words_lookup_df = word_sets_df.select("set_id", "words")
    intersection_size = size(array_intersect("words", "match_words"))
    lower_bounds_df = as_work_table(
        _find_candidate_pairs(word_sets_df, bands)
        .join(_with_shuffle_hint(match_lookup_df), "match_id")
        .join(_with_shuffle_hint(words_lookup_df), "set_id")
        .groupBy("set_id")
        .agg(
            F.max(intersection_size / size(array_union("words", "match_words"))).alias(
                "floor"
            )
        )
    )
    best_matches_df = (
        _find_best_matches(
            _build_suffixes(word_sets_df), lower_bounds_df, min_similarity
        )
        .join(_with_shuffle_hint(match_lookup_df), "match_id")
        .join(_with_shuffle_hint(words_lookup_df), "set_id")
    )
    solutions_df = solved_df.select(
        "words", "solution", lit(1.0).alias("similarity")
    ).union(best_matches_df.select("words", "solution", "similarity"))
    return (
        failures_df.filter("fix_note IS NULL")
        .join(_with_shuffle_hint(solutions_df), "words", "left")
        .selectExpr(
            "query_id",
            "solution.query_id AS match_query_id",
            "similarity",
            "solution.fix_note",
        )
    )


def _with_shuffle_hint(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast through the driver."""
    return rows.hint("merge")


def _explode_word_sets(word_sets: DataFrame) -> DataFrame:
    return word_sets.selectExpr(
        "set_id",
        "size(words) AS size",
        "solution IS NOT NULL AS is_solved",
        "explode(words) AS word",
    )


def _find_candidate_pairs(word_sets: DataFrame, bands: int) -> DataFrame:
    """Pair each unsolved `set_id` with solved candidates (`match_id`) from its MinHash buckets."""
    exploded_df = _explode_word_sets(word_sets)
    # Words absent from every solved set could only prevent bucket matches. Materialize the
    # vocabulary so that skewed join keys can be split.
    vocabulary_df = as_work_table(
        exploded_df.filter("is_solved").select("word").distinct()
    )
    hashes = sort_array(transform("words", lambda word: xxhash64("band", word)))
    bucket_keys = array(
        *(xxhash64(F.slice("hashes", 1, length)) for length in _KEY_LENGTHS)
    )
    bucketed_df = (
        exploded_df.join(_with_shuffle_hint(vocabulary_df), "word", "left_semi")
        .groupBy("set_id", "size", "is_solved")
        .agg(collect_list("word").alias("words"))
        .withColumn("band", explode(sequence(lit(1), lit(bands))))
        .withColumn("hashes", hashes)
        .select(
            "set_id",
            "size",
            "is_solved",
            explode(array_distinct(bucket_keys)).alias("bucket"),
        )
    )
    smallest_first = ["size", "set_id"]
    candidates_df = top_n_per_group(
        bucketed_df.filter("is_solved"),
        ["bucket"],
        smallest_first,
        _CANDIDATES_PER_BUCKET,
    )
    candidates_df = as_work_table(
        candidates_df.selectExpr("bucket", "set_id AS match_id")
    )
    return (
        bucketed_df.filter("NOT is_solved")
        .join(_with_shuffle_hint(candidates_df), "bucket")
        .select("set_id", "match_id")
        .distinct()
    )


def _build_suffixes(word_sets: DataFrame) -> DataFrame:
    """Sort each set rarest word first, and return each `word` with the suffix (`tail`) it starts.

    The intersection of two sets lies entirely in the suffixes of their rarest shared word. Words
    absent from every solved set count only towards `size`.
    """
    exploded_df = _explode_word_sets(word_sets)
    word_frequencies_df = as_work_table(
        exploded_df.filter("is_solved").groupBy("word").count()
    )
    rarest_first = sort_array(collect_list(struct("count", "word")))["word"]
    sorted_sets_df = as_work_table(
        exploded_df.join(_with_shuffle_hint(word_frequencies_df), "word")
        .groupBy("set_id", "size", "is_solved")
        .agg(rarest_first.alias("words"))
    )
    return sorted_sets_df.selectExpr(
        "*", "posexplode(words) AS (place, word)"
    ).selectExpr(
        "set_id",
        "size",
        "is_solved",
        "word",
        "slice(words, place + 1, size(words)) AS tail",
    )


def _find_best_matches(
    suffixes: DataFrame, lower_bounds: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best `match_id` and its `similarity` for each unsolved `set_id` with a match."""
    eligible_suffixes_df = as_work_table(
        suffixes.filter("NOT is_solved")
        .join(_with_shuffle_hint(lower_bounds), "set_id", "left")
        .withColumn("floor", greatest("floor", lit(min_similarity)))
        .filter("size(tail) / size >= floor")
    )
    probes_df = as_work_table(
        eligible_suffixes_df.groupBy("word", "tail", "size").agg(
            F.min("floor").alias("floor")
        )
    )
    # Solved sets with the same suffix yield the same overlap, so the smallest set scores highest.
    candidates_df = as_work_table(
        suffixes.filter(
            col("is_solved") & (size("tail") / col("size") >= min_similarity)
        )
        .groupBy("word", col("tail").alias("match_tail"))
        .agg(F.min(struct("size", "set_id")).alias("match"))
    )
    upper_bound = _jaccard_similarity(least(size("tail"), size("match_tail")))
    similarity = _jaccard_similarity(size(array_intersect("tail", "match_tail")))
    best_match = F.min(struct((-col("similarity")).alias("negated"), "match.set_id"))
    best_by_suffix_df = as_work_table(
        _salted_block_join(probes_df, candidates_df)
        .filter(upper_bound >= col("floor"))
        .withColumn("similarity", similarity)
        .filter("similarity >= floor")
        .groupBy("tail", "size")
        .agg(
            F.max("similarity").alias("similarity"),
            best_match["set_id"].alias("match_id"),
        )
    )
    matches_df = eligible_suffixes_df.join(
        _with_shuffle_hint(best_by_suffix_df), ["tail", "size"]
    )
    matches_df = matches_df.select("set_id", "match_id", "similarity")
    return top_n_per_group(matches_df, ["set_id"], [desc("similarity"), "match_id"], 1)


def _jaccard_similarity(intersection_size: Column) -> Column:
    return intersection_size / (col("size") + col("match.size") - intersection_size)


def _salted_block_join(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join on `word`, handling skew by salting both sides into blocks and joining every block pair."""

    def count_blocks(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy("word").agg(
            ceil(count("*") / _BLOCK_ROWS).alias(f"{side}_blocks")
        )

    block_counts_df = as_work_table(
        count_blocks(probes, "ask").join(
            _with_shuffle_hint(count_blocks(candidates, "offer")), "word"
        )
    )
    join_keys = ["word", "ask_block", "offer_block"]

    def salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            rows.join(_with_shuffle_hint(block_counts_df), "word")
            .select(
                *rows.columns,
                pmod(xxhash64(*rows.columns), f"{side}_blocks").alias(f"{side}_block"),
                expr(
                    f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block"
                ),
            )
            .repartition(*join_keys)
        )

    return salt_and_replicate(probes, "ask", "offer").join(
        _with_shuffle_hint(salt_and_replicate(candidates, "offer", "ask")), join_keys
    )
