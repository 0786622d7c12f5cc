"""Ranked full-text search over incidents, batched over a table of requests.

Scoring uses BM25 (Robertson and Zaragoza, 2009). Statistics always cover the full index, so filters
affect which incidents are returned but never their scores.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    log,
    pmod,
    row_number,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from runlens import schemas
from runlens.functions.numbers import FixedPoint
from runlens.functions.tags import is_json_object
from runlens.functions.text import terms
from runlens.operators.lookup import FILTERS, join_matching_requests
from runlens.operators.relational import (
    broadcast_if_small,
    with_pushdown_barrier,
    union_all,
)
from runlens.session import as_work_table, cut_lineage

BM25_K1 = 1.2
B = 0.75
DEFAULT_LIMIT = 5
NO_LIMIT = 2**31 - 1
HIT_COLUMNS = ("dbt_model_name", "failure_category", "fix_suggestion")

_SCORE_FIXED_POINT = FixedPoint(10**6)
# Query terms are pushed down to the index scan as hash buckets, which bounds the IN list size.
_TERM_BUCKET_EXPR = "pmod(hash(term), 4096)"


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index made up of four DataFrames."""

    # One row per indexed incident, with the columns that a search can filter on and return.
    documents: DataFrame
    # term, term_bucket, query_id, term_frequency, document_length
    postings: DataFrame
    # term, document_frequency
    term_statistics: DataFrame
    # One row: document_count, total_length
    corpus_statistics: DataFrame

    def entries(self) -> DataFrame:
        """Return every posting joined with its term's document frequency.

        Terms that appear in every document skew the join. Spark can split the skewed partitions
        only if the statistics are a materialised table, not an aggregate already partitioned by
        term.
        """
        return self.postings.join(as_work_table(self.term_statistics), "term").select(
            "term",
            "query_id",
            "term_frequency",
            "document_length",
            "document_frequency",
        )

    def on_days_of(self, documents: DataFrame) -> "SearchIndex":
        """Return the index with its postings pruned to the start dates of `documents`.

        The dates are pushed down as a literal list, so the scan skips files for other dates. The
        statistics are not filtered, so scores are unchanged.
        """
        dates = documents.selectExpr("date(start_time)").dropna().distinct().collect()
        date_filter = col("run_date").isin(sorted(day for (day,) in dates)) | isnull(
            "run_date"
        )
        return replace(self, postings=self.postings.filter(date_filter))


def tokenize_incidents(
    incidents: DataFrame, text_column: str = "incident_summary"
) -> DataFrame:
    """Tokenize `text_column` into sorted `terms` and their count, dropping rows with null text."""
    result_columns = [
        name for name in schemas.SEARCH_RESULTS.names if name in incidents.columns
    ]
    return (
        incidents.withColumn("body", with_pushdown_barrier(col(text_column)))
        .filter("body IS NOT NULL")
        .select(*result_columns, sort_array(terms("body")).alias("terms"))
        .withColumn("document_length", size("terms").cast("long"))
    )


def build_postings(documents: DataFrame) -> DataFrame:
    """Build one posting per distinct term in each document from `tokenize_incidents`.

    Repeated terms are adjacent in the sorted array, so frequencies are computed from array
    positions. This avoids shuffling the postings, which far outnumber the documents.
    """
    return (
        documents.selectExpr("*", "posexplode(terms) AS (place, term)")
        .filter("NOT term <=> get(terms, place + 1)")
        .selectExpr(
            "term",
            f"{_TERM_BUCKET_EXPR} AS term_bucket",
            "query_id",
            "if(term = get(terms, place - 1), place + 2 - array_position(terms, term), 1)"
            " AS term_frequency",
            "document_length",
            "date(start_time) AS run_date",
        )
    )


def build_search_index(
    incidents: DataFrame, text_column: str = "incident_summary"
) -> SearchIndex:
    """Index `text_column` for the current session. See `plans.search_index` for a persistent index."""
    documents = cut_lineage(tokenize_incidents(incidents, text_column))
    postings = build_postings(documents)
    return SearchIndex(
        documents=documents.drop("terms"),
        postings=postings,
        term_statistics=postings.groupBy("term").agg(
            count("*").alias("document_frequency")
        ),
        corpus_statistics=documents.agg(
            count("*").alias("document_count"),
            F.sum("document_length").alias("total_length"),
        ),
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse `request_json` into `query`, `hit_limit`, `columns` and `is_searchable`.

    A request is searchable if `query` is a string and `limit` is a positive integer, null or absent.
    `columns` defaults to the summary, and is null if it lists a column outside the result schema.
    """
    limit = try_variant_get("request", "$.limit", "decimal(38,0)")
    hit_limit = when(_json_type("limit") == "VOID", DEFAULT_LIMIT).when(
        _json_type("limit").rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$") & (limit > 0),
        least(limit, lit(NO_LIMIT)).cast("int"),
    )
    requested_columns = try_variant_get("request", "$.columns", "array<string>")
    unknown_columns = array_except(requested_columns, lit(schemas.SEARCH_RESULTS.names))
    use_default = (_json_type("columns") == "VOID") | (size(requested_columns) == 0)
    columns = when(use_default, lit(["incident_summary"])).when(
        size(unknown_columns) == 0, requested_columns
    )
    request = when(is_json_object(col("request_json")), try_parse_json("request_json"))
    query = when(
        _json_type("query") == "STRING", variant_get("request", "$.query", "string")
    )
    return (
        requests.withColumn("request", with_pushdown_barrier(request))
        .withColumns(
            {"query": query, "hit_limit": hit_limit, "columns": array_distinct(columns)}
        )
        .withColumn(
            "is_searchable", expr("query IS NOT NULL AND hit_limit IS NOT NULL")
        )
        .drop("request")
    )


def extract_query_terms(searches: DataFrame) -> DataFrame:
    """Return the distinct terms of each search's `query`, each with a `weight` of 1."""
    return searches.select(
        "request_id",
        explode(array_distinct(terms("query"))).alias("term"),
        lit(1.0).alias("weight"),
    )


def score_documents(
    index: SearchIndex, weighted_terms: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Compute the BM25 `score`, to six decimal places, of each document matching a request term.

    If `among` is given, only its (`request_id`, `query_id`) pairs are scored.
    """
    doc_count, total_length = index.corpus_statistics.first()
    doc_count, avg_doc_length = doc_count or 0, (
        total_length / doc_count if total_length else 1.0
    )
    term_freq = col("term_frequency")
    doc_freq = col("document_frequency")
    idf = log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (1 - B + B * col("document_length") / avg_doc_length)

    bucket_counts = dict(
        weighted_terms.groupBy(expr(_TERM_BUCKET_EXPR)).count().collect()
    )
    in_clause = f"IN ({', '.join(map(str, sorted(bucket_counts) or [-1]))})"
    term_stats = index.term_statistics.filter(f"{_TERM_BUCKET_EXPR} {in_clause}")
    weights = weighted_terms.join(term_stats, "term").select(
        "term", "request_id", (col("weight") * idf).alias("weight")
    )
    # Shuffle postings once by document, avoiding hot-term skew and a second shuffle per request.
    postings = _with_salt(index.postings.filter(f"term_bucket {in_clause}"))
    join_keys = ["term"]
    if among is None:
        postings = postings.repartition("lane")
    else:
        postings = postings.join(among, "query_id")
        join_keys = ["request_id", "term"]
    term_score = col("weight") * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
    return (
        postings.join(
            broadcast_if_small(weights, at_most=sum(bucket_counts.values())), join_keys
        )
        .groupBy("lane", "request_id", "query_id")
        .agg(F.sum(term_score).alias("score"))
        .withColumn("score", _SCORE_FIXED_POINT.nearest("score"))
    )


def select_top_hits(scores: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the top `hit_limit` documents by score for each search, ranked in `position`.

    The top hits are selected within each salt bucket (`lane`) first, so a single task processes all
    of a search's scores only if the search requests all of them.
    """
    hits = scores if "lane" in scores.columns else _with_salt(scores)
    hits = hits.join(searches.select("request_id", "hit_limit"), "request_id")
    for partition_keys in (["lane", "request_id"], ["request_id"]):
        window = Window.partitionBy(partition_keys).orderBy(desc("score"), "query_id")
        hits = hits.withColumn("position", row_number().over(window))
        hits = hits.filter("position <= hit_limit")
    return hits.select("request_id", "position", "query_id", "score")


def with_incident_columns(
    index: SearchIndex, hits: DataFrame, columns: tuple[str, ...] = HIT_COLUMNS
) -> DataFrame:
    """Add the given incident `columns` to each hit."""
    return hits.join(index.documents, "query_id").select(*hits.columns, *columns)


def search_incidents(
    index: SearchIndex, requests: DataFrame, columns: tuple[str, ...] = HIT_COLUMNS
) -> DataFrame:
    """Return the top hits for each searchable request, ignoring its filter columns."""
    searches = parse_requests(requests).filter("is_searchable")
    scores = score_documents(index, extract_query_terms(searches))
    return with_incident_columns(index, select_top_hits(scores, searches), columns)


def search_incidents_filtered(
    index: SearchIndex, requests: DataFrame, columns: tuple[str, ...] = HIT_COLUMNS
) -> DataFrame:
    """Return the top hits for each searchable request among the incidents matching its filters."""
    searches = parse_requests(requests).filter("is_searchable")
    filtered = searches.dropna(how="all", subset=FILTERS)
    unfiltered = searches.filter(" AND ".join(f"{name} IS NULL" for name in FILTERS))
    candidates = as_work_table(
        join_matching_requests(index.documents, filtered).select(
            "request_id", "query_id", "start_time"
        )
    )
    pruned_index = index.on_days_of(candidates)
    candidate_pairs = candidates.drop("start_time")
    scores = union_all(
        score_documents(
            pruned_index, extract_query_terms(filtered), among=candidate_pairs
        ),
        score_documents(index, extract_query_terms(unfiltered)),
    )
    return with_incident_columns(index, select_top_hits(scores, searches), columns)


def search_preview(index: SearchIndex, requests: DataFrame) -> DataFrame:
    """Return each request's hits as JSON with the requested columns; null for invalid requests."""
    parsed = parse_requests(requests).withColumn(
        "is_valid", expr("is_searchable AND columns IS NOT NULL")
    )
    searches = parsed.filter("is_valid")
    hits = select_top_hits(
        score_documents(index, extract_query_terms(searches)), searches
    )
    # The size of each collected list is bounded by the request's hit limit.
    hit_lists = (
        hits.join(index.documents, "query_id")
        .join(searches.select("request_id", "columns"), "request_id")
        .groupBy("request_id")
        .agg(sort_array(collect_list(struct("position", _hit_as_json()))).alias("hits"))
    )
    json_hits = when(col("is_valid"), coalesce("hits.json", array()))
    results_json = concat(lit('{"results":['), array_join(json_hits, ","), lit("]}"))
    return parsed.join(hit_lists, "request_id", "left").select(
        "request_id",
        "is_valid",
        array_size(json_hits).alias("hit_count"),
        results_json.alias("results_json"),
    )


def _json_type(key: str) -> Column:
    """Return the type of `key` in the parsed `request`, or `VOID` if it is null or absent."""
    value = try_variant_get("request", f"$.{key}", "variant")
    return coalesce(schema_of_variant(value), lit("VOID"))


def _with_salt(df: DataFrame) -> DataFrame:
    """Add the salt column `lane` by hashing `query_id` into a few buckets per shuffle partition."""
    num_buckets = 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("lane", pmod(xxhash64("query_id"), lit(num_buckets)))


def _hit_as_json() -> Column:
    """Serialise the incident columns listed in the row's `columns` as a JSON object."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }

    def serialise_field(name: str) -> Column:
        field_json = to_json(struct(name), options)
        return when(array_contains("columns", name), btrim(field_json, lit("{}")))

    json_fields = concat_ws(",", *map(serialise_field, schemas.SEARCH_RESULTS.names))
    return concat(lit("{"), json_fields, lit("}")).alias("json")
