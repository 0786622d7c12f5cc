"""Parse a table of natural-language questions into an intent, scope and route for each.

Routing uses regex patterns and a join, not a language model. After the scope is extracted, common
phrases are rewritten in terms of the declared fields, and the remaining text is matched against the
standard reports and the field names and synonyms. Every word must be matched. A question with an
unmatched word is routed as `unclear`, since ignoring that word would answer a different question.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    flatten,
    isnotnull,
    isnull,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    when,
)

from runlens.functions.text import terms
from runlens.operators import metrics
from runlens.operators.ordering import top_n_per_group
from runlens.operators.periods import TIME_WORDS_PATTERN
from runlens.operators.scopes import (
    whole_word_pattern,
    replace_phrases,
    contains_words,
    with_scope,
)
from runlens.session import cut_lineage

# Common phrase pattern -> equivalent in terms of the declared fields.
PHRASE_REPLACEMENTS = {
    "both days included|inclusive|right now|on average": "",
    "runs? (that |have )?fail(ed)?|failed runs?": "failures",
    "fails? (the )?most( often)?": "most failures",
    "(most )?unreliable|least reliable|succeeds? (the )?least( often)?": "lowest success rate",
    "(poorest|worst|low) (success rates?|reliability)": "lowest success rate",
    "unhealthiest|least healthy|worst health|lowest[- ]scoring|worst(?= model)": "lowest health",
    "healthiest": "highest health",
    "how healthy": "health",
    "slowest|takes? (the )?longest( to run)?": "highest average duration",
    "fastest": "lowest average duration",
    "mean duration": "average duration",
    "most expensive|costliest|(scan|read)s? the most data": "highest gb scanned",
    "(?:type|kind)(s?) of (?:failure|error)s?": "failure type$1",
    "most (common|frequent)|occurs? most often": "most failures",
    "slowing down": "getting slower",
    "categories": "category",
    "for each": "by",
}

_INCIDENT_PATTERN = (
    r"wrong|why|incidents?|fix(es)?|suggest\w*|caused|everything"
    "|what (failed|happened)|(latest|recent) (errors|failures)|of them"
)
_COUNT_PATTERN = "how many|count|number of"
_FAILURE_PATTERN = "fail(ed|ures?)?|errors?"
_UNRESOLVED_PATTERN = (
    "unresolved|not (yet |been )*(fixed|resolved)|no later run has (put right|fixed)"
)
_LOWEST_PATTERN = "least|low|lowest|fewest|smallest|shortest"
_HIGHEST_PATTERN = "most|high|highest|top|largest|longest|best"
_TOP_ONE_PATTERN = (
    r"which (\w+ )?\w*[^s\W] (has|is|most)|the (model|warehouse) with"
    rf"|the ({_LOWEST_PATTERN}|{_HIGHEST_PATTERN})( (?!by |per )\w+){{0,2}} (model|warehouse)"
)
_GROUPING_PATTERN = "by|per|overall"
_NEGATION_PATTERN = (
    r"not|no|never|neither|nor|without|except|excluding|other than|\w+n't"
)
_MONTHLY_PATTERN = "month[- ]over[- ]month|month before|previous month"
_RECENCY_PATTERN = "recently|lately|(compared (to|with)|than)(?= *[.?]?$)"

# Report name -> (required patterns, optional pattern) for questions about all models.
REPORT_PATTERNS = {
    "month_over_month_slowdown": (
        (_MONTHLY_PATTERN, "getting slower|(average )?(duration|runtime)"),
        "compare|change",
    ),
    "models_getting_slower": (("getting slower",), _RECENCY_PATTERN),
    "unreliable_spilling_models": (("lowest success rates?", "spills?"), "both"),
    "unhealthiest_model_report": (
        ("lowest health( score)?", _INCIDENT_PATTERN),
        "bad|failing",
    ),
    "top_failing_model_incidents": (("most failures", _INCIDENT_PATTERN), "last"),
    "overall_health_ranking": (("rank(ing)?", "health( score)?"), "by"),
    "most_unreliable_models": (("lowest success rates?",), "top"),
    "slowest_models": (("highest average duration",), "top"),
    "most_expensive_models": (
        ("highest gb scanned",),
        "top|by|data scanned|highest cost",
    ),
}
_REPORTS_WITH_INCIDENTS = (
    "unreliable_spilling_models",
    "unhealthiest_model_report",
    "top_failing_model_incidents",
)

# Filler words that are ignored when checking a question for unmatched words.
_STOP_WORDS = (
    "a about all also an and any are based be because been best cause dbt did do does each every"
    " figures find for from full give given had happened has have how i in is it its latest list"
    " match me name need occurred of on our pipeline please recent say search show so still tell"
    " that the their them there to together total was we went were what which with"
).split()


def route_questions(
    questions: DataFrame, fields: DataFrame, warehouses: DataFrame, as_of: datetime
) -> DataFrame:
    """Add each question's `route` (`metrics`, `incidents`, `both` or `unclear`), scope and `intent`.

    The intent is a report name, a `roll_up` of a mart, or a `list`, `count` or `search` of
    incidents. A superlative sets a roll-up's sort `direction`. `limit` is set only if the question
    specifies a number or asks for a single result.
    """
    scoped = with_scope(questions, warehouses, as_of)
    normalised = cut_lineage(
        scoped.withColumn(
            "wording", replace_phrases(col("wording"), PHRASE_REPLACEMENTS)
        )
    )
    intent = col("intent")
    mentions_incidents = contains_words(_INCIDENT_PATTERN)
    route = (
        when(intent.isNull(), "unclear")
        .when(intent.isin("list", "search"), "incidents")
        .when(
            intent.isin("roll_up", *_REPORTS_WITH_INCIDENTS) & mentions_incidents,
            "both",
        )
        .otherwise("metrics")
    )
    return (
        normalised.join(_parse_roll_ups(normalised, fields), "request_id", "left")
        .withColumn(
            "direction",
            when(contains_words(_LOWEST_PATTERN), 1).when(
                contains_words(_HIGHEST_PATTERN), -1
            ),
        )
        .withColumn("intent", when(~col("has_odd_scope"), _classify_intent()))
        .withColumns(
            {
                "route": route,
                "mart": when(intent == "roll_up", col("mart")),
                "limit": coalesce(
                    "asked_limit", when(contains_words(_TOP_ONE_PATTERN), 1)
                ),
                "needs_every_measure": contains_words("both"),
                "only_failures": contains_words(
                    f"{_FAILURE_PATTERN}|{_UNRESOLVED_PATTERN}", "full_wording"
                ),
                "only_open": contains_words(_UNRESOLVED_PATTERN),
            }
        )
    )


def _classify_intent() -> Column:
    """Return the first intent that matches the whole question, or null if none does."""
    no_quote_or_filter = expr("quoted = '' AND filter_name = ''")
    no_extra_filters = no_quote_or_filter & expr(
        "warehouse_name IS NULL AND causes = 0"
    )
    no_time_range = expr("since_time IS NULL AND until_time IS NULL")
    # Slowdown is already defined relative to the last month, so this phrase is not a time filter.
    compares_to_last_month = contains_words(
        "(than|compared (to|with)) (the )?last month", "full_wording"
    )
    targets_all_models = (
        no_extra_filters & isnull("dbt_model_name") & contains_words("models?")
    )
    report_intents = [
        when(
            targets_all_models
            & (no_time_range | compares_to_last_month)
            & _matches_all(required)
            & _matches_only(
                *required, optional, "models?", *_get_incident_patterns(report_name)
            ),
            report_name,
        )
        for report_name, (required, optional) in REPORT_PATTERNS.items()
    ]
    targets_one_model = no_extra_filters & no_time_range & isnotnull("dbt_model_name")
    is_health_lookup = contains_words("health") & _matches_only("health( score)?")

    mentions_incidents = contains_words(
        f"{_INCIDENT_PATTERN}|{_FAILURE_PATTERN}|{_UNRESOLVED_PATTERN}"
    )
    is_incident_lookup = (mentions_incidents | expr("causes > 0")) & _matches_only(
        _UNRESOLVED_PATTERN,
        "caused by",
        _INCIDENT_PATTERN,
        _FAILURE_PATTERN,
        _COUNT_PATTERN,
        "last",
    )
    ranks_models = isnotnull("direction") & array_contains(
        "dimensions", "dbt_model_name"
    )
    agg_patterns = (
        _LOWEST_PATTERN,
        _HIGHEST_PATTERN,
        _GROUPING_PATTERN,
        _COUNT_PATTERN,
        "both",
    )
    is_roll_up = expr("quoted = '' AND mart IS NOT NULL") & (
        _matches_only(*agg_patterns, column="other_words")
        | (
            ranks_models
            & _matches_only(_INCIDENT_PATTERN, *agg_patterns, column="other_words")
        )
    )
    counts_groups = (
        contains_words(_COUNT_PATTERN)
        & ~contains_words(_GROUPING_PATTERN)
        & expr("size(dimensions) > 0")
    )
    is_unscoped = expr("filter_name = '' AND size(names) + causes = 0") & no_time_range
    is_open_ended = contains_words("why|what causes") & ~contains_words(
        f"{TIME_WORDS_PATTERN}|{_NEGATION_PATTERN}|{_LOWEST_PATTERN}|{_HIGHEST_PATTERN}"
    )
    is_quoted_search = (col("quoted") != "") & _matches_only("incidents?")
    return coalesce(
        *report_intents,
        when(targets_one_model & is_health_lookup, "model_health_lookup")
        .when(
            no_quote_or_filter & is_incident_lookup,
            when(contains_words(_COUNT_PATTERN), "count").otherwise("list"),
        )
        .when(is_roll_up & ~counts_groups, "roll_up")
        .when(is_unscoped & (is_quoted_search | is_open_ended), "search"),
    )


def _get_incident_patterns(report_name: str) -> tuple[str, ...]:
    return (_INCIDENT_PATTERN,) if report_name in _REPORTS_WITH_INCIDENTS else ()


def _matches_all(patterns: tuple[str, ...]) -> Column:
    return col("wording").rlike(
        "^" + "".join(f"(?=.*{whole_word_pattern(pattern)})" for pattern in patterns)
    )


def _matches_only(*patterns: str, column: str = "wording") -> Column:
    """Check whether `column` contains only `patterns`, stop words and the requested limit."""
    unmatched = terms(
        regexp_replace(
            column, whole_word_pattern("|".join([*patterns, *_STOP_WORDS])), " "
        )
    )
    return size(array_except(unmatched, array(col("asked_limit").cast("string")))) == 0


def _normalise_phrase(text: Column | str) -> Column:
    """Lowercase and singularise the words in `text`, joining them with single spaces."""
    return regexp_replace(array_join(terms(text), " "), r"(?<=\p{L}{2}[^su ])s\b", "")


def _find_field_mentions(questions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find the fields mentioned in each question, with their `first` and `last` token positions."""
    tokenized = questions.withColumn("words", split(_normalise_phrase("wording"), " "))
    aliases = vocabulary.withColumn("name", split("phrase", " "))
    # Prefer the longest match: "model type" is one field, although "model" alone is another.
    span_window = Window.partitionBy("request_id", "mart").orderBy(
        "first", desc("last")
    )
    span = struct("last", (-col("first")).alias("from_start"))
    return (
        tokenized.selectExpr("*", "posexplode(words) AS (first, word)")
        .join(aliases.withColumn("word", col("name")[0]), "word")
        .filter("slice(words, first + 1, size(name)) = name")
        .withColumn("last", expr("first + size(name) - 1"))
        .withColumn("is_whole", F.max(span).over(span_window) == span)
        .filter("is_whole")
    )


def _parse_roll_ups(questions: DataFrame, fields: DataFrame) -> DataFrame:
    """Return the matched fields and unmatched `other_words` of each question a mart can answer."""
    vocabulary = (
        metrics.explode_field_aliases(fields)
        .filter(metrics.is_computable())
        .select(
            "mart",
            "field_kind",
            "field_name",
            _normalise_phrase("alias").alias("phrase"),
        )
        .distinct()
    )

    def collect_field_names(kind: str) -> Column:
        return collect_set(when(col("field_kind") == kind, col("field_name")))

    covered_positions = array_distinct(flatten(collect_list(sequence("first", "last"))))
    first_measure = (
        "min(struct(first, field_name)) FILTER (WHERE field_kind = 'measure')"
    )
    # Only the run-level mart supports time and failure category filters.
    requires_runs_mart = expr(
        "causes > 0 OR since_time IS NOT NULL OR until_time IS NOT NULL"
    )
    candidates = (
        _find_field_mentions(questions, vocabulary)
        .filter((col("mart") == metrics.RUNS.name) | ~requires_runs_mart)
        .groupBy(
            "request_id",
            "wording",
            _normalise_phrase("filter_name").alias("filter_phrase"),
            "mart",
        )
        .agg(
            collect_field_names("dimension").alias("dimensions"),
            collect_field_names("measure").alias("measures"),
            expr(first_measure)["field_name"].alias("ranked_by"),
            covered_positions.alias("covered"),
            expr("size(collect_set(struct(first, field_name))) AS meanings"),
            expr("size(collect_set(first)) AS mentions"),
        )
        .filter("size(measures) > 0 AND meanings = mentions")
    )
    filter_fields = vocabulary.filter("field_kind = 'dimension'").selectExpr(
        "mart", "phrase AS filter_phrase", "field_name AS filter_field"
    )
    valid_candidates = candidates.join(
        filter_fields, ["mart", "filter_phrase"], "left"
    ).filter("filter_phrase = '' OR filter_field IS NOT NULL")
    other_words = F.filter(
        terms("wording"), lambda _, pos: ~array_contains("covered", pos)
    )
    # When candidates cover the same number of words, prefer fewer, longer field mentions.
    order = [size("covered").desc(), "mentions", "mart", "filter_field"]
    return top_n_per_group(valid_candidates, ["request_id"], order, 1).select(
        "request_id",
        "mart",
        "dimensions",
        "measures",
        "ranked_by",
        "filter_field",
        array_join(other_words, " ").alias("other_words"),
    )
