"""Parse the time periods in natural-language questions into half-open timestamp ranges."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    coalesce,
    col,
    concat_ws,
    date_add,
    date_sub,
    expr,
    get,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    weekday,
    when,
)

from runlens.functions.times import timestamp_literal, start_of_day

_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()

_MONTH = f"(?:{'|'.join(_MONTHS)})"
_WEEKDAY = f"(?:{'|'.join(_WEEKDAYS)})"
_DAY = r"\d{1,2}(?:st|nd|rd|th)?"
_YEAR = r"(?:,? \d{4})?"
_DATE = rf"(?:\d{{4}}-\d\d-\d\d|{_DAY} {_MONTH}{_YEAR}|{_MONTH} {_DAY}\b{_YEAR})"
_NAMED_PERIOD = f"(?:{_DATE}|{_MONTH}{_YEAR}|(?:last )?{_WEEKDAY}|yesterday|today)"

# Regex -> SQL for `since_time` and `until_time`. `spans` holds the ranges of named days and months.
_PERIODS: Mapping[str, tuple[str, str]] = {
    "last night|overnight": ("today - INTERVAL 6 HOURS", "today + INTERVAL 8 HOURS"),
    r"(?:last|past) (?:\d{1,4} )?hours?": ("now - make_dt_interval(0, number)", "NULL"),
    r"(?:last|past) (?:\d{1,4} )?days?": ("today - make_dt_interval(number)", "NULL"),
    r"(?:this|last|past) (?:\d{1,3} )?weeks?": (
        "today - make_dt_interval(7 * number)",
        "NULL",
    ),
    r"(?:last|past) (?:\d{1,3} )?months?": (
        "today - make_dt_interval(30 * number)",
        "NULL",
    ),
    "this month": ("trunc(date(today), 'month')", "NULL"),
    f"(?:from|between) {_NAMED_PERIOD} (?:to|and|until) {_NAMED_PERIOD}": (
        "spans[0].start",
        "spans[1].end",
    ),
    f"since {_NAMED_PERIOD}": ("spans[0].start", "NULL"),
    f"after {_NAMED_PERIOD}": ("spans[0].end", "NULL"),
    f"before {_NAMED_PERIOD}": ("NULL", "spans[0].start"),
    _NAMED_PERIOD: ("spans[0].start", "spans[0].end"),
}

# Treat "may" as a month only next to a number or after a temporal keyword.
PERIOD_PATTERN = (
    rf"(?i)\b(?!(?<!\b(?:in|of|for|during) )may (?!\d))(?:{'|'.join(_PERIODS)})\b"
)
# Temporal keywords that change a question's meaning if left unparsed.
TIME_WORDS_PATTERN = (
    f"{_WEEKDAY}|hours?|days?|nights?|weeks?|weekends?|months?|quarters?|years?|morning|evening"
    "|afternoon|tomorrow|ago|since|until|before|after|during|while|next|will"
)


def with_period(questions: DataFrame, as_of: datetime) -> DataFrame:
    """Parse the period in `wording` into `since_time` and `until_time`, and strip it from the text.

    "The last N days" counts from midnight, matching the weekly reports. A weekday resolves to its
    latest occurrence before today, and a date or month without a year to the latest one that has
    started. `has_odd_period` flags questions with multiple periods or an invalid date.
    """
    period = get("periods", 0)
    bounds_cases = [
        when(
            period.rlike(f"(?i)^(?:{pattern})$"),
            expr(f"array({', '.join(map(_cast_to_timestamp, bounds))})"),
        )
        for pattern, bounds in _PERIODS.items()
    ]
    helper_columns = {
        "today": timestamp_literal(start_of_day(as_of)),
        "now": timestamp_literal(as_of),
        "number": coalesce(regexp_extract(period, r"\d+", 0).try_cast("int"), lit(1)),
        "named": regexp_extract_all(lower(period), lit(_NAMED_PERIOD), 0),
    }
    return (
        questions.withColumn(
            "periods", regexp_extract_all("wording", lit(PERIOD_PATTERN), 0)
        )
        .withColumns(helper_columns)
        .withColumn("spans", transform("named", _parse_date_range))
        .withColumn("edges", coalesce(*bounds_cases))
        .withColumns(
            {
                "since_time": col("edges")[0],
                "until_time": col("edges")[1],
                "has_odd_period": expr(
                    "size(periods) > 1 OR exists(spans, span -> span.start IS NULL) IS TRUE"
                ),
                "wording": regexp_replace("wording", PERIOD_PATTERN, " "),
            }
        )
        .drop("periods", "spans", "edges", *helper_columns)
    )


def _parse_date_range(name: Column) -> Column:
    """Parse a named day or month into an inclusive `start` date and an exclusive `end` date."""
    today = col("today").cast("date")

    def extract_ordinal(names: list[str]) -> Column:
        matched_name = regexp_extract(name, "|".join(names), 0)
        return when(
            matched_name != "", array_position(lit(names), matched_name).cast("int")
        )

    def extract_int(pattern: str) -> Column:
        return regexp_extract(name, pattern, 0).try_cast("int")

    month = extract_ordinal(_MONTHS)
    day = extract_int(r"\b\d{1,2}(?!\d)")

    def build_date(year: Column) -> Column:
        return concat_ws("-", year, month, coalesce(day, lit(1))).try_cast("date")

    current_year_date = build_date(F.year(today))
    default_year = when(current_year_date <= today, F.year(today)).otherwise(
        F.year(today) - 1
    )
    days_back = pmod(weekday(today) - extract_ordinal(_WEEKDAYS), lit(7)) + 1
    start = (
        when(name == "today", today)
        .when(name == "yesterday", date_sub(today, 1))
        .when(days_back.isNotNull(), date_sub(today, days_back))
        .when(
            month.isNotNull(), build_date(coalesce(extract_int(r"\d{4}"), default_year))
        )
        .otherwise(name.try_cast("date"))
    )
    is_month = month.isNotNull() & day.isNull()
    end = when(is_month, add_months(start, 1)).otherwise(date_add(start, 1))
    return struct(start.alias("start"), end.alias("end"))


def _cast_to_timestamp(expression: str) -> str:
    return f"CAST({expression} AS TIMESTAMP_NTZ)"
