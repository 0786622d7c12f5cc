"""Finding and masking personal data by weak supervision (Ratner et al., 2017).

Patterns propose spans. A regex labeler, a gazetteer and two context labelers vote on each.
Expectation-maximisation learns from their agreement how far to trust them, and its labels train a
classifier that also sees a span's kind, size and surroundings.

Texts meet only built-in functions, and are never shuffled. Training collects the number of spans
per combination of votes and traits, of which there are under 20,000 whatever the corpus.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    element_at,
    exp,
    expr,
    flatten,
    floor,
    format_string,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from runlens.llm import label_model
from runlens.llm.span_kinds import SPAN_KINDS, NON_PERSONAL_CUES, Check, SpanKind

LABELERS = ("regex", "gazetteer", "cue", "boundary")

_CONTEXT_LENGTH = 48
# What may stand between a cue and its span: signs and at most two short words.
_AFTER_CUE_PATTERN = r"(?:[^\p{L}\n]{1,4}\p{L}{1,7}){0,2}[^\p{L}0-9\n]{0,6}\z"
# Each kind has its own traits: three for what leads to a span, two for what follows, four sizes.
_NUM_FEATURES = 9
_SCAN_CHUNK = 256


@dataclass(frozen=True)
class SpanModel:
    """What was learned: how reliable each labeler is, and the weights of the classifier."""

    reliabilities: dict[str, float]
    vote_weights: list[float]
    trait_weights: list[float]


def train_span_model(documents: DataFrame, text: str = "text") -> SpanModel:
    """Learn from every proposed span of every text. Without any, the votes count equally."""
    patterns = (
        documents.select(inline(_extract_candidate_spans(col(text))))
        .groupBy("votes", "traits")
        .count()
        .collect()
    )
    patterns.sort()
    votes = np.array([row["votes"] for row in patterns], float).reshape(
        -1, len(LABELERS)
    )
    counts = np.array([row["count"] for row in patterns], float)
    traits = np.zeros((len(patterns), len(SPAN_KINDS) * _NUM_FEATURES))
    for present, row in zip(traits, patterns, strict=True):
        present[row["traits"]] = 1

    reliabilities = label_model.estimate_reliabilities(votes, counts)
    weights = label_model.fit_classifier(
        features=np.hstack([votes, traits]),
        chances=label_model.compute_posteriors(votes, reliabilities),
        counts=counts * votes.any(axis=1),
        start=np.append(label_model.logit(reliabilities), np.zeros(traits.shape[1])),
    ).tolist()
    named = dict(zip(LABELERS, reliabilities.tolist(), strict=True))
    return SpanModel(named, weights[: len(LABELERS)], weights[len(LABELERS) :])


def find_personal_data(
    documents: DataFrame, model: SpanModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add `spans`: `kind`, `start` and exclusive `end` in code points, `certain` and `score`.

    They are listed by kind and then by start, and only spans of different kinds can overlap.
    E-mail addresses, valid IPv4 addresses, card numbers of 16 to 19 digits that pass Luhn's check
    and international phone numbers are `certain` and always stay; the classifier adds others whose
    score reaches `threshold`. A null or empty text has none. All rows stay, also repeated ones,
    and the added column replaces one of the same name.
    """
    intercept = lit(float(label_model.logit(label_model.PRIOR)))

    def scored(span: Column) -> Column:
        by_vote = zip_with(
            span["votes"], _double_array_literal(model.vote_weights), lambda a, b: a * b
        )
        by_trait = transform(
            span["traits"],
            lambda trait: _double_array_literal(model.trait_weights)[trait],
        )
        odds = aggregate(concat(by_vote, by_trait), intercept, lambda a, b: a + b)
        fields = (
            span[name].alias(name) for name in ("kind", "start", "end", "certain")
        )
        return struct(*fields, (1 / (1 + exp(-odds))).alias("score"))

    spans = transform(_extract_candidate_spans(col(text)), scored)
    accepted = F.filter(
        spans, lambda span: span["certain"] | (span["score"] >= threshold)
    )
    return documents.withColumn("spans", accepted)


def mask_spans(text: Column, spans: Column) -> Column:
    """`text` with a mark such as `<EMAIL>` in place of each span; null stays null.

    Overlapping spans are all removed and leave the mark of the first.
    """

    def rebuilt(ordered: Column, characters: Column, reached: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def piece(span: Column, index: Column) -> Column:
            mark = format_string("<%s>", upper(span["kind"]))
            before = between(reached[index], span["start"])
            return when(span["start"] >= reached[index], concat(before, mark))

        rest = between(element_at(reached, -1), F.size(characters))
        return concat(array_join(transform(ordered, piece), ""), rest)

    def from_ordered(ordered: Column) -> Column:
        characters = split(text, "")
        reached = _prefix_scan(ordered["end"], greatest)
        known = struct(characters.alias("characters"), reached.alias("reached"))
        return _let(
            lambda both: rebuilt(ordered, both["characters"], both["reached"]), known
        )

    def by_start(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    rewritten = _let(from_ordered, sort_array(transform(spans, by_start)))
    return when(F.size(spans) > 0, rewritten).otherwise(text)


def _extract_candidate_spans(text: Column) -> Column:
    """The spans that the patterns propose, with the votes on each and its traits."""

    def judged(span: Column) -> Column:
        return struct(
            array(*(lit(kind.name) for kind in SPAN_KINDS))[span["kind"]].alias("kind"),
            (span["end"] - length(span["text"])).alias("start"),
            span["end"].alias("end"),
            _passes_check(span, "text", lambda kind: kind.certain).alias("certain"),
            _labeler_votes(span).alias("votes"),
            _feature_indices(span).alias("traits"),
        )

    def of_all_kinds(has_digit_or_at: Column) -> Column:
        possible = {True: has_digit_or_at, False: text.isNotNull()}
        cuts = (
            when(possible[kind.needs_digit_or_at], _split_on_matches(text, kind))
            for kind in SPAN_KINDS
        )
        return flatten(
            transform(
                F.filter(array(*cuts), lambda cut: cut.isNotNull()), _locate_matches
            )
        )

    return transform(_let(of_all_kinds, text.rlike("[0-9@]")), judged)


def _split_on_matches(text: Column, kind: SpanKind) -> Column:
    """The matches of a kind's pattern and the gaps around them; null if there are none."""

    def with_gaps(matches: Column) -> Column:
        number = lit(SPAN_KINDS.index(kind))
        gaps = split(text, kind.pattern)
        cut = struct(number.alias("kind"), matches.alias("matches"), gaps.alias("gaps"))
        return when(F.size(matches) > 0, cut)

    return _let(with_gaps, regexp_extract_all(text, lit(kind.pattern), 0))


def _locate_matches(cut: Column) -> Column:
    """Each match with its end and context. Adding up lengths avoids indexing a long UTF-8 text."""
    matches, gaps = cut["matches"], cut["gaps"]

    def with_ends(ends: Column) -> Column:
        return transform(
            matches,
            lambda match, index: struct(
                cut["kind"].alias("kind"),
                match.alias("text"),
                ends[index + 1].alias("end"),
                substring(gaps[index], -_CONTEXT_LENGTH, _CONTEXT_LENGTH).alias(
                    "before"
                ),
                substring(gaps[index + 1], 1, 1).alias("after"),
            ),
        )

    steps = transform(matches, lambda match, index: length(gaps[index]) + length(match))
    return _let(with_ends, _prefix_scan(steps, operator.add))


def _labeler_votes(span: Column) -> Column:
    """The vote of each of `LABELERS`."""
    well_formed = _passes_check(span, "text", lambda kind: kind.well_formed)
    malformed = _passes_check(span, "text", lambda kind: kind.malformed)
    listed = _passes_check(span, "text", lambda kind: kind.listed)
    exempt = _passes_check(span, "text", lambda kind: kind.exempt)
    cued = _passes_check(span, "before", lambda kind: _build_cue_pattern(kind.cues))
    needs_cue = span["kind"].isin(
        [number for number, kind in enumerate(SPAN_KINDS) if kind.needs_cue]
    )
    names_a_thing = span["before"].rlike(_build_cue_pattern(NON_PERSONAL_CUES))
    inside_a_word = span["before"].rlike(r"\w\z") | span["after"].rlike(r"\w")
    return array(
        when(well_formed, 1).when(malformed, -1).otherwise(0),
        when(exempt, -1).when(listed, 1).otherwise(0),
        when(cued, 1).when(needs_cue | names_a_thing, -1).otherwise(0),
        when(inside_a_word, -1).otherwise(0),
    )


def _build_cue_pattern(cues: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{cues}){_AFTER_CUE_PATTERN}"


def _feature_indices(span: Column) -> Column:
    """The numbers of the three traits that a span has."""
    starts_sentence = span["before"].rlike(r"(\A|[.!?] |\n)\z")
    is_introduced = span["before"].rlike(r"""[:="'(<] ?\z""")
    lead = when(starts_sentence, 0).when(is_introduced, 1).otherwise(2)
    trail = when(span["after"] == " ", 3).otherwise(4)
    size = 5 + least(floor(length(span["text"]) / 10).cast("int"), lit(3))
    return array(
        *(span["kind"] * _NUM_FEATURES + trait for trait in (lead, trail, size))
    )


def _passes_check(
    span: Column, part: str, check_of: Callable[[SpanKind], Check | None]
) -> Column:
    """Whether a part of the span passes its own kind's check; false if the kind has none."""
    passes = lit(False)
    value = span[part]
    number = span["kind"]
    for index, kind in enumerate(SPAN_KINDS):
        if (check := check_of(kind)) is not None:
            result = value.rlike(check) if isinstance(check, str) else check(value)
            passes = when(number == index, result).otherwise(passes)
    return passes


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """0 and then the combination of the values so far, one entry per value.

    Appending copies a list, so the scan runs within chunks and across their totals.
    """

    def scan(items: Column, start: Column) -> Column:
        return aggregate(
            items,
            array(start),
            lambda done, item: concat(done, array(combine(element_at(done, -1), item))),
        )

    def across(chunks: Column) -> Column:
        totals = transform(
            chunks, lambda chunk: aggregate(chunk, lit(0), lambda a, b: combine(a, b))
        )
        starts = F.slice(scan(totals, lit(0)), 1, F.size(chunks))
        scans = zip_with(
            chunks,
            starts,
            lambda chunk, start: F.slice(scan(chunk, start), 1, _SCAN_CHUNK),
        )
        return flatten(scans)

    def chunked(items: Column) -> Column:
        firsts = sequence(lit(1), F.size(items) + 1, lit(_SCAN_CHUNK))
        return transform(firsts, lambda first: F.slice(items, first, _SCAN_CHUNK))

    return _let(across, _let(chunked, values))


def _let(body: Callable[[Column], Column], value: Column) -> Column:
    """`body` of `value`, which is computed once however often the body uses it."""
    return transform(array(value), body)[0]


def _double_array_literal(values: list[float]) -> Column:
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})")
