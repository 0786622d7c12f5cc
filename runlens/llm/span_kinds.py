"""PII span types, with the candidate pattern and labeling rules for each.

Patterns use Java regex syntax. Quantifiers are possessive and anchored to the start of a character
run, so matching takes linear time and cannot overflow the stack on long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

# A regex that must match somewhere in the span, or a custom predicate.
Check = str | Callable[[Column], Column]

# Gazetteers: common top-level domains, card issuer prefixes, calling codes and API key prefixes.
_TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|ca|au|in|br|jp|cn"
)
_CARD_ISSUER_PREFIXES = "4|5[1-5]|2[2-7]|3[47]|35|6011|62|65"
_CALLING_CODES = "1|7|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-5]"
_KEY_PREFIXES = "AKIA|AIza|ghp_|glpat-|sk-|sk_live_|xox[bp]-"
# Common English, German, French and Spanish given names.
_GIVEN_NAMES = (
    "Alice|Ana|Andreas|Anna|Antonio|Barbara|Bob|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth"
    "|Emily|Emma|Francisco|Hans|Isabel|Jacques|James|Jane|Javier|Jean|Jennifer|John|José|Joseph"
    "|Juan|Julia|Klaus|Laura|Linda|Louis|Lucía|Luis|Manuel|Maria|María|Marie|Mark|Mary|Michael"
    "|Michel|Miguel|Monika|Nathalie|Patricia|Paul|Peter|Pierre|Richard|Robert|Sabine|Sarah|Sophie"
    "|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
# Words indicating that a capitalised phrase is not a person's name.
_NON_PERSONAL_WORDS = (
    "Agreement|Avenue|Bank|City|Commons|Company|Foundation|Inc|Institute|Licen[cs]e|Ltd|Policy"
    "|Public|Reserved|Road|School|States|Street|The|University|Version"
)
_STREET_TYPES = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_VALID_IP = rf"^({_OCTET}\.){{3}}{_OCTET}$"
_MATCH_ANY = "."
_PHONE_CUES = "call|phone|tel|telephone|mobile|cell|fax|telefon|téléphone|teléfono"
# Context words indicating that the number after them is not PII.
NON_PERSONAL_CUES = (
    "version|release|build|order|invoice|isbn|serial|sku|commit|checksum|sha1?|section"
)


@dataclass(frozen=True)
class SpanKind:
    """Detection rules for one type of PII.

    `pattern` finds candidate spans, and those that pass `certain` are PII regardless of the votes.

    The regex labeler votes for a span that is `well_formed` and against one that is `malformed`.
    The gazetteer votes for a span that matches `listed` and against one that matches `exempt`. The
    context labeler votes for a span preceded by `cues` and, if `needs_cue` is set, against the rest.
    """

    name: str
    pattern: str
    cues: str
    certain: Check | None = None
    well_formed: Check | None = None
    malformed: Check | None = None
    listed: Check | None = None
    exempt: Check | None = None
    needs_cue: bool = False
    needs_digit_or_at: bool = True


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]+", "")


def _passes_luhn(span: Column, min_digits: int) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(_extract_digits(span)), ""), weight_digit)
    checksum_valid = (
        aggregate(terms, lit(0), lambda total, value: total + value) % 10 == 0
    )
    return when(
        length(_extract_digits(span)).between(min_digits, 19), checksum_valid
    ).otherwise(False)


def _is_phone(span: Column) -> Column:
    return length(_extract_digits(span)).between(8, 15)


SPAN_KINDS = (
    SpanKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="e-?mail|mail|contact|write|courriel|correo",
        certain=_MATCH_ANY,
        well_formed=r"\.[A-Za-z]{2,}$",
        malformed=_MATCH_ANY,
        listed=rf"(?i)\.({_TOP_LEVEL_DOMAINS})$",
        exempt=r"(?i)^no-?reply@|\.(png|jpe?g|gif|svg)$",
    ),
    SpanKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="ip|host|client|login|address",
        certain=_VALID_IP,
        well_formed=_VALID_IP,
        malformed=_MATCH_ANY,
        exempt=r"^(0|127|255)\.",
    ),
    SpanKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        cues="card|visa|mastercard|amex|credit|karte|kreditkarte|carte|tarjeta",
        certain=lambda span: _passes_luhn(span, 16),
        well_formed=lambda span: _passes_luhn(span, 15),
        malformed=_MATCH_ANY,
        listed=f"^({_CARD_ISSUER_PREFIXES})",
    ),
    SpanKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        certain=_is_phone,
        well_formed=_is_phone,
        malformed=_MATCH_ANY,
        listed=rf"^\+({_CALLING_CODES})",
    ),
    SpanKind(
        "local_phone",
        r"(?<![0-9+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        cues=_PHONE_CUES,
        well_formed=r"^\(?[2-9].*[.-]",
        exempt=r"^\(?8(00|33|44|55|66|77|88)",
    ),
    SpanKind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues="ssn|social security|taxpayer",
        well_formed="^(?!000|666|9)...-(?!00)..-(?!0000)",
        malformed=_MATCH_ANY,
    ),
    SpanKind(
        "birth_date",
        r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})(?![0-9])",
        cues="born|birth|birthday|dob|geboren|naissance|nacimiento|nacid[oa]",
        malformed=lambda span: ~span.rlike("(19|20)[0-9]{2}"),
        needs_cue=True,
    ),
    SpanKind(
        "address",
        rf"(?<![0-9.-])[0-9]{{1,5}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}(?:{_STREET_TYPES})\b",
        cues="lives?|living|resides?|address|home|deliver",
        listed=rf" ({_STREET_TYPES})$",
    ),
    SpanKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        cues="token|secret|password|passwd|key|apikey|bearer",
        well_formed=rf"^({_KEY_PREFIXES})\w{{16}}",
        listed=f"^({_KEY_PREFIXES})",
        needs_cue=True,
    ),
    SpanKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}",
        cues="mrs?|ms|dr|prof|herr|frau|mme|sra?|name is|named|signed",
        malformed=r"(^| )(\S++) \2( |$)",
        listed=f"(^| )({_GIVEN_NAMES}) ",
        exempt=f"(^| )({_NON_PERSONAL_WORDS})( |$)",
        needs_digit_or_at=False,
    ),
)
