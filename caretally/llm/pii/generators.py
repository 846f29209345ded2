"""Regex generators of candidate PII spans. Each scans the text independently, so spans may overlap.

Quantifiers are possessive and matches are anchored to the start of a character run. This does not change what
matches, but keeps matching time linear and stack depth constant on very long runs of letters or digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    flatten,
    forall,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    translate,
    when,
    zip_with,
)

from caretally.llm.spans import extract_matches, split_at_matches, with_context


class SpanGenerator(NamedTuple):
    """The detection rule for one kind of span.

    ``marks`` is a prefilter: every match contains one of these substrings, so texts without any are skipped.
    Kinds with a ``check`` are rule-based: a match is accepted if and only if it passes. Other kinds are scored by
    the model, and ``cue`` matches the keywords that typically precede them.
    """

    kind: str
    pattern: str
    marks: tuple[str, ...]
    check: Callable[[Column], Column] | None = None
    cue: str = "(?!)"


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""
    digits = extract_digits(value)
    doubled = transform(
        split(reverse(digits), ""),
        lambda digit, i: when(
            i % 2 == 1, translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    checksum = aggregate(doubled, lit(0), lambda acc, digit: acc + digit.cast("int"))
    return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


_DIGITS = tuple("0123456789")
_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,30}+"

GENERATORS = (
    SpanGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        check=isnotnull,
    ),
    SpanGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _DIGITS,
        check=_is_ip_address,
    ),
    SpanGenerator("card", r"[0-9](?:[ -]?[0-9])++", _DIGITS, check=_is_card_number),
    SpanGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", ("+",), check=_is_phone_number),
    SpanGenerator(
        "spelled_email",
        r"(?<![\w.-])[\w.-]++(?: at | ?[\[(]at[\])] ?)[\w-]++(?:(?: dot | ?[\[(]dot[\])] ?)[\w-]++)++",
        (" dot ", "dot]", "dot)"),
        cue="mail|write|contact|reach",
    ),
    SpanGenerator(
        "local_phone",
        r"(?<![\w+.-])\(?[0-9]{2,5}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![\w-])",
        _DIGITS,
        cue="phone|tel|call|mobile|cell|fax|text|reach",
    ),
    SpanGenerator(
        "national_id",
        r"(?<![\w.-])(?:[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}|[A-Z]{1,2}[0-9]{6,8}[A-D]?)(?![\w-])",
        _DIGITS,
        cue="ssn|social security|passport|insurance|taxpayer|national id|licen[cs]e number",
    ),
    SpanGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _DIGITS,
        cue="iban|account|transfer|pay",
    ),
    SpanGenerator(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        (":",),
        cue="ip|host|client|login|connect",
    ),
    SpanGenerator(
        "birth_date",
        rf"(?<![\w./-])(?:[0-9]{{1,4}}[./-][0-9]{{1,2}}[./-][0-9]{{1,4}}|[0-9]{{1,2}} {_MONTH_PATTERN} [0-9]{{4}}"
        rf"|{_MONTH_PATTERN} [0-9]{{1,2}}, [0-9]{{4}})(?![\w/-])",
        _DIGITS,
        cue="born|birth|dob|geboren|naissance|nacimiento",
    ),
    SpanGenerator(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{1,3}} (?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Way)(?!\w)",
        _DIGITS,
        cue="live|resid|home|address|ship|moved",
    ),
    SpanGenerator(
        "name",
        r"(?=\p{Lu})(?<!\p{L})(?!(?:Dear|Mr|Mrs|Ms|Dr|Patient) )"
        rf"{_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}(?!\p{{L}})",
        (" ",),
        cue=r"mrs?\b|ms\b|dr\b|dear\b|name\b|patient\b|signed|regards|sincerely",
    ),
)
RULE_BASED_KINDS = tuple(generator.kind for generator in GENERATORS if generator.check)
MODEL_BASED_KINDS = tuple(
    generator.kind for generator in GENERATORS if not generator.check
)


def find_candidate_spans(text: Column, context_chars: int) -> Column:
    """Return candidate spans in the ``with_context`` format plus ``kind``, excluding matches that fail their check."""

    def split_text(generator: SpanGenerator) -> Column:
        passes_prefilter = greatest(lit(False), *map(text.contains, generator.marks))
        return when(passes_prefilter, split_at_matches(text, generator.pattern))

    def extract_tagged_matches(kind: Column, segments: Column) -> Column:
        return when(
            size(segments) > 1,
            transform(
                extract_matches(segments), lambda match: match.withField("kind", kind)
            ),
        )

    def passes_check(match: Column) -> Column:
        checks = (
            when(match.kind == gen.kind, gen.check(match.value))
            for gen in GENERATORS
            if gen.check
        )
        return coalesce(*checks, lit(True))

    matches_by_kind = zip_with(
        lit([gen.kind for gen in GENERATORS]),
        array(*map(split_text, GENERATORS)),
        extract_tagged_matches,
    )
    return with_context(
        text,
        F.filter(flatten(array_compact(matches_by_kind)), passes_check),
        context_chars,
    )
