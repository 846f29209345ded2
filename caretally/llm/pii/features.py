"""Feature extraction for candidate PII spans: kind, format and surrounding context."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    conv,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

from caretally.llm.pii.generators import GENERATORS, MODEL_BASED_KINDS, extract_digits
from caretally.llm.spans import bind

# Cue words that link a value to an object or event, a person, and an organisation or place, respectively.
_IMPERSONAL_CUES = "order|invoice|serial|part|version|build|isbn|ticket|tracking|total|released|published|updated|due|mac"
_PERSONAL_CUES = r"(?:i|me|my|he|his|she|her|their|your)\b"
_INSTITUTION_PATTERN = r"(?i)\b(?:inc|ltd|gmbh|corp|company|university|museum|office|store|city|river|park|street|bank|group)\b"
_UNIT_SUFFIX_PATTERN = (
    r"(?i)^ ?(?:units|items|bytes|ms|km|kg|usd|eur|dollars|views|utc|am|pm)\b"
)
# A cue applies until the end of its sentence. The group captures the text between the last cue and the span.
_NEAREST_CUE_TEMPLATE = r"(?is)\A.*\b(?:{})(\.?[^.!?\n]*+(?:(?<=\bno|\bnr)\.)?\s*+)\z"
_NO_CUE_DISTANCE = 10_000


def features(span: Column) -> Column:
    """Build the numeric feature array for a span from ``find_candidate_spans``."""
    value = span.value
    before = span.before
    digits = extract_digits(span.value)
    kind_distances = (
        when(span.kind == gen.kind, _distance_to_cue(before, gen.cue))
        for gen in GENERATORS
        if not gen.check
    )
    kind_features = [span.kind == kind for kind in MODEL_BASED_KINDS]
    format_features = [
        length(value),
        length(digits),
        size(array_distinct(split(digits, ""))),
        regexp_count(value, lit(r"[ ().:/-]")),
        value.rlike(r"[\[(]|::"),
        when(span.kind == "iban", _passes_mod_97(value)).otherwise(False),
        value.rlike(_INSTITUTION_PATTERN),
    ]
    context_features = [
        _distance_to_cue(before, _PERSONAL_CUES) < _NO_CUE_DISTANCE,
        before.rlike(_INSTITUTION_PATTERN),
        span.after.rlike(_UNIT_SUFFIX_PATTERN),
    ]

    def assemble_features(distances: Column) -> Column:
        kind_distance = distances[0]
        impersonal_distance = distances[1]
        cue_features = [
            kind_distance < impersonal_distance,
            impersonal_distance < kind_distance,
            kind_distance,
        ]
        return array(
            *(
                feature.cast("double")
                for feature in kind_features
                + format_features
                + context_features
                + cue_features
            )
        )

    return bind(
        array(coalesce(*kind_distances), _distance_to_cue(before, _IMPERSONAL_CUES)),
        assemble_features,
    )


def _distance_to_cue(before: Column, cue: str) -> Column:
    """Return the distance in characters from a span to the nearest preceding ``cue`` in the same sentence."""
    pattern = _NEAREST_CUE_TEMPLATE.format(cue)
    return when(
        before.rlike(pattern), length(regexp_extract(before, pattern, 1))
    ).otherwise(_NO_CUE_DISTANCE)


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(replace(iban, lit(" ")), "^(....)(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1
