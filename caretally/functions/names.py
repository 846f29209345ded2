"""Join keys derived from names. The source systems share no person ID, so records are matched on these keys."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    substring_index,
    translate,
    trim,
    upper,
    when,
)

from caretally.functions.arguments import ColumnOrName, as_column

# Uppercase Latin letters and their Cyrillic homoglyphs, in matching order.
_LATIN_HOMOGLYPHS = "ABCEHKMOPTXY"
_CYRILLIC_HOMOGLYPHS = "АВСЕНКМОРТХУ"


def name_key(name: ColumnOrName) -> Column:
    """Return the join key used by the indicators: the uppercased name, with no other normalization."""
    return upper(name)


def booking_name(patient: ColumnOrName) -> Column:
    """Extract the name key from ``00123456 Surname Given Patronymic, 1950``; null with fewer than four tokens."""
    tokens = split(patient, " ", 5)
    space = lit(" ")
    patronymic = replace(get(tokens, 3), lit(","))
    return name_key(concat(get(tokens, 1), space, get(tokens, 2), space, patronymic))


def lacks_booking_name(patient: ColumnOrName) -> Column:
    """Check whether ``booking_name`` would be null, without building the name."""
    patient = as_column(patient)
    return patient.isNull() | ~patient.rlike(r"\A(?:[^ ]*+ ){3}")


def booking_birth_year(patient: ColumnOrName) -> Column:
    """Extract the trailing birth year from a booking's patient field; null if absent."""
    suffix = substring_index(patient, ",", -1)
    return when(suffix.rlike(r"\A +\d{4} *\z"), suffix.try_cast("long"))


def surname(full_name: ColumnOrName) -> Column:
    """Return the text before the first space, or the whole string if there is no space."""
    return substring_index(full_name, " ", 1)


def full_name(*parts: ColumnOrName) -> Column:
    """Concatenate the non-null name parts with spaces; null if all parts are null."""
    return when(coalesce(*parts).isNotNull(), concat_ws(" ", *parts))


def normalize_insurance_number(text: ColumnOrName) -> Column:
    """Strip dashes and spaces from an insurance number; null if the result is empty."""
    return nullif(translate(text, "- ", ""), lit(""))


def folded(name: ColumnOrName) -> Column:
    """Normalize data-entry variations in a name: case, whitespace, Ё and Latin homoglyphs."""
    composed = replace(upper(name), lit("И\N{COMBINING BREVE}"), lit("Й"))
    cyrillic = translate(
        composed,
        f"{_LATIN_HOMOGLYPHS}Ё\N{NO-BREAK SPACE}\N{COMBINING DIAERESIS}",
        f"{_CYRILLIC_HOMOGLYPHS}Е ",
    )
    return trim(regexp_replace(cyrillic, r"\s+", " "))


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword, using Unicode case-insensitive matching; false for null."""
    pattern = "(?iu)" + "|".join(rf"\Q{keyword}\E" for keyword in keywords)
    return coalesce(as_column(text).rlike(pattern), lit(False))
