"""Map free-text facility names to reporting units using ordered rules; the first match wins.

The indicators use two rule sets that do not always agree: ``ОСП №3`` is a separate unit under
``rule_unit`` but maps to the main site under ``prefix_unit``. Published figures depend on both.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_substr, substring_index, when

from caretally.functions.arguments import ColumnOrName, as_column
from caretally.vocabulary import MAIN_SITE, NOT_STATED


class ContainsRule(NamedTuple):
    """Map a facility to ``unit`` if its name contains ``text`` (case-sensitive)."""

    text: str
    unit: str

    def apply(self, facility: Column) -> Column:
        return when(facility.contains(self.text), self.unit)


class ExtractRule(NamedTuple):
    """Extract the first regex match in the facility name as the unit."""

    pattern: str

    def apply(self, facility: Column) -> Column:
        return regexp_substr(facility, lit(self.pattern))


UnitRule = ContainsRule | ExtractRule

# Rules for identifying the unit within a facility name.
PREFIX_RULES = (ExtractRule("^ОСП [0-9]"),)
UNIT_RULES = (
    ExtractRule("ОСП №?[0-9]"),
    ContainsRule("ЦАОП", "ЦАОП"),
    ContainsRule("Ленинградская", MAIN_SITE),
)

# Map pre-merger hospital names to their current units.
LEGACY_RULES = (
    ContainsRule("Филиал Озёрный", "ОСП 6"),
    ContainsRule("Тарминская ЦГБ", "ОСП 6"),
    ContainsRule("Зорненская РБ", "ОСП 4"),
    ContainsRule("Зорненская больница №2", "ОСП 2"),
    ContainsRule("Лудовская РБ", "ОСП 7"),
    ContainsRule("Зорненская ГКБ", "ОСП 3"),
    ContainsRule("ЗГКБ", "ОСП 3"),
    ContainsRule("Зорненская ГП", "ОСП 1"),
    ContainsRule("ЗГП", "ОСП 1"),
    ContainsRule("Зорненская поликлиника", "ОСП 1"),
    ContainsRule("Тарминская ГБ", "ОСП 5"),
)


def first_matching_unit(facility: ColumnOrName, rules: Sequence[UnitRule]) -> Column:
    """Return the unit from the first matching rule; null if no rule matches."""
    facility = as_column(facility)
    return coalesce(*(rule.apply(facility) for rule in rules), lit(None).cast("string"))


def prefix_unit(facility: ColumnOrName = "facility") -> Column:
    """Extract the unit from the facility name's prefix, falling back to the main site."""
    return coalesce(first_matching_unit(facility, PREFIX_RULES), lit(MAIN_SITE))


def rule_unit(facility: ColumnOrName = "facility") -> Column:
    """Match a unit anywhere in the facility name, falling back to the facility name itself."""
    return coalesce(
        first_matching_unit(facility, UNIT_RULES), facility, lit(NOT_STATED)
    )


def without_suffix(unit: ColumnOrName) -> Column:
    """Strip the bracketed building or ward suffix from a schedule's unit name."""
    return substring_index(unit, " [", 1)
