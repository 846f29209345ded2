"""Extract and normalise identity fields. Records with identical identity fields share a *profile*."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat_ws,
    count,
    day,
    get,
    isnotnull,
    least,
    left,
    length,
    lit,
    ltrim,
    month,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    translate,
    try_subtract,
    when,
    xxhash64,
    year,
)

from caretally.functions.names import (
    booking_birth_year,
    folded,
    normalize_insurance_number,
)
from caretally.operators.frames import union_by_name, with_computed
from caretally.operators.joins import join_null_safe
from caretally.plans.bookings.records import is_subtotal
from caretally.vocabulary import WALK_IN

PERSON_TABLES = (
    "prescriptions",
    "bookings",
    "checkups",
    "teleclosures",
    "certificates",
    "ambulance_calls",
    "care_cards",
    "palliative_register",
    "visits",
)
IDENTITY_COLUMNS = (
    "name",
    "birth_year",
    "birth_date",
    "record_no",
    "insurance_no",
    "org_id",
    "enrolled_on",
)

# Replaces a missing name part so that later parts keep their positions.
_MISSING_PART_PLACEHOLDER = "?"


def build_person_records(tables: Mapping[str, DataFrame], run_date: date) -> DataFrame:
    """Union the patient tables into rows of ``source``, ``seq``, the identity fields and their ``profile`` hash."""
    col = F.col
    # The most likely birth year is that of the run date minus the age and a further six months.
    estimated_birth_year = try_subtract(
        year(add_months(lit(run_date), -6)).cast("long"), "age"
    )

    def concat_name_parts(*parts: str) -> Column:
        return concat_ws(
            " ", *(coalesce(part, lit(_MISSING_PART_PLACEHOLDER)) for part in parts)
        )

    derived_columns = {
        "prescriptions": {"name": col("patient")},
        "bookings": {
            "name": regexp_replace(substring_index("patient", ",", 1), r"\A\d+", ""),
            "record_no": regexp_extract("patient", r"\A\d+", 0),
            "birth_year": booking_birth_year("patient"),
        },
        "checkups": {"name": col("patient")},
        "teleclosures": {"name": col("patient")},
        "certificates": {"name": col("surname")},
        "ambulance_calls": {"name": col("surname"), "birth_year": estimated_birth_year},
        "care_cards": {
            "name": col("patient_short"),
            "birth_year": estimated_birth_year,
            "enrolled_on": col("opened_on"),
        },
        "palliative_register": {
            "name": concat_name_parts("surname", "given_name", "patronymic")
        },
        "visits": {"name": concat_name_parts("last_name", "first_name", "middle_name")},
    }

    def extract_records(source: str) -> DataFrame:
        df = (
            tables[source].where(~is_subtotal())
            if source == "bookings"
            else tables[source]
        )
        available_columns = [
            name
            for name in IDENTITY_COLUMNS
            if name in derived_columns[source] or name in df.columns
        ]
        return df.withColumns(derived_columns[source]).select(
            lit(source).alias("source"), "seq", *available_columns
        )

    return union_by_name(map(extract_records, PERSON_TABLES)).withColumn(
        "profile", _profile_hash()
    )


def _profile_hash() -> Column:
    # xxhash64 skips nulls, so follow each value with its column name to distinguish equal values in different columns.
    return xxhash64(
        *(part for name in IDENTITY_COLUMNS for part in (F.col(name), lit(name)))
    )


def build_person_profiles(records: DataFrame) -> DataFrame:
    """Return one row per profile with its fields normalised for comparison, excluding the walk-in placeholder.

    ``rank`` orders profiles by how well they identify a person, then by record count.
    """
    profile_counts = (
        records.groupBy(*IDENTITY_COLUMNS)
        .count()
        .withColumn("profile", _profile_hash())
    )
    normalized_df = with_computed(
        profile_counts, name=folded(translate("name", ".", " "))
    )
    # A patronymic can be several words, as in "Али оглы".
    name_parts = split("name", " ", 3)
    surname, given_name, patronymic = (
        when(
            ~get(name_parts, index).isin("", _MISSING_PART_PLACEHOLDER),
            get(name_parts, index),
        )
        for index in range(3)
    )
    profiles = normalized_df.where(~F.col("name").eqNullSafe(WALK_IN)).withColumns(
        {
            "surname": surname,
            "given_initial": left(given_name, lit(1)),
            "given_name": when(length(given_name) > 1, given_name),
            "patronymic_initial": left(patronymic, lit(1)),
            "patronymic": when(length(patronymic) > 1, patronymic),
            "birth_year": coalesce("birth_year", year("birth_date")),
            "birthday": month("birth_date") * 100 + day("birth_date"),
            "record_no": nullif(ltrim("record_no", lit("0 ")), lit("")),
            "insurance_no": normalize_insurance_number("insurance_no"),
        }
    )
    completeness = lit(0).cast("long")
    for name in (
        "record_no",
        "surname",
        "given_name",
        "birth_year",
        "patronymic",
        "insurance_no",
        "given_initial",
    ):
        completeness = completeness * 2 + isnotnull(name).cast("long")
    capped_count = least("count", lit(2**16 - 1))
    rank = (completeness * 2**16 + capped_count) * 2**40 + pmod("profile", lit(2**40))
    return profiles.withColumn("rank", rank).drop("name", "birth_date", "count")


def with_surname_frequency(profiles: DataFrame) -> DataFrame:
    """Add ``namesakes``, the number of profiles with the same surname."""
    counts = profiles.groupBy("surname").agg(count("*").alias("namesakes"))
    return join_null_safe(profiles, counts, ["surname"])
