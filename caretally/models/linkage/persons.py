"""Resolve scored candidate pairs into one id per person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    isnotnull,
    struct,
    when,
    xxhash64,
)

from caretally.models.linkage.candidates import (
    CHANCE_BIT,
    CROWD_SIZE,
    generate_candidate_pairs,
    compare_pairs,
    compare_with_self,
    generate_fallback_pairs,
    with_surname_pairs,
)
from caretally.models.linkage.profiles import (
    PERSON_TABLES,
    build_person_profiles,
    build_person_records,
)
from caretally.models.linkage.weights import MatchWeights
from caretally.operators.components import resolve_roots
from caretally.operators.frames import literal_table, union_by_name
from caretally.operators.joins import join_null_safe
from caretally.run import Run
from caretally.runtime import materialize
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table

PERSON_IDS = Table("patient_linkage/records")
LEARNED_WEIGHTS = Table("patient_linkage/weights")


def select_best_links(scored_pairs: DataFrame, min_probability: float) -> DataFrame:
    """Link each profile to its most probable higher-ranked candidate, falling back to a self-link.

    Each profile has at most one link, so a sparse record that matches two people joins one and cannot merge them.
    """
    non_self_probability = when(
        col("anchor") != col("profile"), col("match_probability")
    )
    return (
        scored_pairs.where(col("match_probability") >= min_probability)
        .groupBy("profile")
        .agg(
            F.max(
                struct(
                    non_self_probability.alias("match_probability"), "rank", "anchor"
                )
            ).alias("best")
        )
        .select("profile", "best.anchor", "best.match_probability")
    )


def learned_patient_linkage(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    min_probability: float = 0.9,
    crowd_size: int = CROWD_SIZE,
) -> DataFrame:
    """Assign every record in the nine patient tables a ``person_id`` shared by all records of the same person.

    ``match_probability`` is the probability of the record's link, and is null for records of the root profile.
    A record with too little information to identify a person, such as a walk-in, gets its own id. The learned
    weights are published alongside the result.

    ``crowd_size`` is the largest block that is compared exhaustively. In larger blocks, profiles are compared only
    with the highest-ranked member before sub-blocking. Raising it compares more pairs, at quadratic cost.
    """
    run = Run(spark, input_dir, settings)
    records = build_person_records(
        dict(zip(PERSON_TABLES, run.tables(*PERSON_TABLES))), settings.run_date
    )
    profiles = materialize(build_person_profiles(records))
    full_name_hash = when(
        isnotnull("given_name"), xxhash64("surname", "given_name", "patronymic")
    )
    profile_count, person_count = profiles.agg(
        count("*"), approx_count_distinct(full_name_hash)
    ).first()

    profiles = materialize(with_surname_pairs(profiles, profile_count))
    pairs = generate_candidate_pairs(profiles, profile_count)
    weights = MatchWeights(pairs)
    probability = weights.probability(person_count, profile_count)
    first_pass_pairs = pairs.where(col("keys") != CHANCE_BIT)
    is_match = probability >= min_probability
    linked_profiles = first_pass_pairs.where(is_match).select("profile").distinct()
    rejected_pairs = first_pass_pairs.where(~is_match)
    fallback_pairs = compare_pairs(
        generate_fallback_pairs(
            profiles, linked_profiles, crowd_size, rejected_pairs, is_match
        ),
        profiles,
    )
    candidates = union_by_name(
        [first_pass_pairs, fallback_pairs, compare_with_self(profiles)]
    )
    scored_pairs = candidates.withColumn("match_probability", probability)
    links = resolve_roots(
        materialize(select_best_links(scored_pairs, min_probability)),
        "profile",
        "anchor",
    )

    person_id = coalesce("anchor", xxhash64("source", "seq")).alias("person_id")
    linked_df = join_null_safe(records, links, ["profile"]).select(
        "source", "seq", person_id, "match_probability"
    )
    weights_df = literal_table(
        spark,
        weights.rows(),
        "detail string, level string, matched double, strangers double",
    )
    return run.publish_all({PERSON_IDS: linked_df, LEARNED_WEIGHTS: weights_df})[
        PERSON_IDS
    ]
