"""Entity resolution for doctors: canonical names and inferred units for name-based lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from caretally.filesystem import escape_glob
from caretally.functions.names import name_key
from caretally.functions.predicates import all_not_null
from caretally.functions.units import without_suffix
from caretally.operators.aggregates import argmax
from caretally.operators.components import with_component
from caretally.operators.dedupe import first_per_key
from caretally.operators.edit_distance import find_fuzzy_pairs
from caretally.operators.frames import union_by_name
from caretally.operators.joins import having_key_in, join_null_safe, without_partner
from caretally.run import Run
from caretally.runtime import materialize, materialize_as_table, new_scratch_path
from caretally.settings import DEFAULTS, Settings
from caretally.sinks.outputs import Table
from caretally.sinks.store import Store
from caretally.sources.tables import SCHEMAS, read_tables

NAME_VARIANTS = Table("doctor_name_variants")

DOCTOR_TABLES = tuple(
    table for table, columns in SCHEMAS.items() if "doctor" in columns
)


def doctor_name_variants(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster the spellings of each doctor's name across all reports and pick the most frequent as ``canonical``.

    Clusters are the connected components of spellings linked by a case-insensitive edit distance of at most 1.
    """
    run = Run(spark, input_dir, settings)
    doctor_names = union_by_name(
        df.select("doctor") for df in run.tables(*DOCTOR_TABLES)
    ).where(isnotnull("doctor"))
    name_counts = doctor_names.groupBy("doctor").agg(count("*").alias("row_count"))
    spellings = materialize(name_counts.withColumn("key", name_key("doctor")))

    keys = materialize(spellings.select("key").distinct())
    edges = (
        find_fuzzy_pairs(keys, keys, "key", max_distance=1)
        .select("left_text", "right_text")
        .toDF("a", "b")
    )
    labelled = with_component(spellings, "key", edges.where(col("a") < col("b")))
    clusters = labelled.groupBy("component").agg(
        argmax("doctor", "row_count").alias("canonical"), count("*").alias("variants")
    )
    members = join_null_safe(labelled, clusters, ["component"], "inner")
    return run.publish(
        NAME_VARIANTS, members.select("doctor", "row_count", "canonical", "variants")
    )


def infer_units_from_colleagues(
    edges: DataFrame, frontier: DataFrame, visited: DataFrame
) -> DataFrame:
    """Assign each unvisited doctor who shares patients with ``frontier`` the unit with the most shared patients.

    Summing shared patients over colleagues is equivalent to summing, over a doctor's patients, the number of
    doctors in each unit who treat them. This avoids generating doctor pairs, even for an insurance number that
    all doctors use. The doctor-patient ``edges`` are only scanned; a small frontier shuffles just those it touches.
    """
    frontier_edges = join_null_safe(
        having_key_in(edges, frontier, ["doctor"]), frontier, ["doctor"], "inner"
    )
    unit_counts = materialize(frontier_edges.groupBy("insurance_no", "unit").count())
    candidate_edges = without_partner(
        having_key_in(edges, unit_counts, ["insurance_no"]), visited, ["doctor"]
    )
    return (
        join_null_safe(candidate_edges, unit_counts, ["insurance_no"], "inner")
        .groupBy("doctor", "unit")
        .agg(F.sum("count").alias("weight"))
        .groupBy("doctor")
        .agg(argmax("unit", "weight").alias("unit"))
    )


def doctor_unit_inference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer a unit for prescribing doctors missing from the schedule, using colleagues who share their patients.

    Units propagate by breadth-first search until no more doctors are reachable. ``placed_in`` is the search depth,
    0 if the unit comes from the schedule; the greater the depth, the weaker the evidence.
    """
    prescriptions, schedule = read_tables(
        spark, input_dir, "prescriptions", "doctor_schedule"
    )
    known_units = first_per_key(
        schedule.where(all_not_null(["doctor", "unit"])), ["doctor"]
    )
    edges = (
        prescriptions.where(isnotnull("doctor"))
        .select("doctor", "insurance_no")
        .distinct()
    )
    edges = materialize_as_table(edges)
    doctors = edges.select("doctor").distinct()

    scheduled = doctors.join(
        known_units.select("doctor", without_suffix("unit").alias("unit")), "doctor"
    )
    frontier_store = Store(spark, new_scratch_path(spark))
    depth = 0
    frontier = visited = frontier_store.write("placed_in=0", scheduled)
    while not frontier.isEmpty():
        depth += 1
        inferred = infer_units_from_colleagues(
            edges.where(isnotnull("insurance_no")), frontier, visited
        )
        previous_frontier = frontier
        frontier = frontier_store.write(f"placed_in={depth}", inferred)
        # Any visited doctor who shares a patient with this frontier is in either this frontier or the previous one.
        visited = union_by_name([previous_frontier, frontier])
    assignments = spark.read.schema(
        "doctor string, unit string, placed_in int"
    ).parquet(escape_glob(frontier_store.folder.root))
    return doctors.join(assignments, "doctor", "left")
