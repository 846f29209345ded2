"""The pairs of profiles that are worth judging, and how their details compare.

Profiles that agree on a blocking key form a block. Each is first paired with the block's best-ranked profile, its
anchor, which settles most. A profile that stays unlinked then gets every better-ranked member of a small block as
its anchor in turn. A crowded block is split by each further detail, again and again, and each part has an anchor of
its own. So two profiles are compared unless all that they agree on is shared by a crowd, where it cannot single out
a person, and the number of pairs grows with the number of profiles even if one block holds a third of them.

Pairs are compared in the task that forms them, so no pair is shuffled with its details unless it is worth keeping.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    translate,
    try_subtract,
    when,
    xxhash64,
)

from caretally.functions.predicates import all_not_null
from caretally.models.linkage.profiles import with_surname_frequency
from caretally.operators.frames import union_by_name, with_computed
from caretally.operators.hot_keys import build_hot_key_predicate
from caretally.operators.joins import join_null_safe
from caretally.operators.ordering import HOT_GROUP_ROWS
from caretally.operators.packing import apply_with_packed_columns
from caretally.operators.sieve import Sieve
from caretally.runtime import materialize, materialize_as_table, task_count

BLOCKING_KEYS = (
    ("record_no",),
    ("insurance_no",),
    ("insurance_no", "given_name"),
    ("surname", "given_name"),
    ("surname", "given_name", "patronymic"),
    ("surname", "given_name", "birth_year"),
    ("surname", "given_name", "patronymic", "birth_year"),
    ("given_name", "patronymic", "birth_year"),
    ("surname", "birth_year"),
    ("surname", "birth_year", "org_id"),
    ("surname", "birth_year", "birthday"),
    ("surname", "enrolled_on", "org_id"),
    ("birth_year", "birthday", "org_id"),
    ("birth_year", "enrolled_on", "org_id"),
)

# The bit of the further key that throws unrelated profiles together, to see how often strangers agree.
CHANCE_BIT = 1 << len(BLOCKING_KEYS)

# How two values of a detail compare. A detail that either side lacks is no evidence.
LEVELS = UNKNOWN, DIFFERENT, NEAR, SAME = range(4)
LEVEL_NAMES = {DIFFERENT: "different", NEAR: "near", SAME: "same"}

DETAILS = (
    "surname",
    "given_initial",
    "given_name",
    "patronymic_initial",
    "patronymic",
    "birth_year",
    "birthday",
    "record_no",
    "insurance_no",
    "org_id",
    "enrolled_on",
)
_OTHER = ("profile", "rank", *DETAILS)

# A full name part adds evidence only beyond its initial, so that the same agreement is not counted twice.
INITIAL_OF = {"given_name": "given_initial", "patronymic": "patronymic_initial"}
_TYPO_EDITS = 2

CROWD_SIZE = 16

_SURNAME_KEYS = [index for index, key in enumerate(BLOCKING_KEYS) if "surname" in key]
_PAIR = ("anchor", "keys", "rank", *DETAILS)
_PROFILES_PER_TASK = 100_000
_HOT_SAMPLE_ROWS = 500

_NAME_PARTS = ("surname", *INITIAL_OF, *INITIAL_OF.values())
_CYRILLIC_CAPITALS, _ONE_BYTE = (
    "".join(chr(ord(first) + step) for step in range(32)) for first in "А_"
)


def with_surname_pairs(
    profiles: DataFrame, profile_count: int, hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Add ``namesakes`` and ``surname_pairs``, the anchors under all keys that hold the surname, in one shuffle.

    Names are left fit only for comparing: their Cyrillic letters trade places with characters of one byte, which
    halves their size and changes no equality and no edit distance.
    """

    def with_pairs(
        counted: DataFrame, beside_anchors: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        blocks = _explode_blocks(
            {index: _hash_blocking_key(BLOCKING_KEYS[index]) for index in _SURNAME_KEYS}
        )
        members = counted.select("*", blocks).where(
            isnotnull("block") | (col("key") == _SURNAME_KEYS[0])
        )
        met = _to_candidate_pairs(
            beside_anchors(members).withColumns(
                {f"own_{name}": col(name) for name in counted.columns}
            )
        )
        pairs = collect_list(
            when(isnotnull("block") & (col("profile") != col("anchor")), struct(*_PAIR))
        )
        own = (col(f"own_{name}").alias(name) for name in counted.columns)
        return met.groupBy(*own).agg(pairs.alias("surname_pairs"))

    swap = (_CYRILLIC_CAPITALS + _ONE_BYTE, _ONE_BYTE + _CYRILLIC_CAPITALS)
    profiles = profiles.select(*_OTHER).withColumns(
        {name: translate(name, *swap) for name in _NAME_PARTS}
    )
    usual, hot = _split_hot_groups(profiles, "surname", profile_count, hot_rows)
    counted = usual.withColumn(
        "namesakes", count("*").over(Window.partitionBy("surname"))
    )
    done = with_pairs(counted, partial(_attach_anchors_by_window, "surname"))
    return (
        done
        if hot is None
        else done.unionByName(
            with_pairs(with_surname_frequency(hot), _attach_anchors_by_join)
        )
    )


def generate_candidate_pairs(
    profiles: DataFrame, profile_count: int, hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Each ``profile`` with the ``anchor`` of each of its blocks, as ``compared``; ``keys`` has the block's key bit.

    Profiles that come from ``with_surname_pairs`` bring those pairs along. Where more than about ``hot_rows`` share
    a surname or a block, they look their anchors up instead of gathering in one task.
    """
    if "surname_pairs" not in profiles.columns:
        profiles = with_surname_pairs(profiles, profile_count, hot_rows)
    blocks = {
        index: _hash_blocking_key(key)
        for index, key in enumerate(BLOCKING_KEYS)
        if index not in _SURNAME_KEYS
    }
    blocks[len(BLOCKING_KEYS)] = pmod("profile", lit(profile_count + 1))
    members = profiles.select(*_OTHER, "namesakes", _explode_blocks(blocks)).where(
        isnotnull("block")
    )

    # A hash does not compress, so only a few of its bits are shuffled and the block is computed again afterwards.
    grouped = members.withColumn("group", pmod("block", lit(2**24))).drop("block")
    usual, hot = _split_hot_groups(grouped, "group", profile_count, hot_rows)
    block = coalesce(
        *(when(col("key") == index, value) for index, value in blocks.items())
    )
    met = _attach_anchors_by_window("group", usual.withColumn("block", block))
    if hot is not None:
        met = met.unionByName(_attach_anchors_by_join(hot.withColumn("block", block)))
    pairs = (
        _to_candidate_pairs(met)
        .where(col("profile") != col("anchor"))
        .select("profile", "namesakes", *_PAIR)
    )
    return materialize(pairs).unionByName(
        profiles.select("profile", "namesakes", inline("surname_pairs"))
    )


def generate_fallback_pairs(
    profiles: DataFrame,
    linked: DataFrame,
    crowd_size: int = CROWD_SIZE,
    first_pairs: DataFrame | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Each ``profile`` that is not ``linked`` with its further anchors.

    ``first_pairs``, at least those profiles' ``candidate_pairs``, spare the blocks in which nobody is above them.
    ``keep`` is a condition on the columns of ``compared`` that the pairs must meet.
    """
    if first_pairs is None:
        first_pairs = profiles.select("profile", lit(CHANCE_BIT - 1).alias("keys"))
    each_key = explode(lit(list(range(len(BLOCKING_KEYS)))))
    unlinked = (
        first_pairs.groupBy("profile")
        .agg(bit_or("keys").alias("keys"))
        .join(linked, "profile", "left_anti")
    )
    seekers = materialize_as_table(
        unlinked.withColumn("key", each_key).where("getbit(keys, key) = 1").drop("keys")
    )

    members = profiles.drop("surname_pairs").select(
        "*", _explode_blocks(dict(enumerate(map(_hash_blocking_key, BLOCKING_KEYS))))
    )
    # A seeker's pairs do not depend on who else seeks, so those who slip through the sieve are dropped at the end.
    members = Sieve(seekers, ["profile", "key"]).mark(
        members.where(isnotnull("block")), "seeks"
    )
    untried = array(*(lit(_non_key_field_indices(key)) for key in BLOCKING_KEYS))
    members = members.withColumn("untried", get(untried, "key")).drop("key")

    def kept(met: DataFrame) -> DataFrame:
        return (
            _with_comparison_levels(met)
            .where(lit(True) if keep is None else keep)
            .select("profile", "anchor")
        )

    pairs = []
    while True:
        sought = Sieve(
            materialize_as_table(members.where("seeks").select("block")), ["block"]
        )
        blocks = (
            sought.passing(members)
            .groupBy("block")
            .agg(
                when(count("*") > crowd_size, max_by("profile", "rank")).alias(
                    "crowd_anchor"
                ),
                (F.min(when(col("seeks"), col("rank"))) < F.max("rank")).alias(
                    "has_work"
                ),
            )
        )
        blocks = materialize_as_table(blocks.where("has_work").drop("has_work"))
        pairs.append(
            kept(
                _pair_with_higher_ranked(
                    _get_block_members(blocks.where(isnull("crowd_anchor")), members)
                )
            )
        )
        crowds = blocks.where(isnotnull("crowd_anchor"))
        if crowds.isEmpty():
            found = union_by_name(pairs).where(col("profile") != col("anchor"))
            return materialize_as_table(
                found.join(seekers, "profile", "left_semi").distinct()
            )
        crowded = materialize_as_table(_get_block_members(crowds, members))
        anchors = crowded.where("profile = crowd_anchor").select(
            "block", struct(*_OTHER).alias("other")
        )
        pairs.append(kept(crowded.where("seeks").join(anchors, "block")))
        members = _split_into_sub_blocks(crowded.drop("crowd_anchor"))


def _split_hot_groups(
    rows: DataFrame, group: str, profile_count: int, hot_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """The usual groups, each within one task, and the rows of those that a sample shows to be too large for that."""
    share = min(_HOT_SAMPLE_ROWS / hot_rows, 1.0)
    is_hot = build_hot_key_predicate(
        rows.select(group).sample(share, seed=0), [group], round(hot_rows * share)
    )
    # Adaptive execution goes by packed bytes, and would give a task more of these rows than it can sort in memory.
    tasks = max(task_count(rows.sparkSession), profile_count // _PROFILES_PER_TASK)
    usual, hot = (
        (rows, None) if is_hot is None else (rows.where(~is_hot), rows.where(is_hot))
    )
    return (
        apply_with_packed_columns(
            usual,
            _payload_columns(rows, group),
            lambda packed: packed.repartition(tasks, group),
        ),
        hot,
    )


def _payload_columns(rows: DataFrame, key: str) -> list[str]:
    return [
        name
        for name in ("namesakes", *DETAILS, "key", "seeks")
        if name in rows.columns and name != key
    ]


def _attach_anchors_by_window(group: str, members: DataFrame) -> DataFrame:
    best_first = (
        Window.partitionBy("block", group)
        .orderBy(desc("rank"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return members.withColumn(
        "other",
        struct(*(F.first(name).over(best_first).alias(name) for name in _OTHER)),
    )


def _attach_anchors_by_join(members: DataFrame) -> DataFrame:
    anchors = members.groupBy("block").agg(
        max_by(struct(*_OTHER), "rank").alias("other")
    )
    # Size estimates do not see the profiles multiply by their keys, and could broadcast the members.
    return join_null_safe(members, anchors.hint("merge"), ["block"], "inner")


def _to_candidate_pairs(met: DataFrame) -> DataFrame:
    return _with_comparison_levels(met).withColumn("keys", expr("shiftleft(1, key)"))


def _explode_blocks(blocks: Mapping[int, Column]) -> Column:
    entries = (
        struct(lit(key).alias("key"), block.alias("block"))
        for key, block in blocks.items()
    )
    return inline(array(*entries))


def _hash_blocking_key(key: Sequence[str]) -> Column:
    return when(all_not_null(key), xxhash64(lit(" ".join(key)), *key))


def _non_key_field_indices(key: Sequence[str]) -> list[int]:
    implied = {INITIAL_OF.get(name) for name in key}
    return [
        index
        for index, name in enumerate(DETAILS)
        if name not in key and name not in implied
    ]


def _get_block_members(blocks: DataFrame, members: DataFrame) -> DataFrame:
    likely = Sieve(blocks, ["block"]).passing(members)
    return apply_with_packed_columns(
        likely,
        _payload_columns(likely, "block"),
        lambda packed: packed.join(blocks.hint("merge"), "block"),
    )


def _pair_with_higher_ranked(members: DataFrame) -> DataFrame:
    above = Window.partitionBy("block").orderBy(desc("rank"), desc("profile"))
    others = collect_list(struct(*_OTHER)).over(
        above.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        members.withColumn("other", others)
        .where("seeks")
        .withColumn("other", explode("other"))
    )


def _split_into_sub_blocks(members: DataFrame) -> DataFrame:
    """A part for each untried detail. It is split only by later ones, so each set of details is reached once."""
    marked = with_computed(
        members, marks=array(*(_hash_blocking_key([name]) for name in DETAILS))
    )
    choices = marked.select("*", posexplode("untried").alias("place", "detail"))
    mark = get("marks", "detail")
    part = {
        "block": xxhash64("block", mark),
        "untried": F.slice("untried", col("place") + 2, len(DETAILS)),
    }
    return choices.where(mark.isNotNull()).withColumns(part).select(*members.columns)


def compare_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The pairs with a level for each detail, the profile's ``namesakes`` and the anchor's ``rank``."""
    ends = pairs.select(explode(array("profile", "anchor")).alias("profile"))
    profiles = Sieve(ends, ["profile"]).passing(profiles)
    others = profiles.select(
        col("profile").alias("anchor"), struct(*_OTHER).alias("other")
    )
    both = join_null_safe(pairs.join(profiles, "profile"), others, ["anchor"], "inner")
    return _with_comparison_levels(both).select(
        *pairs.columns, "rank", "namesakes", *DETAILS
    )


def compare_with_self(profiles: DataFrame) -> DataFrame:
    """How two records of the same profile compare, which says whether its details identify anybody."""
    levels = (
        when(isnull(name), UNKNOWN).otherwise(SAME).alias(name) for name in DETAILS
    )
    return profiles.select(
        "profile", col("profile").alias("anchor"), "rank", "namesakes", *levels
    )


def _with_comparison_levels(met: DataFrame) -> DataFrame:
    """Profiles beside an ``other`` one, with that one as ``anchor``, its ``rank`` and levels in place of details."""
    levels = {name: _comparison_level(name) for name in DETAILS}
    return met.withColumns(
        {"anchor": col("other.profile"), "rank": col("other.rank"), **levels}
    ).drop("other")


def _comparison_level(detail: str) -> Column:
    own = col(detail)
    other = col(f"other.{detail}")
    unknown = own.isNull() | other.isNull()
    if detail in INITIAL_OF:
        unknown |= col(INITIAL_OF[detail]) != col(f"other.{INITIAL_OF[detail]}")
    level = when(unknown, UNKNOWN).when(own == other, SAME)
    if detail in ("surname", *INITIAL_OF):
        level = level.when(levenshtein(own, other, _TYPO_EDITS) >= 0, NEAR)
    if detail == "birth_year":
        level = level.when(
            try_subtract(own.cast("long"), other.cast("long")).isin(-1, 1), NEAR
        )
    return level.otherwise(DIFFERENT)
