"""An exact join on edit distance that never compares all texts with all.

Each text on the right is cut into ``k + 1`` blocks. At most ``k`` edits damage at most ``k`` of them, so
a near text on the left holds one unchanged, moved by at most ``k`` places. Both sides hash every such block
into a signature, and only texts that share one and are made of nearly the same letters are compared.

Names have few different endings, so a signature can still be shared by a crowd. The texts of a crowded
signature are not compared: what they have in common is removed, and the remainders, which are again within
``k`` edits, are signed in the same way until no crowd is left. No pair is lost on the way.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    concat,
    count,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    split,
    substring,
    when,
    xxhash64,
)

from caretally.operators.frames import spread, union_by_name, with_computed
from caretally.operators.ordering import top_per_group
from caretally.runtime import materialize

# Texts on the right that may share a signature before it is refined.
CROWD_SIZE = 128

# Crowded signatures, of eight bytes each, up to which their list is broadcast.
_MAX_BROADCAST_CROWDS = 1_000_000


class _EditPattern(NamedTuple):
    """One way in which edits can fall: how much longer the text gets, its intact block, and how far that moves."""

    growth: int
    block: int
    shift: int

    def as_sql(self) -> str:
        return f"struct({self.growth} AS growth, {self.block} AS block, {self.shift} AS shift)"


def find_fuzzy_pairs(
    left: DataFrame,
    right: DataFrame,
    text: str,
    max_distance: int,
    within: Sequence[str] = (),
    crowd_size: int = CROWD_SIZE,
) -> DataFrame:
    """Every pair of rows, one of each side, whose texts differ by 1 to ``max_distance`` edits.

    An edit inserts, deletes or replaces one code point. Only rows that agree on ``within`` pair up. Each side
    holds a value of ``within`` and ``text`` at most once. In the result ``text`` becomes ``left_text`` and
    ``right_text``, and ``distance`` is added.

    Signatures are shuffled without their texts, to find the rows that may have a partner. The texts of those
    are then compared where they meet, so a pair is shuffled only if it is near.
    """
    marks = {"_id": monotonically_increasing_id(), "_letters": _char_parity_hash(text)}
    left, right = (
        materialize(spread(side).withColumns(marks)) for side in (left, right)
    )
    start = xxhash64(lit(0), *within).alias("_signature"), col(text).alias("_rest")
    growths = lit(list(range(-max_distance, max_distance + 1)))
    probes = left.select("_id", "_letters", *start).withColumn(
        "_growth", explode(growths)
    )
    index = right.select("_id", "_letters", *start).withColumn("_growth", lit(0))

    found = []
    while True:
        probes = _explode_signatures(probes, max_distance, max_shift=max_distance)
        index = _explode_signatures(index, max_distance, max_shift=0)
        candidates = materialize(_candidates(probes, index, max_distance, crowd_size))
        found.append(candidates.where(~col("_crowded")))
        crowds = materialize(_find_hot_signatures(candidates))
        crowd_count = crowds.count()
        if not crowd_count:
            return _verify_candidates(
                union_by_name(found), left, right, text, within, max_distance
            )
        crowds = crowds.hint(
            "broadcast" if crowd_count <= _MAX_BROADCAST_CROWDS else "merge"
        )
        probes = materialize(probes.join(crowds, "_signature", "left_semi"))
        index = materialize(index.join(crowds, "_signature", "left_semi"))

        # Texts that differ in ``max_distance`` places at most are near anyway, so their crowd is compared as it is.
        open_places = length("_rest")
        found.append(
            probes.where(open_places <= 2 * max_distance).withColumn(
                "_is_left", lit(True)
            )
        )
        found.append(
            index.where(open_places <= max_distance).withColumn("_is_left", lit(False))
        )
        index = index.where(open_places > max_distance)


def _char_parity_hash(text: str) -> Column:
    """A hash in which each code point flips one bit, wherever it stands, so that an edit changes two bits at most.

    Texts whose hashes differ in more than ``2k`` bits cannot be within ``k`` edits. A collision costs a comparison.
    """

    def flipped(hashed: Column, letter: Column) -> Column:
        return hashed.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), F.ascii(letter) % 64)
        )

    return aggregate(split(text, ""), lit(0).cast("long"), flipped)


def _generate_edit_patterns(max_distance: int, max_shift: int) -> list[_EditPattern]:
    """Some intact block has no more edits before it than blocks, and likewise after it, which bounds its moves."""
    return [
        _EditPattern(before + after, block, before)
        for block in range(max_distance + 1)
        for before in range(-block, block + 1)
        for after in range(block - max_distance, max_distance - block + 1)
        if abs(before) + abs(after) <= max_shift
    ]


def _explode_signatures(
    rows: DataFrame, max_distance: int, max_shift: int
) -> DataFrame:
    """One row per pattern, with the intact block hashed into ``_signature`` and cut out of ``_rest``.

    Blocks are always those of the text on the right, which is shorter by ``_growth``. Cutting the same block out of
    two texts keeps that difference, so a row only ever takes the patterns of its own growth.
    """
    patterns = ", ".join(
        pattern.as_sql() for pattern in _generate_edit_patterns(max_distance, max_shift)
    )
    right_length = col("_length") - col("_growth")
    block = col("_pattern.block")
    shift = col("_pattern.shift")
    start, end = (
        (edge * right_length / (max_distance + 1)).cast("int") + shift
        for edge in (block, block + 1)
    )
    intact = substring("_rest", start + 1, end - start)
    rest = concat(F.left("_rest", start), F.right("_rest", col("_length") - end))

    return (
        rows.withColumn("_length", length("_rest"))
        .withColumn("_pattern", explode(expr(f"array({patterns})")))
        .where((col("_pattern.growth") == col("_growth")) & (right_length >= 0))
        .withColumns(
            {
                "_signature": xxhash64("_signature", right_length, block, intact),
                "_rest": rest,
            }
        )
        .drop("_length", "_pattern")
    )


def _candidates(
    probes: DataFrame, index: DataFrame, max_distance: int, crowd_size: int
) -> DataFrame:
    """The ``_id`` of each row that may have a near partner under a ``_signature``, and whether it ``_is_left``.

    Signatures are counted in the shuffle that also serves the join. A task sends only as many rows of one as it
    takes to tell that it is ``_crowded``; such a signature lists just one row of the right and must be refined.
    """
    index = index.select("_signature", "_id", "_letters")
    members = top_per_group(index, ["_signature"], [col("_id")], crowd_size + 1)
    members = members.withColumn(
        "_crowded", count("*").over(Window.partitionBy("_signature")) > crowd_size
    )
    rights = members.where(~col("_crowded") | (col("position") == 1)).withColumnRenamed(
        "_id", "_right_id"
    )
    lefts = probes.select(
        "_signature",
        col("_id").alias("_left_id"),
        col("_letters").alias("_left_letters"),
    )
    may_be_near = (
        bit_count(col("_left_letters").bitwiseXOR(col("_letters"))) <= 2 * max_distance
    )
    # Size estimates do not see the signatures multiply, and would broadcast a side that is far too large.
    pairs = lefts.join(rights.hint("merge"), "_signature").where(
        col("_crowded") | may_be_near
    )

    ends = when(col("_crowded"), lit([False])).otherwise(lit([True, False]))
    own_id = (
        when(col("_is_left"), col("_left_id")).otherwise(col("_right_id")).alias("_id")
    )
    return (
        pairs.withColumn("_is_left", explode(ends))
        .select("_signature", "_crowded", "_is_left", own_id)
        .distinct()
    )


def _find_hot_signatures(candidates: DataFrame) -> DataFrame:
    """Each signature to refine once. A crowd that no text on the left asks for is not among them."""
    return candidates.where(col("_crowded") & ~col("_is_left")).select("_signature")


def _verify_candidates(
    candidates: DataFrame,
    left: DataFrame,
    right: DataFrame,
    text: str,
    within: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """The near pairs among the candidates of each signature; a pair that shares several is listed once."""

    def members(rows: DataFrame, side: str, is_own: Column) -> DataFrame:
        own = (
            candidates.where(is_own)
            .select("_signature", "_id")
            .join(rows.drop("_letters").hint("merge"), "_id")
        )
        return own.withColumnsRenamed({"_id": f"_{side}_id", text: f"{side}_text"})

    lefts = members(left, "left", col("_is_left"))
    rights = members(right, "right", ~col("_is_left"))
    pairs = lefts.join(rights.hint("merge"), ["_signature", *within]).drop("_signature")
    differing = pairs.where(col("left_text") != col("right_text"))
    measured = with_computed(
        differing, distance=levenshtein("left_text", "right_text", max_distance)
    )
    near = measured.where(col("distance") > 0)
    return near.dropDuplicates(["_left_id", "_right_id"]).drop("_left_id", "_right_id")
