"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), with built-in functions only.

A member sets one bit in each of the eight words of a single block, so a probe is one lookup. The filter is a table
with a row per block. It has a fixed largest size and is broadcast, so probing it shuffles nothing.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from caretally.runtime import materialize_as_table

_WORD_COLUMNS = [f"word_{place}" for place in range(8)]
_BITS_PER_KEY = 16
BLOCK_BYTES = 8 * len(_WORD_COLUMNS)
# 2**19 blocks are 32 MiB. Members that would need more only let more rows through.
MAX_BLOCKS = 1 << 19


class BloomFilter:
    """Passes every row that equals a member in the members' columns, and few others. Null equals null."""

    def __init__(self, members: DataFrame, max_blocks: int = MAX_BLOCKS):
        wanted = math.ceil(members.count() * _BITS_PER_KEY / (8 * BLOCK_BYTES))
        self._block_count = max(min(wanted, max_blocks), 1)
        self._keys = members.schema
        block, masks = self._address(members)
        words = (bit_or(mask).alias(word) for word, mask in masks.items())
        self._blocks = broadcast(
            materialize_as_table(members.groupBy(block.alias("block")).agg(*words))
        )

    def probe(self, rows: DataFrame) -> DataFrame:
        """Add ``may_be_listed``, which says whether a row passes."""
        found = rows.join(self._blocks, self._passes(rows), "left")
        return found.select(
            rows["*"], self._blocks["block"].isNotNull().alias("may_be_listed")
        )

    def passed(self, rows: DataFrame) -> DataFrame:
        """The rows that may be members."""
        return rows.join(self._blocks, self._passes(rows), "left_semi")

    def rejected(self, rows: DataFrame) -> DataFrame:
        """The rows that are certainly not members."""
        return rows.join(self._blocks, self._passes(rows), "left_anti")

    def _passes(self, rows: DataFrame) -> Column:
        block, masks = self._address(rows)
        has_bits = (
            self._blocks[word].bitwiseAND(mask) != 0 for word, mask in masks.items()
        )
        return reduce(and_, has_bits, self._blocks["block"] == block)

    def _address(self, rows: DataFrame) -> tuple[Column, dict[str, Column]]:
        """A row's block and its bit in each word. Hashes depend on types, so keys take those of the members."""
        digest = xxhash64(*(rows[key.name].cast(key.dataType) for key in self._keys))
        bits = xxhash64(digest)
        one = lit(1).cast("long")
        masks = {
            word: call_function(
                "shiftleft",
                one,
                shiftrightunsigned(bits, 6 * place).bitwiseAND(63).cast("int"),
            )
            for place, word in enumerate(_WORD_COLUMNS)
        }
        return pmod(digest, lit(self._block_count)), masks
