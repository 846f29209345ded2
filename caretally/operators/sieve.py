"""Bloom filter for pruning non-matching rows before a shuffle when there are too many join keys to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftrightunsigned,
)

from caretally.operators.hot_keys import key_hash
from caretally.runtime import materialize

# Each page is one row of 64-bit words. This limit caps the filter at 32 MiB, enough for about 30 million keys.
MAX_PAGES = 2**18
_PAGE_WORDS = 16
_KEYS_PER_PAGE = 48


class Sieve:
    """A Bloom filter over the keys of ``rows``, which is scanned twice. Null is treated as a regular key.

    There are no false negatives. False positives occur, and become more frequent once the filter reaches
    ``max_pages``, so callers must follow up with an exact match.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], max_pages: int = MAX_PAGES
    ):
        self._keys = keys
        self._types = rows.select(*keys).dtypes
        hashed_key = key_hash(keys)
        low_bit = lit(1).cast("long")
        self._page = pmod(
            hashed_key, lit(min(rows.count() // _KEYS_PER_PAGE + 1, max_pages))
        )
        self._word = (shiftrightunsigned(hashed_key, 40) % _PAGE_WORDS).cast("int")
        bit_positions = (
            shiftrightunsigned(hashed_key, shift) % 64 for shift in (44, 50, 56)
        )
        mask1, mask2, mask3 = (
            call_function("shiftleft", low_bit, pos.cast("int"))
            for pos in bit_positions
        )
        self._bits = mask1.bitwiseOR(mask2).bitwiseOR(mask3)

        entries = rows.select(
            self._page.alias("_page"),
            self._word.alias("word"),
            self._bits.alias("bits"),
        )
        word_aggs = (
            expr(f"bit_or(if(word = {word}, bits, 0))") for word in range(_PAGE_WORDS)
        )
        self._pages = materialize(
            entries.groupBy("_page").agg(array(*word_aggs).alias("_words"))
        )

    def mark(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Flag possible matches in ``flag_col``. Mismatched key types hash differently, so then every row passes."""
        if rows.select(*self._keys).dtypes != self._types:
            return rows.withColumn(flag_col, lit(True))
        joined = rows.join(broadcast(self._pages), self._page == col("_page"), "left")
        might_contain = (
            get("_words", self._word).bitwiseAND(self._bits).eqNullSafe(self._bits)
        )
        return joined.withColumn(flag_col, might_contain).drop("_page", "_words")

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.mark(rows, "_passes").where("_passes").drop("_passes")

    def held_back(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self.mark(rows, "_passes").where("NOT _passes").drop("_passes")
