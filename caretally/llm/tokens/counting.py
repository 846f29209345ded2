"""Prefix token counts for truncating texts and checking token budgets without re-encoding."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    get,
    greatest,
    least,
    left,
    lit,
    reverse,
    transform,
    when,
)

from caretally.llm.tokens.prefixes import PrefixCounter
from caretally.llm.tokens.vocabulary import Vocabulary
from caretally.llm.workers import split_text_batches, prepare_texts_for_python


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens`` and ``prefix_tokens`` for each row, without a shuffle.

    ``prefix_tokens[i]`` (zero-based) is the exact token count of the first ``i`` code points encoded on their own.
    No special tokens are added, and a special token that appears in the text counts as one token.
    ``tokenizer_path`` must point to a byte-level BPE file in the ``tokenizers`` format.

    Null text is treated as empty and has no tokens. Texts are never truncated. Each input row produces one output
    row, even if its id is null or duplicated, and empty input produces no rows. Other columns are ignored.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        PrefixCounter(Vocabulary(tokenizer_path))
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield batch.append_column(
                "prefix_tokens", broadcast_counter.value.count(batch["text"])
            )

    counts_df = prepare_texts_for_python(docs).mapInArrow(
        count_partition, "doc_id long, text string, prefix_tokens array<int>"
    )
    return counts_df.withColumn(
        "n_tokens", element_at("prefix_tokens", -1).cast("long")
    )


def tokens_in_prefix(length: Column | int) -> Column:
    """Look up the token count of the first ``length`` code points, or of the whole text if it is shorter."""
    return get(
        "prefix_tokens", least(lit(length), F.size("prefix_tokens") - 1).cast("int")
    )


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens, or 0 if none fits.

    Counts in ``prefix_tokens`` drop when a long token is completed, so the result can extend past the first prefix
    that exceeds the budget.
    """
    size = F.size("prefix_tokens")
    within_budget_reversed = transform(
        reverse("prefix_tokens"), lambda count: count <= greatest(lit(budget), lit(0))
    )
    return size - when(col("n_tokens") <= budget, 1).otherwise(
        array_position(within_budget_reversed, True)
    )


def truncated_to(budget: Column | int) -> Column:
    """Truncate ``text`` to its longest prefix with at most ``budget`` tokens, using the precomputed counts."""
    return left("text", longest_prefix_within(budget).cast("int"))
