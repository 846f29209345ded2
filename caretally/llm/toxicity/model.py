"""Grammar-based toxicity scoring and filtering for documents."""

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    exp,
    lit,
    make_valid_utf8,
    sort_array,
)

from caretally.llm.calibration import Calibration
from caretally.llm.tables import text_or_empty
from caretally.llm.toxicity.lexicon import ENGLISH_VOCABULARY, Lexicon
from caretally.llm.workers import ship_library

_CLAUSES_ARROW_TYPE = pa.list_(
    pa.struct([("clause", pa.string()), ("weight", pa.float64())])
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its score calibration. The default covers English and flags a single direct insult as toxic."""

    lexicon: Lexicon = field(default_factory=lambda: Lexicon(ENGLISH_VOCABULARY))
    calibration: Calibration = Calibration(bias=-4.2, scale=6.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and matched ``clauses`` with their weights.

    Null or empty text has no clauses and scores the same as any text without a match. Text is never truncated.
    Each input row produces one output row, even if its id is null or duplicated; empty input produces empty output.
    Other columns are ignored. No shuffle is required.
    """
    clauses_df = docs.select(
        "doc_id", abusive_clauses(docs, model.lexicon).alias("clauses")
    )
    return clauses_df.select(
        "doc_id", _calibrated_score(col("clauses"), model).alias("score"), "clauses"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.where(
        _calibrated_score(abusive_clauses(docs, model.lexicon), model) < threshold
    )


def abusive_clauses(docs: DataFrame, lexicon: Lexicon) -> Column:
    """Return an array column with the ``clause`` and ``weight`` of each match in the documents' ``text``."""
    ship_library(docs.sparkSession)
    classes = lexicon.classes

    @arrow_udf("array<struct<clause: string, weight: double>>")
    def match_clauses(texts: pa.Array) -> pa.Array:
        executor_lexicon = Lexicon(classes)
        return pa.array(
            [list(executor_lexicon.abusive_clauses(text.as_py())) for text in texts],
            _CLAUSES_ARROW_TYPE,
        )

    return match_clauses(make_valid_utf8(text_or_empty()))


def evidence(clauses: Column) -> Column:
    """Sum the largest clause weight, half the next, and so on, so that length alone cannot make a text toxic."""
    return aggregate(
        sort_array(clauses["weight"]), lit(0.0), lambda acc, weight: weight + acc / 2
    )


def _calibrated_score(clauses: Column, model: ToxicityModel) -> Column:
    return 1 / (
        1 + exp(-model.calibration.bias - model.calibration.scale * evidence(clauses))
    )
