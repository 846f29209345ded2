"""Train a random forest on labelled findings and use it to scan documents for secrets."""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    split,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from caretally.llm.secret_scans import features
from caretally.llm.tables import text_or_empty
from caretally.llm.workers import ship_library
from caretally.runtime import materialize_as_table, new_scratch_path

DICTIONARY_WORDS = 20_000
MAX_EXAMPLES = 100_000
# Number of feature hashing buckets. Hashing lets every context word contribute without a fixed vocabulary.
_WORD_FEATURES = 512
_FINDINGS_PER_BATCH = 10_000
_FINDING_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "path": pa.string(), "start": pa.int64(), "end": pa.int64()}
    | dict.fromkeys(("value", "before", "after"), pa.string())
)


class SecretModel(NamedTuple):
    """A dictionary and either the random forest trained with it or a constant probability for all findings."""

    dictionary: frozenset[str]
    forest: PipelineModel | float


def build_corpus_dictionary(
    docs: DataFrame, size: int = DICTIONARY_WORDS
) -> frozenset[str]:
    """Return the ``size`` most common corpus words plus ``CODE_WORDS``, for use when no word list is available."""
    words = docs.select(
        explode(array_distinct(split(text_or_empty(), " "))).alias("word")
    )
    words = words.where(
        col("word").rlike(
            rf"^[a-z]{{{features.SHORTEST_WORD},{features.LONGEST_WORD}}}\z"
        )
    )
    top_words = words.groupBy("word").count().orderBy(desc("count"), "word").limit(size)
    return features.CODE_WORDS | {row.word for row in top_words.collect()}


def fit_secret_model(
    findings: DataFrame, dictionary: frozenset[str], max_examples: int = MAX_EXAMPLES
) -> SecretModel:
    """Train a model on triaged findings with columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Scan output includes these columns, so corrected results can be used for retraining. Unlabelled rows are dropped,
    and at most ``max_examples`` rows are sampled by hash. If the sample lacks either class, the model predicts a
    constant probability: 0 if all findings were false positives, and 1 otherwise, including for empty input.
    """
    labelled = findings.select(
        "value",
        "before",
        "after",
        "path",
        col("is_secret").cast("double").alias("label"),
    )
    sampled = (
        labelled.dropna(subset="label")
        .fillna("")
        .orderBy(xxhash64(*labelled.columns))
        .limit(max_examples)
    )
    examples = _with_feature_vector(
        materialize_as_table(_extract_features(sampled, dictionary))
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return SecretModel(dictionary, 1.0 if min_label is None else min_label)
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="word_flags",
            numFeatures=_WORD_FEATURES,
            binary=True,
        ),
        VectorAssembler(inputCols=["measures", "word_flags"], outputCol="features"),
        RandomForestClassifier(
            numTrees=40, maxDepth=12, featureSubsetStrategy="onethird", seed=0
        ),
    ]
    # Save and reload the model: a freshly fitted forest references the SparkSession, which can no longer be
    # serialized to tasks once any query has used `observe`.
    model_path = new_scratch_path(findings.sparkSession)
    Pipeline(stages=stages).fit(examples).save(model_path)
    return SecretModel(dictionary, PipelineModel.load(model_path))


def scan_for_secrets(
    docs: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Return one row per candidate secret in ``docs`` (``doc_id``, ``path``, ``text``), without a shuffle.

    Each finding has ``doc_id``, ``path``, ``start`` and ``end`` offsets in code points, its ``value``, the ``before``
    and ``after`` context, the predicted ``probability``, and ``is_secret`` (``probability >= threshold``).

    Null texts produce no candidates, and null paths are treated as empty. Texts are never truncated. Each row is
    scanned independently, including duplicates and rows with a null ID. Empty input produces no findings. Extra
    columns are ignored.
    """

    def iter_candidates(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in zip(*batch.columns, strict=True):
            doc_id, path, text = (scalar.as_py() for scalar in row)
            for start, end in features.find_candidates(text):
                before = text[max(start - features.CONTEXT_CHARS, 0) : start]
                yield doc_id, path or "", start, end, text[start:end], before, text[
                    end : end + features.CONTEXT_CHARS
                ]

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batched(iter_candidates(batch), _FINDINGS_PER_BATCH):
                yield pa.record_batch(
                    list(zip(*rows, strict=True)), schema=_FINDING_SCHEMA
                )

    texts = docs.select(
        col("doc_id").cast("long"),
        col("path").cast("string"),
        make_valid_utf8(text_or_empty()),
    )
    candidates = texts.mapInArrow(
        extract_candidates, from_arrow_schema(_FINDING_SCHEMA)
    )
    findings = _with_feature_vector(_extract_features(candidates, model.dictionary))
    if isinstance(model.forest, PipelineModel):
        findings = model.forest.transform(findings)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit(model.forest)
    prediction_cols = probability.alias("probability"), (
        probability >= threshold
    ).alias("is_secret")
    return findings.select(*_FINDING_SCHEMA.names, *prediction_cols)


def _extract_features(findings: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.select(["value", "before", "after", "path"]).to_pylist()
            row_features = [
                features.describe(**row, dictionary=dictionary) for row in rows
            ]
            measures = pa.array(
                [numeric for numeric, _ in row_features], pa.list_(pa.float64())
            )
            words = pa.array(
                [tokens for _, tokens in row_features], pa.list_(pa.string())
            )
            yield batch.append_column("measures", measures).append_column(
                "words", words
            )

    ship_library(findings.sparkSession)
    return findings.mapInArrow(
        featurize_batches,
        f"{findings.schema.toDDL()}, measures array<double>, words array<string>",
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    """Convert ``measures`` to a vector with size metadata, so ``VectorAssembler`` needs no scan to infer the size."""
    metadata = {
        "ml_attr": {"num_attrs": len(features.describe("", "", "", "", frozenset())[0])}
    }
    return df.withColumn("measures", array_to_vector(col("measures"))).withMetadata(
        "measures", metadata
    )
