"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. The four filter stages
preserve all input columns, regardless of their names. In every stage, null text is treated as empty,
long texts are never truncated, nulls in other columns have no effect, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from caretally.llm.decontamination import drop_contaminated
from caretally.llm.exact_dedup import Deduplicator
from caretally.llm.near_duplicates.join import drop_near_duplicates
from caretally.llm.near_duplicates.similarity import Similarity
from caretally.llm.queries import toxicity_model, training_pieces
from caretally.llm.tables import read_corpus_table
from caretally.llm.toxicity.model import drop_toxic
from caretally.runtime import materialize_as_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scored 0.5 or higher by the toxicity model trained on the corpus labels. Ids are ignored."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null ids rank lowest, and ties keep a single row."""
    return Deduplicator.of(docs).kept_rows()


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each group of near-duplicates (at least 80% similarity on five-word shingles).

    Rows with the same id are kept or dropped together. Rows with a null id or no words are kept.
    """
    return drop_near_duplicates(docs, Similarity(shingle_words=5, min_percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Rows with the same id are kept or dropped together. Rows with a null id are evaluated individually.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences and return the segments with their ids."""
    return training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
