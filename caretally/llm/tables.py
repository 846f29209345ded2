"""Corpus table I/O and column helpers shared by all operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, translate

from caretally.filesystem import escape_glob
from caretally.runtime import new_scratch_path


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(escape_glob(f"{corpus_dir}/{name}.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column as a string, replacing nulls with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so results do not depend on the Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator, which prevents Catalyst from inlining it at every reference."""
    return df.select("*", explode(array(expr)).alias(name))


def ensure_parquet_path(df: DataFrame) -> str:
    """Return a Parquet path with exactly the rows of ``df``: its source if possible, otherwise a new scratch copy."""
    spark = df.sparkSession
    is_plain_scan = df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    files = df.inputFiles() if is_plain_scan else []
    if files and all(name.endswith(".parquet") and "%" not in name for name in files):
        path = files[0] if len(files) == 1 else files[0].rpartition("/")[0]
        source_df = spark.read.parquet(escape_glob(path))
        if source_df.schema == df.schema and sorted(source_df.inputFiles()) == sorted(
            files
        ):
            return path
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return path
