import pytest
from pyspark.sql.functions import lit

from caretally.llm.joins import BROADCAST_BYTES, ROWS_PER_SALT
from caretally.operators.frames import literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "digest locator row entry key words uses size score spans ids start host tile file _metadata _salt".split()


@pytest.fixture(scope="session")
def table(spark):
    """Return a DataFrame factory that adds columns whose names could collide with internal ones."""

    def create_df(rows, schema="doc_id long, text string"):
        return literal_table(spark, rows, schema).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
        )

    return create_df


@pytest.fixture(params=["broadcast", "salted"])
def join_plan(request, configure):
    """Run a test with both join strategies: broadcast for small tables, and salted for large tables with hot keys."""
    if request.param == "salted":
        configure(
            {
                BROADCAST_BYTES: "0",
                ROWS_PER_SALT: "2",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )
    return request.param
