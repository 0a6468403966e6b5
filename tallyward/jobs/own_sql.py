"""Ad hoc SQL queries over the stored tables."""

from pyspark.sql import DataFrame

from tallyward.sources.store import Store

RESULT_TABLE = "result"


def query_store(store: Store, statement: str) -> DataFrame:
    """Run a read-only query that references the store's tables by name. Statements that modify them are rejected."""
    store.register()
    # DESCRIBE QUERY accepts only queries and does not execute them, so it safely rejects DDL and DML.
    store.spark.sql(f"DESCRIBE QUERY {statement}")
    return store.spark.sql(statement)


def save_result(
    store: Store, statement: str, output: Store, table_name: str = RESULT_TABLE
) -> None:
    """Publish the full result of :func:`query_store` to ``output``, overwriting ``table_name`` if it exists."""
    if str(output.root) == str(store.root):
        raise ValueError("save the result outside the store that it is drawn from")
    output.publish(table_name, query_store(store, statement))
