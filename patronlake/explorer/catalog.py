"""Table and column metadata for discovering the contents of a warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronlake.operators.frames import create_literal_df
from patronlake.plans.lineage import get_table_inputs
from patronlake.profiling.measures import get_table_sizes
from patronlake.sources.warehouse import MissingTableError, Snapshot
from patronlake.tables import get_layer


def list_tables(snapshot: Snapshot) -> DataFrame:
    """List each table with its layer, upstream tables and size."""
    if not snapshot.tables:
        raise MissingTableError(
            f"There is no warehouse at {snapshot.warehouse.root}. Run a refresh first."
        )
    lineage_df = create_literal_df(
        snapshot.spark,
        [
            (name, get_layer(name), list(get_table_inputs(name)))
            for name in snapshot.tables
        ],
        "table_name string, layer string, made_from array<string>",
    )
    return lineage_df.join(
        get_table_sizes({name: snapshot.read(name) for name in snapshot.tables}),
        "table_name",
    )


def describe_tables(snapshot: Snapshot, table_names: Sequence[str] = ()) -> DataFrame:
    """List each column of the given tables (all tables by default) with its data type and comment."""
    columns = [
        (
            name,
            get_layer(name),
            column.name,
            position,
            column.dataType.simpleString(),
            column.metadata.get("comment"),
        )
        for name in table_names or snapshot.tables
        for position, column in enumerate(snapshot.read(name).schema, 1)
    ]
    return create_literal_df(
        snapshot.spark,
        columns,
        "table_name string, layer string, column_name string, column_position int, "
        "data_type string, description string",
    )
