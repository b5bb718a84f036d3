"""Console output for DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def print_table(df: DataFrame) -> None:
    """Print all rows without truncation, fetching one partition at a time to the driver."""

    def print_row(values: Iterable) -> None:
        cells = ("NULL" if value is None else str(value) for value in values)
        print(
            " | ".join(
                cell.ljust(len(name)) for cell, name in zip(cells, column_names)
            ).rstrip()
        )

    column_names = df.columns
    print_row(column_names)
    for row in df.toLocalIterator():
        print_row(row)
    print()
