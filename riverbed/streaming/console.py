"""A console for report lines that grows with the cluster."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row


def print_lines(lines: DataFrame, show: Callable[[str], None] = print) -> None:
    """Print the ``line`` of each row, whole, in the task that has it.

    With ``print``, the lines appear in the output of the executors, in no particular order between tasks.  None
    of them passes Spark's driver.
    """
    def show_all(rows: Iterator[Row]) -> None:
        for row in rows:
            show(row.line)
        sys.stdout.flush()

    lines.select("line").foreachPartition(show_all)
