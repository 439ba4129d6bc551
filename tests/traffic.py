"""Measuring how much a job shuffles."""

from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrameWriter


@dataclass
class ShuffleMetrics:
    rows: int = 0
    size: int = 0
    """In bytes, before compression."""


def measure_shuffle(job):
    """What ``job`` shuffles for all that it writes, and for the DataFrame that it may return."""
    traffic = ShuffleMetrics()
    write = DataFrameWriter.parquet

    def add(plan):
        name = plan.nodeName()
        if name == "Exchange":
            traffic.rows += plan.metrics().apply("shuffleRecordsWritten").value()
            traffic.size += plan.metrics().apply("dataSize").value()
        elif name == "AdaptiveSparkPlan":
            add(plan.executedPlan())
        elif name.endswith("QueryStage"):
            add(plan.plan())
        for position in range(plan.children().size()):
            add(plan.children().apply(position))

    def measure(frame):
        execution = frame._jdf.queryExecution()
        execution.toRdd().count()
        add(execution.executedPlan())

    def measured_write(writer, *arguments, **options):
        measure(writer._df)
        write(writer, *arguments, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", measured_write)
        if (result := job()) is not None:
            measure(result)
    return traffic
