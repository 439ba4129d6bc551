"""Write streaming micro-batches to warehouse tables with exactly-once semantics."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starforge.sources import files
from starforge.sources.scratch import scratch_scope
from starforge.sources.warehouse import CommitMetadata, Table, Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch and the metadata that identifies it.

    Spark may replay the last batch after a restart. To keep writes idempotent, a job writes to a
    table only if :meth:`is_new_to` returns True, and commits :attr:`marks` with that write.
    """

    rows: DataFrame
    number: int
    stream_name: str
    checkpoint_id: str
    """Batch numbers restart with each new checkpoint, so both are needed to identify a batch."""

    @property
    def marks(self) -> CommitMetadata:
        name = self.stream_name
        return {f"{name}_checkpoint": self.checkpoint_id, f"{name}_batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        checkpoint_id, last_batch_id = map(table.mark, self.marks)
        if checkpoint_id not in (None, self.checkpoint_id):
            raise RuntimeError(
                f"{table.name} was fed from a checkpoint that has been lost"
            )
        return last_batch_id is None or last_batch_id < self.number


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[MicroBatch], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch, resuming from the checkpoint in the warehouse.

    With a trigger ``interval``, such as "5 minutes", the query keeps running. Otherwise it
    processes all available data and stops.
    """
    checkpoint = f"{warehouse.location}/_checkpoints/{name}"

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark may disable adaptive query execution (AQE) in the stream's cloned session.
        # foreachBatch runs ordinary batch queries, which need AQE to handle skewed keys.
        batch_df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        checkpoint_id = json.loads(
            files.read_text(warehouse.spark, f"{checkpoint}/metadata")
        )["id"]
        with scratch_scope():
            write_batch(MicroBatch(batch_df, batch_id, name, checkpoint_id))

    return (
        stream.writeStream.foreachBatch(run_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )
