"""Log data quality check results and block publishing when checks fail."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starforge import schemas
from starforge.errors import QualityCheckError
from starforge.operators.checks import FAIL
from starforge.operators.joins import union_all
from starforge.plans import layout
from starforge.sources.warehouse import LogTable, CommitMetadata, Table, Warehouse


def quality_log(warehouse: Warehouse) -> LogTable:
    return warehouse.log(layout.QUALITY_LOG, schemas.QUALITY_LOG)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class QualityGate:
    """Enforces data quality checks on the tables written by a single job run."""

    warehouse: Warehouse
    job_name: str
    stage: str
    run_time: datetime = field(default_factory=utc_now)
    raise_on_failure: bool = True
    """If False, failures are logged but do not block the write."""

    def record(self, results: DataFrame) -> None:
        """Append check results, each with a ``target_table_name``, to the quality log.

        Columns outside the log schema, such as a check's grouping columns, are dropped.
        """
        log = quality_log(self.warehouse)
        log_records = results.withColumns(
            {
                "run_time": F.lit(self.run_time.isoformat()).cast("timestamp_ntz"),
                "job_name": F.lit(self.job_name),
                "stage": F.lit(self.stage),
            }
        )
        log.append(log_records.select(log.schema.names))

    def enforce(self, table: Table, results: Sequence[Row]) -> None:
        """Log a table's check results, then raise if any failed and ``raise_on_failure`` is set."""
        context = {
            "run_time": self.run_time,
            "job_name": self.job_name,
            "stage": self.stage,
            "target_table_name": table.short_name,
        }
        quality_log(self.warehouse).note(
            [context | result.asDict() for result in results]
        )
        failures = [
            result.log_message for result in results if result.check_status == FAIL
        ]
        if failures and self.raise_on_failure:
            raise QualityCheckError(f"{table.name}: {'; '.join(failures)}")

    def publish(
        self,
        table: Table,
        df: DataFrame,
        checks: Callable[[DataFrame], Sequence[DataFrame]],
        marks: CommitMetadata | None = None,
    ) -> DataFrame:
        """Stage ``df``, run and log its checks, then overwrite the table (write-audit-publish).

        ``df`` is computed once and written to a staging directory hidden from readers, so the
        checks run on exactly the rows that are published and nothing needs to be cached.
        ``checks`` takes the staged DataFrame and returns a single-row DataFrame per check.
        """
        staged = table.stage(df)
        staged_df = table.read(staged)
        self.enforce(table, union_all(checks(staged_df)).collect())
        table.publish(staged, marks)
        return staged_df
