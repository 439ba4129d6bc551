"""SCD2 merges driven by a control table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starforge import schemas
from starforge.errors import SchemaMismatchError
from starforge.operators.joins import lookup_join
from starforge.operators.scd2 import IS_CURRENT
from starforge.plans import layout
from starforge.plans.history.feed import HistoryFeed
from starforge.plans.history.merge import LISTING_KEY, MERGE_KEY, merge_into
from starforge.sources import files
from starforge.sources.tables import create_buffered_df, or_empty
from starforge.sources.warehouse import Table, Warehouse, table_name

logger = logging.getLogger(__name__)

OUTCOME_SCHEMA = (
    f"{schemas.MERGE_RULES}, status string, total_rows bigint, current_rows bigint"
)


class UnusableRuleError(ValueError):
    """Raised when a merge rule has a missing or invalid source, key or target."""


def run_merge_rules(
    warehouse: Warehouse,
    rules: DataFrame | None,
    run_date: date | None = None,
    sources: Mapping[str, DataFrame | Table] | None = None,
    starting_histories: Mapping[str, DataFrame | None] | None = None,
) -> DataFrame:
    """Run the merge rules and return each rule's status and target row counts.

    A rule is IGNORED unless its pattern is exactly SCD2, and FAILED if its source, key or target
    is invalid; neither case writes anything or stops the other rules. Sources are read from the
    warehouse unless ``sources`` supplies them by table name. ``starting_histories``, also keyed
    by table name, seeds targets that do not exist yet.

    Names must match exactly, and duplicate rules run once. A history's merge key is fixed across
    runs, so a rule with the same target but a different key writes to ``<target>_by_<key>``.
    """
    rules = or_empty(warehouse.spark, rules, schemas.MERGE_RULES)
    if sources is not None:
        rules = rules.withColumn("source_schema", F.lit(""))
    columns = [field.split()[0] for field in schemas.MERGE_RULES.split(",")]
    scd2_rules = (
        rules.filter("merge_pattern = 'SCD2'")
        .select(columns)
        .distinct()
        .orderBy(columns)
    )

    runner = _MergeRuleRunner(warehouse, run_date, sources, starting_histories or {})
    results = ((*rule, *runner.apply(rule)) for rule in scd2_rules.toLocalIterator())
    outcomes = create_buffered_df(warehouse.spark, results, OUTCOME_SCHEMA)
    report = lookup_join(rules, outcomes, columns, "left").fillna({"status": "IGNORED"})
    return report.select(
        "target_schema",
        "target_table",
        "merge_pattern",
        "status",
        "total_rows",
        "current_rows",
    )


def get_merge_rule(history: Table) -> dict | None:
    """Return the ``target_schema``, ``target_table`` and ``merge_key`` registered for a table."""
    return files.read_record(history.spark, history.location)


@dataclass(frozen=True)
class _MergeRuleRunner:
    warehouse: Warehouse
    run_date: date | None
    sources: Mapping[str, DataFrame | Table] | None
    starting_histories: Mapping[str, DataFrame | None]

    def apply(self, rule: Row) -> tuple[str, int | None, int | None]:
        try:
            history = self._merge(rule).find()
        except (UnusableRuleError, SchemaMismatchError) as error:
            logger.warning("Cannot merge into %s: %s", rule.target_table, error)
            return "FAILED", None, None
        if history is None:
            return "MERGED", 0, 0
        return "MERGED", *history.agg(F.count("*"), F.count_if(IS_CURRENT)).first()

    def _merge(self, rule: Row) -> Table:
        if None in tuple(rule):
            raise UnusableRuleError("The rule is not filled in")
        if self.sources is None:
            source = self.warehouse.table(
                table_name(rule.source_schema, rule.source_table)
            )
        else:
            source = self.sources.get(rule.source_table)
        source_df = source.find() if isinstance(source, Table) else source
        if source_df is None:
            raise UnusableRuleError(f"There is no table {rule.source_table}")
        if rule.merge_key not in source_df.drop("snapshot_date", "arrived_at").columns:
            raise UnusableRuleError(
                f"{rule.source_table} has no content column {rule.merge_key}"
            )

        target = self._claim_target(rule)
        keys = [rule.merge_key]
        starting_history = self.starting_histories.get(rule.target_table)
        if isinstance(source, Table):
            HistoryFeed(source, target, keys, starting_history=starting_history).merge(
                self.run_date
            )
        else:
            merge_into(
                source_df,
                target,
                keys,
                self.run_date,
                starting_history=starting_history,
            )
        return target

    def _claim_target(self, rule: Row) -> Table:
        """Return the table registered to this rule, or register the first available one."""
        rule_record = {
            name: rule[name] for name in ("target_schema", "target_table", "merge_key")
        }
        target = self.warehouse.table(table_name(rule.target_schema, rule.target_table))
        while (owner := get_merge_rule(target)) != rule_record:
            keys = (
                LISTING_KEY if target.name == layout.HISTORY else target.mark(MERGE_KEY)
            )
            if owner is None and keys in (None, [rule.merge_key]):
                version = target.version()
                if version and IS_CURRENT not in version.schema.names:
                    raise UnusableRuleError(f"{target.name} is not a history")
                files.write_record(target.spark, target.location, rule_record)
            else:
                target = self.warehouse.table(f"{target.name}_by_{rule.merge_key}")
        return target
