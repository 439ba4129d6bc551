from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from starforge.errors import SchemaMismatchError
from starforge.functions.content import exact_values, fingerprint
from starforge.operators import scd2
from starforge.plans.history import upkeep
from starforge.plans.history.merge import merge_into
from starforge.plans.history.rules import run_merge_rules
from starforge.schemas import MERGE_RULES
from starforge.sources.tables import read_table, create_small_df
from tests import plain_warehouse
from tests.support import collect_multiset, jan

SOURCE_SCHEMA = "k string, a string, b string"
HISTORY_SCHEMA = (
    f"{SOURCE_SCHEMA}, valid_from_uda date, valid_to_uda date, is_current_uda boolean"
)
OPEN_ROW = ("k", "ab", "c", jan(1), None, True)
CLOSED_ROW = ("k", "ab", "c", jan(1), jan(1), False)


@pytest.fixture
def merge(spark):
    """Return a helper that merges snapshots dated 2 January into a history of only OPEN_ROW."""

    def run_merge(*snapshots, schema=SOURCE_SCHEMA, keys=("k",), compare=exact_values):
        history_df = create_small_df(spark, [OPEN_ROW], HISTORY_SCHEMA)
        for rows in snapshots:
            snapshot_df = create_small_df(spark, rows, schema)
            history_df = scd2.merge_snapshot(
                history_df, snapshot_df, keys, jan(2), compare
            )
        return collect_multiset(history_df)

    return run_merge


def opened(*row):
    return (*row, jan(2), None, True)


def test_key_missing_from_snapshot_stays_current(merge):
    assert merge([("other", "x", "y")]) == Counter(
        [OPEN_ROW, opened("other", "x", "y")]
    )


def test_second_change_on_same_day_leaves_empty_validity_interval(merge):
    superseded_row = ("k", "B", None, jan(2), jan(1), False)
    result = merge([("k", "B", None)], [("k", "C", None)])
    assert result == Counter([CLOSED_ROW, superseded_row, opened("k", "C", None)])


def test_only_exact_comparison_detects_shifted_column_boundary(merge):
    shifted_row = ("k", "a", "bc")
    assert merge([shifted_row]) == Counter([CLOSED_ROW, opened(*shifted_row)])
    assert merge([shifted_row], compare=fingerprint) == Counter([OPEN_ROW])


def test_null_in_composite_key_never_matches(merge):
    row = ("k", None, "c")
    assert merge([row], [row], keys=["k", "a"]) == Counter(
        [OPEN_ROW, opened(*row), opened(*row)]
    )


def test_missing_source_column_is_not_compared_and_is_null_in_new_versions(merge):
    partial_schema = "a string, k string"
    assert merge([("ab", "k")], schema=partial_schema) == Counter([OPEN_ROW])
    assert merge([("new", "k")], schema=partial_schema) == Counter(
        [CLOSED_ROW, opened("k", "new", None)]
    )


@pytest.mark.parametrize("compare", [exact_values, fingerprint])
def test_key_only_rows_are_treated_as_unchanged(merge, compare):
    assert merge([("k",)], schema="k string", compare=compare) == Counter([OPEN_ROW])


def test_null_snapshot_date_raises(spark):
    undated_df = create_small_df(
        spark, [("k", "a", "b", None)], f"{SOURCE_SCHEMA}, day date"
    )
    with pytest.raises(PySparkException, match="has no day"):
        scd2.merge_snapshots(None, undated_df, ["k"], "day")


ROWS = st.tuples(*map(st.sampled_from, ([None, "k", "l"], [None, "", "x"], ["", "x"])))
VALIDITY_STATES = st.sampled_from(
    [(None, True), (jan(1), False), (jan(1), True), (None, False)]
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    stored=st.lists(st.tuples(ROWS, VALIDITY_STATES), max_size=4),
    snapshots=st.lists(st.lists(ROWS, max_size=4), min_size=3, max_size=8),
    exact=st.booleans(),
)
def test_single_pass_merge_matches_sequential_merges(spark, stored, snapshots, exact):
    expected = [(*row, jan(1), *validity) for row, validity in stored]
    history_df = create_small_df(spark, expected, HISTORY_SCHEMA) if stored else None
    dated_rows = []
    for day, rows in zip(map(jan, range(3, 31, 2)), snapshots):
        reference_compare = tuple if exact else plain_warehouse.concatenated
        expected = plain_warehouse.merge(expected, rows, day, reference_compare)
        dated_rows += [(*row, day) for row in rows]

    incoming_df = create_small_df(spark, dated_rows, f"{SOURCE_SCHEMA}, day date")
    compare = exact_values if exact else fingerprint
    merged_df = scd2.merge_snapshots(
        history_df, incoming_df, ["k"], "day", compare=compare
    )
    assert collect_multiset(merged_df) == Counter(expected)


def test_merge_into_does_not_rewrite_closed_versions(spark, warehouse):
    target = warehouse.table("bronze.things")
    closed_folders = []
    for day, value in enumerate("ABA", start=1):
        merge_into(
            create_small_df(spark, [("k", value, None)], SOURCE_SCHEMA),
            target,
            ["k"],
            jan(day),
        )
        closed_folders.append(
            [name for name in target.version().folders if name.endswith("false")]
        )

    assert closed_folders[2][:1] == closed_folders[1]
    assert set(collect_multiset(target.read())) == {
        ("k", "A", None, jan(1), jan(1), False),
        ("k", "B", None, jan(2), jan(2), False),
        ("k", "A", None, jan(3), None, True),
    }


def test_unknown_source_column_raises_and_leaves_target_unchanged(spark, warehouse):
    target = warehouse.table("bronze.things")
    merge_into(
        create_small_df(spark, [OPEN_ROW[:3]], SOURCE_SCHEMA), target, ["k"], jan(1)
    )
    version_before = target.version()
    extra_column_df = create_small_df(
        spark, [("k", "x", "y", "z")], f"{SOURCE_SCHEMA}, rating string"
    )
    with pytest.raises(SchemaMismatchError, match="rating"):
        merge_into(extra_column_df, target, ["k"], jan(2))
    assert target.version() == version_before


def test_run_merge_rules_continues_after_invalid_rules(spark, warehouse):
    warehouse.table("landing.things").replace(
        create_small_df(spark, [OPEN_ROW[:3]], SOURCE_SCHEMA)
    )
    rules = [
        ("landing", "missing", "bronze", "no_source", "k", "SCD2"),
        ("landing", "things", "bronze", "no_key", "z", "SCD2"),
        ("landing", "things", "bronze", "other_pattern", "k", "scd2"),
        ("landing", "things", "bronze", "sound", "k", "SCD2"),
    ]
    outcomes_df = run_merge_rules(
        warehouse, create_small_df(spark, rules, MERGE_RULES), jan(1)
    )

    assert set(
        collect_multiset(outcomes_df.select("target_table", "status", "total_rows"))
    ) == {
        ("no_source", "FAILED", None),
        ("no_key", "FAILED", None),
        ("other_pattern", "IGNORED", None),
        ("sound", "MERGED", 1),
    }
    assert [r[3] for r in rules if warehouse.table(f"bronze.{r[3]}").exists()] == [
        "sound"
    ]
    assert run_merge_rules(warehouse, None).isEmpty()


def test_compaction_is_idempotent(spark, awkward_dir):
    compacted_df = upkeep.compact(read_table(spark, awkward_dir, "release_history"))
    recompacted_rows = collect_multiset(upkeep.compact(compacted_df))
    assert recompacted_rows == Counter((*row[:-1], 1) for row in compacted_df.collect())
