"""Tests that compare approximate aggregates with exact results."""

from collections import Counter, defaultdict

import pytest

from starforge.plans.analytics import estimates, queries
from starforge.sources.tables import create_small_df
from tests.plain_warehouse import parse_names
from tests.support import run_sql


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_snapshot_rows(data_dir, columns):
    return run_sql(data_dir, f"SELECT {columns} FROM release_snapshots")[1]


def assert_frequent_items(result, exact_counts):
    total = exact_counts.total()
    estimated_counts = {name: estimate for name, estimate, _ in result}
    assert {row.total_credits for row in result} == {total}
    assert {
        name for name, count in exact_counts.items() if count >= 0.002 * total
    } <= estimated_counts.keys()
    for name, estimate in estimated_counts.items():
        assert exact_counts[name] >= 0.001 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    mentions = defaultdict(list)
    columns = "snapshot_date, uk_release_id, imdb_id_ref, cast_members"
    for day, release_id, film_id, cast in read_snapshot_rows(data_dir, columns):
        mentions[day, "listing"].append(release_id)
        mentions[day, "film"] += [] if film_id is None else [film_id]
        mentions[day, "actor"] += parse_names(cast)

    result = queries.approx_distinct_members(spark, data_dir).collect()
    assert {row[:2]: row.mentions for row in result} == {
        k: len(v) for k, v in mentions.items()
    }
    seen_members = defaultdict(set)
    for day, kind, _, daily_estimate, cumulative_estimate in sorted(result):
        seen_members[kind].update(mentions[day, kind])
        assert daily_estimate == pytest.approx(
            len(set(mentions[day, kind])), rel=0.05, abs=2
        )
        assert cumulative_estimate == pytest.approx(
            len(seen_members[kind]), rel=0.05, abs=2
        )


def test_lead_time_quantile_rank_error_is_within_one_percent(spark, data_dir):
    lead_times_by_genre = defaultdict(list)
    for lead_time, genres in read_snapshot_rows(
        data_dir, "release_date - snapshot_date, genres"
    ):
        for genre in parse_names(genres):
            lead_times_by_genre[genre].append(lead_time)

    result = queries.approx_lead_time_quantiles(spark, data_dir).collect()
    assert sorted(row.genre_name for row in result) == sorted(lead_times_by_genre)
    for genre, listing_count, min_days, *quantiles, max_days in result:
        values = lead_times_by_genre[genre]
        assert (listing_count, min_days, max_days) == (
            len(values),
            min(values),
            max(values),
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.01) * listing_count
            )
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.01) * listing_count
            )


def test_finds_all_frequent_actors(spark, data_dir):
    cast_rows = read_snapshot_rows(data_dir, "cast_members")
    exact_counts = Counter(name for (cast,) in cast_rows for name in parse_names(cast))
    assert_frequent_items(
        queries.approx_frequent_actors(spark, data_dir).collect(), exact_counts
    )


def test_finds_frequent_actors_when_cardinality_exceeds_sketch_capacity(spark):
    exact_counts = Counter({f"extra {i}": 1 for i in range(150_000)})
    exact_counts.update({f"star {credits}": credits for credits in range(100, 500, 10)})
    cast_df = create_small_df(
        spark, [(name,) for name in exact_counts.elements()], "cast_members string"
    )
    assert_frequent_items(
        estimates.estimate_frequent_actors(cast_df.repartition(4)).collect(),
        exact_counts,
    )
