"""Validate approximate results against exact counts and brute-force searches."""

from collections import defaultdict

import pytest

from cellwake.operators import similarity as set_search
from cellwake.operators.similarity import find_similar_sets
from cellwake.plans.sql import LOCATED_EVENTS_SQL
from cellwake.plans.stations.queries import approx_rolling_station_visitors
from cellwake.plans.subscribers.queries import lookalike_subscribers
from cellwake.plans.traffic.audience import find_frequent_urls
from cellwake.plans.traffic.queries import approx_frequent_urls, approx_site_reach
from tests.support import to_multiset, record_shuffles, sql_rows, table


@pytest.fixture(params=["large_warehouse", "awkward_warehouse"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(result, exact_rows):
    """Assert that each estimate is within 5% or 1 of the true count, whichever is larger.

    Each result row has two key columns, an exact count and an estimated count.
    """
    estimates = {tuple(row[:3]): row[3] for row in result.collect()}
    assert len(estimates) == result.count()
    assert estimates.keys() == {row[:3] for row in exact_rows}
    assert min(estimates.values()) >= 1
    errors = [(abs(estimates[row[:3]] - row[3]), row[3]) for row in exact_rows]
    assert all(error <= max(1, 0.05 * exact_count) for error, exact_count in errors)


def test_site_reach(spark, folder):
    exact_sql = """SELECT site, datelabel, count(*), count(DISTINCT mdn) FROM flows
        WHERE mdn IS NOT NULL AND site <> '' GROUP BY site, ROLLUP (datelabel)"""
    assert_close_counts(approx_site_reach(spark, folder), sql_rows(exact_sql, folder))


def test_rolling_visitors(spark, folder):
    exact_sql = f"""WITH visits AS (SELECT DISTINCT base_station, day, mdn FROM {LOCATED_EVENTS_SQL})
        SELECT base_station, ends.day::VARCHAR, count(DISTINCT visits.day), count(DISTINCT mdn)
        FROM (SELECT DISTINCT base_station, day FROM visits) ends JOIN visits USING (base_station)
        WHERE ends.day - visits.day BETWEEN 0 AND 6 GROUP BY ALL"""
    assert_close_counts(
        approx_rolling_station_visitors(spark, folder), sql_rows(exact_sql, folder)
    )


def assert_frequent(result, counts):
    total = sum(counts.values())
    estimates = {
        url: (estimate, total_flows) for url, estimate, total_flows in result.collect()
    }
    assert estimates.keys() >= {
        url for url, count in counts.items() if count >= 0.001 * total
    }
    for url, (estimate, total_flows) in estimates.items():
        assert total_flows == total
        assert counts[url] >= 0.0005 * total
        assert abs(estimate - counts[url]) <= 0.00025 * total


def test_frequent_urls(spark, folder):
    exact_sql = "SELECT destinationurl, count(*) FROM flows WHERE destinationurl <> '' GROUP BY ALL"
    assert_frequent(
        approx_frequent_urls(spark, folder), dict(sql_rows(exact_sql, folder))
    )


def test_frequent_urls_near_threshold_across_many_partitions(spark):
    url_expr = """CASE WHEN id < 600 THEN 'in one task' WHEN id % 997 = 0 THEN 'in every task'
        WHEN id % 2003 = 0 THEN 'too rare' WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END"""
    flows = spark.range(600_000, numPartitions=12).selectExpr(
        f"{url_expr} AS destinationurl"
    )
    counts = flows.groupBy("destinationurl").count().toArrow().to_pydict()
    assert_frequent(find_frequent_urls(flows), dict(zip(*counts.values())))


def test_frequent_urls_with_empty_partitions_or_no_valid_urls(scattered):
    flows = table(scattered, "destinationurl string", [("a",), ("",), (None,)])
    assert to_multiset(find_frequent_urls(flows)) == to_multiset([("a", 1, 1)])
    assert find_frequent_urls(flows.where("destinationurl = ''")).isEmpty()


def test_lookalikes_are_ranked_by_exact_jaccard_and_near_optimal(spark, folder):
    sites_sql = "SELECT mdn, list(site) FROM flows WHERE mdn IS NOT NULL AND site <> '' GROUP BY mdn"
    sites = {
        mdn: set(visited_sites) for mdn, visited_sites in sql_rows(sites_sql, folder)
    }
    labelled, unlabelled = (
        {mdn for (mdn,) in sql_rows(f"SELECT DISTINCT mdn FROM {name}", folder)}
        & sites.keys()
        for name in ("subscriber_labels", "guess_signals")
    )

    def jaccard(a, b):
        intersection_size = len(sites[a] & sites[b])
        return intersection_size / (len(sites[a]) + len(sites[b]) - intersection_size)

    matches = defaultdict(list)
    for mdn, match, rank, similarity in lookalike_subscribers(spark, folder).collect():
        assert match in labelled and similarity == jaccard(mdn, match) > 0
        matches[mdn].append((-similarity, match, rank))
    assert matches.keys() <= unlabelled - labelled
    for rows in matches.values():
        assert [rank for *_, rank in sorted(rows)] == list(range(1, len(rows) + 1))
        assert len({match for _, match, _ in rows}) == len(rows) <= 5

    actual_score = -sum(row[0] for rows in matches.values() for row in rows)
    optimal_score = sum(
        sum(sorted(jaccard(a, b) for b in labelled)[-5:]) for a in unlabelled - labelled
    )
    assert actual_score >= 0.9 * optimal_score > 0


def test_similarity_search_breaks_ties_between_identical_sets_by_lowest_id(strained):
    rows = [(f"c{n:03}", True, item) for n in range(300) for item in "ab"]
    rows += [
        (f"near{n}", True, item) for n in range(300) for item in ("a", "b", str(n))
    ]
    rows += [(f"s{n}", False, item) for n in range(200) for item in "aab"]
    rows += [("stranger", False, "z")]
    items = table(strained, "owner string, is_candidate boolean, item string", rows)
    matches = find_similar_sets(items, 2)
    assert to_multiset(matches) == to_multiset(
        (f"s{n}", f"c00{k}", k + 1, 1.0) for n in range(200) for k in (0, 1)
    )


@pytest.mark.parametrize("crowd", [200, 5000])
def test_similarity_search_finds_top_matches_among_many_near_duplicates(
    strained, crowd
):
    common = [f"site{n}" for n in range(20)]
    rare = [f"rare{n}" for n in range(12)]
    rows = [
        (f"c{n}", True, item) for n in range(crowd) for item in (*common, f"own{n}")
    ]
    rows += [
        (f"best{n}", True, item)
        for n in range(5)
        for item in (*common, *rare, f"own{n}")
    ]
    rows += [("plain", False, item) for item in common]
    rows += [("special", False, item) for item in common + rare]
    items = table(strained, "owner string, is_candidate boolean, item string", rows)
    actual = to_multiset(find_similar_sets(items, 5).select("owner", "similarity"))
    assert actual == {("plain", 20 / 21): 5, ("special", 32 / 33): 5}


def test_similarity_is_exact_for_small_and_large_sets_with_bounded_shuffle(
    strained, monkeypatch
):
    sets = {
        f"{role}{n}": [*range(200), f"{role}{n}"] for role in "cs" for n in range(20)
    }
    sets |= {
        "c-huge": range(1000, 2500),
        "s-huge": range(1500, 3000),
        "s-tiny": range(1000, 1003),
    }
    rows = [
        (owner, owner[0] == "c", str(item))
        for owner, members in sets.items()
        for item in members
    ]
    items = table(strained, "owner string, is_candidate boolean, item string", rows)
    shuffle_sizes = record_shuffles(
        monkeypatch, set_search, "materialize", "candidate_size"
    )
    actual = to_multiset(find_similar_sets(items, 2).select("similarity"))
    assert actual == {(200 / 202,): 40, (0.5,): 1, (3 / 1500,): 1}
    assert max(shuffle_sizes) < 10_000
