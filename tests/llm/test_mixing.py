"""Test quota allocation, min-cost flow against exhaustive search, and document sampling against source targets."""

import random
from collections import Counter
from itertools import product

import pytest

from hearthlens.llm.flow import allocate_capped_quotas, min_cost_flows
from hearthlens.llm.mixing import mix_sources
from hearthlens.workspace import create_small_df
from tests.llm.corpora import add_conflicting_columns


def test_excess_quota_is_redistributed_until_all_caps_are_respected():
    quotas = allocate_capped_quotas(
        100,
        {"a": 5, "b": 3, None: 1, "d": 1},
        {"a": 10, "b": 40, None: 500, "d": 500, "e": 9},
    )
    assert quotas == {"a": 10, "b": 40, None: 25, "d": 25, "e": 0}


@pytest.mark.parametrize("seed", range(25))
def test_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample(["a", "b", "c", "ab", "bc", "ac"], 3)
    sizes = [rng.randrange(1, 3) for _ in patterns]
    quotas = {source: rng.randrange(5) for source in "abc"}
    arcs = [
        (pattern, source)
        for pattern, sources in enumerate(patterns)
        for source in sources
    ]

    def evaluate_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts, strict=True):
            outflow[pattern] += amount
            inflow[source] += amount
        feasible = all(inflow[s] <= quotas[s] for s in inflow) and all(
            outflow[p] <= 2 * sizes[p] for p in outflow
        )
        cost = sum(
            1 + 2 * (unit // sizes[pattern])
            for pattern in outflow
            for unit in range(outflow[pattern])
        )
        return feasible, sum(amounts), -cost

    flows = min_cost_flows(patterns, sizes, quotas, max_repeats=2)
    assert evaluate_flow([flows[p][s] for p, s in arcs]) == max(
        map(evaluate_flow, product(range(5), repeat=len(arcs)))
    )


def test_sampled_sizes_approximate_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 30 + ["mid"] * 8 + [None] * 4 + ["rare"]
    rows = [(n, rng.randrange(1, 60), rng.choice(sources)) for n in range(2000)]
    rows += [
        rows[0],
        (2000, None, "mid"),
        (2001, -4, "void"),
        (2002, 9, "unweighted"),
        (None, 5, "mid"),
    ]
    docs_df = add_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, size int, source string")
    )
    weights = {"hot": 1, "mid": 2, None: 1, "rare": 5, "void": 5}
    mixed = mix_sources(docs_df, weights, slice_rows=100).collect()
    assert len(mixed) == len(rows) - 1
    assert all(
        row.copies <= 3 * (row.size > 0) and row.credited == row.sources * row.copies
        for row in mixed
    )
    targets = {row.sources[0]: row.targets[0] for row in mixed}
    sampled_sizes = Counter()
    for row in mixed:
        sampled_sizes[row.sources[0]] += row.taken
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in mixed))
    assert targets["rare"] == 3 * sum(
        size for _, size, source in rows if source == "rare"
    )
    assert (
        targets["mid"] == pytest.approx(2 * targets[None])
        and targets["void"] == targets["unweighted"] == 0
    )
    assert sampled_sizes == pytest.approx(targets, abs=30)
    assert sorted(
        mix_sources(docs_df.repartition(7), weights, slice_rows=100).collect()
    ) == sorted(mixed)


def test_multi_source_documents_are_assigned_to_minimize_repetition(spark):
    memberships = (
        [["books"]] * 100
        + [["web", "books", "web"]] * 100
        + [["web"]] * 400
        + [[], None]
    )
    docs_df = create_small_df(
        spark,
        [(n, 10, m) for n, m in enumerate(memberships)],
        "doc_id long, size int, s array<string>",
    )
    mixed = mix_sources(
        docs_df, {"books": 1, "web": 1}, sources_col="s", budget=4000, slice_rows=30
    ).collect()
    assert max(row.copies for row in mixed) == 1
    assert Counter(source for row in mixed for source in row.credited) == {
        "books": 200,
        "web": 200,
    }
    upsampled = mix_sources(
        docs_df, {"books": 1, "web": 3}, sources_col="s", budget=12_000, slice_rows=30
    ).collect()
    assert {row.copies for row in upsampled if row.sources} == {2}
    assert Counter(source for row in upsampled for source in row.credited) == {
        "books": 300,
        "web": 900,
    }


def test_empty_input(spark):
    assert (
        mix_sources(
            create_small_df(spark, [], "doc_id long, size int, source string"), {}
        ).collect()
        == []
    )
