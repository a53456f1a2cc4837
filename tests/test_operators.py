"""Test the shared operators against brute-force Python reference implementations."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.comparison import row_multiset
from tillstock.operators.co_occurrence import count_co_occurrences
from tillstock.operators.graph import connected_components, resolve_chains
from tillstock.operators.joins import as_of_join, null_safe_join
from tillstock.operators.periods import fill_missing_weeks
from tillstock.operators.ranking import with_running_total
from tillstock.operators.repeat import repeat_rows


@pytest.fixture
def numbers(frame):
    def make_bigint_df(rows, *columns):
        return frame(
            [dict(zip(columns, row)) for row in rows], dict.fromkeys(columns, "bigint")
        )

    return make_bigint_df


def test_as_of_join_returns_latest_state_even_if_value_is_null(numbers):
    rng = random.Random(3)
    events = [
        (key, timestamp) for key in (1, 2, None) for timestamp in (*range(12), None)
    ]
    history = {event: rng.choice([None, 7, 8, 9]) for event in rng.sample(events, 14)}

    def get_state_as_of(key, timestamp):
        valid_events = [
            event for event in history if None not in (*event, key, timestamp)
        ]
        candidates = [
            event for event in valid_events if event[0] == key and event[1] <= timestamp
        ]
        return history[max(candidates)] if candidates else None

    states_df = numbers(
        [(*event, value) for event, value in history.items()], "key", "at", "value"
    )
    joined_df = as_of_join(numbers(events, "key", "at"), states_df, ["key"], "at")
    assert row_multiset(joined_df) == Counter(
        (*event, get_state_as_of(*event)) for event in events
    )


def test_null_safe_join_matches_null_keys(numbers):
    left_df = numbers([(1, 10), (None, 11), (None, 11), (2, 12)], "key", "own")
    right_df = numbers([(1, 20), (None, 21), (3, 22)], "key", "other")
    assert row_multiset(null_safe_join(left_df, right_df, ["key"])) == {
        (1, 10, 20): 1,
        (None, 11, 21): 2,
    }


def test_running_total_accumulates_across_range_partitions(numbers, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)
    rows = [(key, rng.choice([5, 5, 5, rng.randint(1, 99)])) for key in range(500)]
    ranked_df = with_running_total(
        numbers(rows, "key", "amount"), [desc("amount"), "key"], "amount"
    )

    keys, amounts = zip(*sorted(rows, key=lambda row: (-row[1], row[0])))
    expected = zip(
        keys, amounts, range(1, 501), accumulate(amounts), [sum(amounts)] * 500
    )
    assert row_multiset(ranked_df) == Counter(expected)


def test_repeat_rows_spreads_skewed_row_across_partitions(numbers):
    counts = {1: 0, 2: 1, 3: 10, 4: 11, 5: 1000}
    repeated_df = repeat_rows(
        numbers(counts.items(), "key", "copies"), "copies", ["key"], chunk=10
    )
    expected = Counter(
        (key, copy_no) for key, copies in counts.items() for copy_no in range(copies)
    )
    assert row_multiset(repeated_df, "key", "copy_no") == expected
    assert max(row_multiset(repeated_df.select(spark_partition_id())).values()) < 300


def test_missing_weeks_are_filled_with_zeros(numbers):
    df = numbers([(1, 2, 20), (1, 4, 40), (2, 5, 50)], "key", "week_no", "sold")
    expected = [(1, 2, 20), (1, 3, 0), (1, 4, 40), (2, 5, 50)]
    assert row_multiset(fill_missing_weeks(df, ["key"])) == Counter(expected)
    assert row_multiset(fill_missing_weeks(df, ["key"], through=5)) == Counter(
        [*expected, (1, 5, 0)]
    )


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(numbers):
    successors = dict(pairwise(range(300)))
    successors |= {
        **dict(pairwise(range(400, 480))),
        479: 440,
        500: 500,
        501: None,
        502: 150,
    }

    def traverse_chain(node):
        for hops in range(len(successors)):
            if successors[node] not in successors:
                return node, hops
            node = successors[node]
        return None

    chains = resolve_chains(numbers(successors.items(), "node", "successor")).collect()
    actual = {row.node: (row.target, row.hops) if row.ended else None for row in chains}
    assert actual == {node: traverse_chain(node) for node in successors}


def test_connected_components_on_path_star_and_random_graphs(numbers):
    rng = random.Random(5)
    raw_edges = list(pairwise(rng.sample(range(150), 150)))
    raw_edges += [(250, leaf) for leaf in range(200, 300) if leaf != 250]
    raw_edges += [rng.sample(range(300, 400), 2) for _ in range(60)]
    edges = {tuple(sorted(edge)) for edge in raw_edges}

    components = {node: {node} for edge in edges for node in edge}
    for low, high in edges:
        merged = components[low] | components[high]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert row_multiset(connected_components(numbers(edges, "low", "high"))) == Counter(
        expected
    )


@pytest.mark.parametrize(("min_shared", "block_size"), [(3, 1000), (1, 4), (3, 4)])
def test_co_occurrence_counts_are_exact_regardless_of_basket_size(
    numbers, min_shared, block_size
):
    rng = random.Random(6)
    sizes = [90, 40, 25, 25, 12, 9, *rng.choices(range(1, 5), k=80)]
    baskets = [rng.choices(range(40), k=size) for size in sizes]
    line_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    actual = count_co_occurrences(
        numbers(line_items, "basket", "item"), min_shared, block_size
    )

    item_counts = Counter(item for items in baskets for item in set(items))
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(set(items)), 2)
    )
    assert actual.baskets == len(baskets)
    assert row_multiset(actual.items) == Counter(item_counts.items())
    assert row_multiset(actual.pairs) == Counter(
        (a, b, pair_count, item_counts[a], item_counts[b])
        for (a, b), pair_count in pair_counts.items()
        if pair_count >= min_shared
    )
