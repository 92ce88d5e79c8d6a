"""Test connected components, fuzzy matching and set overlaps against brute-force implementations."""

import random
import re
import tracemalloc
from collections import defaultdict

import pyarrow as pa
import pytest

from reelsmith.operators import overlap
from reelsmith.operators.components import connected_components
from reelsmith.operators.near_match import join_within_one_edit
from reelsmith.operators.overlap import find_top_overlaps
from tests.support import assert_rows, get_physical_plan, table


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 2000), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2500, leaf) for leaf in range(2000, 2400)),
        (7, 7),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    result = connected_components(
        table(spark, "a long, b long", edges + edges[:9]), "a", "b"
    )
    assert_rows(result, [(node, root) for node, root in roots.items() if node != root])


def edit_distance(a: str, b: str) -> int:
    prev_costs = list(range(len(b) + 1))
    for row, x in enumerate(a, start=1):
        costs = [row]
        for col, y in enumerate(b, start=1):
            costs.append(
                min(prev_costs[col] + 1, costs[-1] + 1, prev_costs[col - 1] + (x != y))
            )
        prev_costs = costs
    return prev_costs[-1]


def test_join_within_one_edit_finds_all_pairs_at_any_length(spark):
    rng = random.Random(6)
    base_texts = [
        "".join(rng.choices("ab𠇁", k=length))
        for length in (0, 1, 2, 5, 31, 32, 33, 64, 70)
    ]

    def make_variant() -> tuple[int, str]:
        text = rng.choice(base_texts)
        for _ in range(rng.choice([0, 1, 1, 2])):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "𠇓"])
                + text[pos + rng.randint(0, 1) :]
            )
        return rng.randrange(2), text

    left, right = ([(key, *make_variant()) for key in range(110)] for _ in range(2))
    expected = [
        (a, year, distance, b)
        for a, year, x in left
        for b, other_year, y in right
        if year == other_year
        and abs(len(x) - len(y)) <= 1
        and (distance := edit_distance(x, y)) <= 1
    ]
    null_key_rows = [(-1, None, "a"), (-2, 0, None)]
    result = join_within_one_edit(
        table(spark, "a int, year int, text string", left + null_key_rows),
        table(spark, "b int, year int, text string", right + null_key_rows),
        "text",
        ["year"],
    )
    assert_rows(result.select("a", "year", "distance", "b"), expected)


def reference_top_overlaps(memberships, min_common):
    members_by_item = defaultdict(set)
    for item, member in memberships:
        members_by_item[item].add(member)

    expected = []
    for item, members in members_by_item.items():
        ranked = sorted(
            (
                -len(members & other_members) / len(members | other_members),
                -len(members & other_members),
                other,
            )
            for other, other_members in members_by_item.items()
            if other != item and len(members & other_members) >= min_common
        )
        expected += [
            (item, rank, other, -n, -jaccard)
            for rank, (jaccard, n, other) in enumerate(ranked[:4], start=1)
        ]
    return expected


@pytest.mark.parametrize(
    "block_pairs, min_common",
    [(10**6, 3), (2500, 3), (300, 3), (300, 6), (2500, 1)],
    ids=["whole_items", "some_split", "all_split", "some_pruned", "one_in_common"],
)
def test_top_overlaps_are_exact_for_any_block_size(spark, block_pairs, min_common):
    rng = random.Random(7)
    sizes = [150, 150, 140, 130, 75] + [rng.randint(1, 9) for _ in range(140)]
    memberships = [
        (item, member)
        for member, size in enumerate(sizes)
        for item in rng.sample(range(150), size)
    ]
    df = table(
        spark, "i int, m int", [*memberships, *memberships[:50], (None, 1), (1, None)]
    )
    result = find_top_overlaps(df, "i", "m", 4, min_common, block_pairs)
    assert_rows(
        result.drop("size", "other_size"),
        reference_top_overlaps(memberships, min_common),
    )


def test_high_degree_members_do_not_cause_row_explosion(spark, monkeypatch):
    rng = random.Random(8)
    original_block_counts = overlap._block_counts
    row_counts = []
    sizes = [300] * 64 + [rng.randint(1, 9) for _ in range(2000)]
    memberships = [
        (f"i{item}", member)
        for member, size in enumerate(sizes)
        for item in rng.sample(range(1000), size)
    ]

    def spy_block_counts(*args):
        counts = original_block_counts(*args)
        row_counts.append(counts.count())
        return counts

    monkeypatch.setattr(overlap, "_block_counts", spy_block_counts)
    result = find_top_overlaps(
        table(spark, "i string, m int", memberships), "i", "m", 4, 3
    )
    assert_rows(
        result.drop("size", "other_size"), reference_top_overlaps(memberships, 3)
    )
    assert (
        row_counts[0] <= 4 * 1000 < sum(size * (size - 1) // 2 for size in sizes) / 500
    )


def test_block_overlap_counting_does_not_materialize_all_pairs():
    fields = [list(range(1000)), [3] * 1000, [False] * 1000]
    names = ["item", "size", "is_split"]
    entries = (pa.StructArray.from_arrays(fields[:n], names[:n]) for n in (3, 2))
    own, others = (pa.ListArray.from_arrays([0, 1000], items) for items in entries)
    block = pa.concat_tables([pa.table({"own": own, "others": others})] * 3)
    tracemalloc.start()
    try:
        counts = overlap._count_block_overlaps(block, 2, 3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = [
        (item, 3, other, 3, 3)
        for item in range(1000)
        for other in sorted({0, 1, 2} - {item})[:2]
    ]
    assert sorted(tuple(row.values()) for row in counts.to_pylist()) == expected
    assert peak_bytes < 30 << 20


def test_top_overlaps_shuffle_by_member_only_twice_and_break_ties_by_id(
    spark, written_plans
):
    members_by_item = {
        2**62: [1, 2, 3],
        -7: [1, 2, 3],
        0: range(1, 10),
        5: [1, 2],
        4: [2, 3],
        3: [3],
        9: [20, 21],
    }
    memberships = [
        (item, member)
        for item, members in members_by_item.items()
        for member in members
    ]
    df = table(
        spark,
        "i long, m long",
        [*memberships * 2, (None, 1), (None, 2), (5, None), (4, None), (None, None)],
    )
    result = find_top_overlaps(df, "i", "m", 4, 2)
    plans = "".join([*written_plans, get_physical_plan(result)])
    assert_rows(
        result.drop("size", "other_size"), reference_top_overlaps(memberships, 2)
    )
    assert len(re.findall(r"Exchange hashpartitioning\(.*member", plans)) == 2
    assert "Broadcast" not in plans


@pytest.mark.parametrize(
    "memberships",
    [[], [(1, 1), (1, 2), (2, 1), (None, 2)]],
    ids=["no_rows", "no_pairs"],
)
def test_top_overlaps_are_empty_when_no_pair_reaches_min_common(spark, memberships):
    assert_rows(
        find_top_overlaps(table(spark, "i long, m long", memberships), "i", "m", 4, 2),
        [],
    )
