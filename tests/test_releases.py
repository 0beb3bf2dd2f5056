"""A new release of the gene groups against the one before it."""

import os
import random
from collections import defaultdict

from orthoplex.operators import releases as rs
from orthoplex.sources.groups import read_groups

MEMBER = "group_id string, sequence_id string"


def brute_matches(old, new):
    """Matches by comparing every group with every other one."""
    sides = []
    for rows in (old, new):
        groups = defaultdict(set)
        for group, member in rows:
            groups[group].add(member)
        sides.append(groups)

    def partner(group, others):
        shared = [(-len(group & members), name) for name, members in others.items() if group & members]
        return min(shared)[1] if shared else None

    a, b = sides
    return {
        (i, j, len(a[i] & b[j])) for i in a for j in b if partner(a[i], b) == j and partner(b[j], a) == i
    }


def test_matches_equal_brute_force(spark):
    pick = random.Random(4)
    for n_groups in (3, 12):
        old, new = ({(f"{side}{pick.randrange(n_groups)}", f"9|{pick.randrange(30)}") for _ in range(60)} for side in "on")
        got = rs.matched_groups(spark.createDataFrame(sorted(old), MEMBER), spark.createDataFrame(sorted(new), MEMBER))
        assert {tuple(r) for r in got.select("old_group_id", "new_group_id", "n_shared").collect()} == brute_matches(old, new)


def test_every_group_has_one_row_and_matched_ones_keep_their_label(spark):
    old = spark.createDataFrame([("A", "9|a"), ("A", "9|b"), ("B", "9|b"), ("B", "9|c"), ("C", "9|x")], MEMBER)
    new = spark.createDataFrame([("9|a", "9|a"), ("9|a", "9|b"), ("9|a", "9|c"), ("9|n", "9|n")], MEMBER)
    lca = "group_id string, ancestor_id bigint"
    changes = rs.release_changes(
        old,
        spark.createDataFrame([("A", 9), ("B", 9), ("C", 9), ("D", None)], lca),
        new,
        spark.createDataFrame([("9|a", 9), ("9|n", 9)], lca),
    )
    assert {tuple(r) for r in changes.collect()} == {
        ("A", "9|a", 2, 3, 2, 9, 9),  # B shares as many, but A comes first
        ("B", None, 2, None, 0, 9, None),
        ("C", None, 1, None, 0, 9, None),
        ("D", None, 0, None, 0, None, None),
        (None, "9|n", None, 1, 0, None, 9),
    }
    assert {r.line for r in rs.release_lines(new, changes).collect()} == {"A 9|a 9|b 9|c", "9|n 9|n"}
