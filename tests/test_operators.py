"""Tests that compare shared operators with brute-force results on groups spanning several tasks."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product
from math import sqrt

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_rows
from welltally.operators.expectations import (
    Rule,
    RuleObserver,
    count_rule_results,
    enforce_rules,
)
from welltally.operators.metrics import area_under_roc
from welltally.operators.running import with_running_sums
from welltally.operators.salting import with_group_extreme
from welltally.operators.splits import random_split, stratified_split

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_sums_accumulate_across_range_partitions(spark):
    rng = random.Random(2)
    rows = [(rng.choice("aaaaaabc"), step, rng.randint(-5, 9)) for step in range(400)]
    rows.append(("lone", 0, 3))
    expected = [
        (
            group,
            step,
            sum(v for g, s, v in rows if g == group and s <= step),
            sum(v for g, _, v in rows if g == group),
        )
        for group, step, _ in rows
    ]
    sums_df = with_running_sums(
        make_df(spark, "g string, s int, v int", rows), ["v"], ["s"], by=["g"]
    )
    assert_same_rows(sums_df.select("g", "s", "v_running", "v_total"), expected)


def test_group_extreme_is_added_to_every_row(spark):
    rng = random.Random(4)
    rows = [(key, rng.choice("aaaaaabc"), rng.randint(0, 10**6)) for key in range(300)]
    rows += [(None, "a", None), (1, "blank", None)]
    expected = [
        (
            *row,
            min((v for _, g, v in rows if g == row[1] and v is not None), default=None),
        )
        for row in rows
    ]
    df = make_df(spark, "key int, g string, v int", rows)
    assert_same_rows(
        with_group_extreme(df, "least", F.min, "v", by="g", spread="key"), expected
    )


def test_auc_equals_fraction_of_concordant_pairs(spark):
    rng = random.Random(3)
    rows = [("mixed", rng.choice([0.5, rng.random()]), n % 3 // 2) for n in range(300)]
    positives, negatives = (
        [s for _, s, label in rows if label == target_label] for target_label in (1, 0)
    )
    concordant_pairs = sum(
        (p > n) + (p == n) / 2 for p, n in product(positives, negatives)
    )

    scores_df = make_df(
        spark, "run string, score double, label int", [*rows, ("all safe", 0.2, 0)]
    )
    assert_same_rows(
        area_under_roc(scores_df, "score", "label", by=["run"]),
        [("mixed", 100, 200, concordant_pairs / (100 * 200)), ("all safe", 0, 1, None)],
    )


def test_null_condition_fails_rule_and_only_drop_rules_remove_rows(spark):
    df = make_df(spark, "x int", [(None,), (-1,), (5,), (50,)])
    rules = [Rule("small", "x < 10"), Rule("positive", "x > 0", "drop")]
    expected_counts = [("small", "warn", 2, 2), ("positive", "drop", 2, 2)]
    assert_same_rows(count_rule_results(df, rules), expected_counts)

    observer = RuleObserver(df, rules)
    assert_same_rows(enforce_rules(observer.rows, rules), [(5,), (50,)])
    assert_same_rows(observer.counts(), expected_counts)


@pytest.mark.parametrize(
    "split",
    [
        lambda df, seed: random_split(df, ["key"], seed=seed),
        lambda df, seed: stratified_split(df, ["key"], "label", seed=seed),
    ],
    ids=["random", "stratified"],
)
def test_split_depends_on_seed_but_not_row_order(spark, split):
    rows = [(key, int(key % 7 == 0)) for key in range(500)] + [(None, 0)]
    ordered_df = make_df(spark, "key int, label int", rows)
    reversed_df = make_df(spark, "key int, label int", rows[::-1]).repartition(7)
    assignments = set(collect_rows(split(ordered_df, 42)))
    assert len(assignments) == len(rows)
    assert (
        assignments
        == set(collect_rows(split(reversed_df, 42)))
        != set(collect_rows(split(ordered_df, 43)))
    )


def test_stratified_split_holds_out_20_percent_per_class_rounded_to_nearest_row(spark):
    df = make_df(
        spark, "key int, label int", list(enumerate([0] * 1003 + [1] * 18 + [2]))
    )
    test_df = stratified_split(df, ["key"], "label").filter("split = 'test'")
    assert Counter(collect_rows(test_df, "label")) == {(0,): 201, (1,): 4}
