"""Tests for record linkage on synthetic customers with injected duplicate accounts."""

import math
import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from patronlake import tables as T
from patronlake.feeds import CUSTOMERS
from patronlake.identity import linkage, queries
from patronlake.plans.lineage import plan_tables
from patronlake.sources.scratch import materialize
from tests.archives import customer, make_feed_df


def compute_agreement_pattern(left, right) -> int:
    return sum(
        1 << bit
        for bit, field in enumerate(linkage.MATCH_FIELDS)
        if left[field] == right[field] is not None
    )


@pytest.fixture(scope="module")
def odd_accounts(spark, odd_dir):
    accounts_df = materialize(
        linkage.normalize_match_fields(
            plan_tables(spark, odd_dir).read(T.SILVER_CUSTOMERS_DEDUP)
        )
    )
    return accounts_df.collect(), materialize(linkage.find_shared_values(accounts_df))


def test_agreement_pattern_counts_match_brute_force(odd_accounts):
    accounts, shared_values_df = odd_accounts
    expected = Counter(
        compute_agreement_pattern(*pair) for pair in combinations(accounts, 2)
    )
    actual = Counter()
    for (pattern, *_), pair_count in linkage.count_pairs(
        shared_values_df, len(accounts)
    ).items():
        actual[pattern] += pair_count
    assert actual == expected


def test_fit_model_raises_on_non_convergence(odd_accounts, monkeypatch):
    accounts, shared_values_df = odd_accounts
    monkeypatch.setattr(linkage, "_MOST_ITERATIONS", 2)
    with pytest.raises(linkage.ModelConvergenceError):
        linkage.fit_model(
            linkage.count_pairs(shared_values_df, len(accounts)), len(accounts)
        )


def test_best_matches_and_counts_match_brute_force(odd_accounts):
    accounts, shared_values_df = odd_accounts
    model = linkage.MatchModel(0.2, (0.8, 0.7, 0.5, 0.4, 0.9), (0.1,) * 5)
    value_counts = Counter(
        (field, row[field]) for row in accounts for field in linkage.MATCH_FIELDS
    )

    def compute_match_weight(left, right) -> float:
        odds = 0.2 / 0.8
        for field, m_probability in zip(linkage.MATCH_FIELDS, model.if_same_person):
            agrees = left[field] is not None and left[field] == right[field]
            odds *= max(
                agrees
                * m_probability
                * len(accounts)
                / value_counts[field, left[field]],
                (1 - m_probability) / 0.9,
            )
        return math.log2(odds)

    likely_matches = {}
    for left, right in permutations(accounts, 2):
        if compute_match_weight(left, right) >= 0:
            agreeing_fields = [
                field
                for bit, field in enumerate(linkage.MATCH_FIELDS)
                if compute_agreement_pattern(left, right) >> bit & 1
            ]
            likely_matches.setdefault(left.customer_id, []).append(
                (
                    round(-compute_match_weight(left, right), 9),
                    right.customer_id,
                    agreeing_fields,
                )
            )
    actual = {
        row.customer_id: (
            (round(-row.match_weight, 9), row.matched_id, row.agreeing_fields),
            row.likely_matches,
        )
        for row in linkage.find_best_matches(
            shared_values_df, len(accounts), model, 0.5
        ).collect()
    }
    assert actual == {
        customer_id: (min(matches), len(matches))
        for customer_id, matches in likely_matches.items()
    }
    assert max(count for _, count in actual.values()) > 2


def test_counts_high_frequency_contact_without_enumerating_pairs(spark):
    customers = [customer(f"C{i:04d}", last_name=f"last{i % 2}") for i in range(3000)]
    shared_values_df = materialize(
        linkage.find_shared_values(
            linkage.normalize_match_fields(make_feed_df(spark, CUSTOMERS, customers))
        )
    )
    assert linkage.count_pairs(shared_values_df, 3000) == {
        (31, 2560, 2560): 1500 * 1499,
        (29, 2560, 2560): 1500 * 1500,
    }
    model = linkage.MatchModel(0.5, (0.9,) * 5, (0.1,) * 5)
    matches = linkage.find_best_matches(shared_values_df, 3000, model, 0.5)[
        "matched_id", "likely_matches"
    ].collect()
    assert Counter(matches) == {
        ("C0000", 1499): 1499,
        ("C0001", 1499): 1499,
        ("C0002", 1499): 1,
        ("C0003", 1499): 1,
    }


def test_probabilistic_match_finds_duplicate_accounts_in_sample_feeds(
    spark, medium_dir
):
    matches = {
        row.customer_id: row
        for row in queries.probabilistic_customer_match(spark, medium_dir).collect()
    }
    account_count = (
        plan_tables(spark, medium_dir).read(T.SILVER_CUSTOMERS_DEDUP).count()
    )
    assert 0.03 * account_count < len(matches) < 0.15 * account_count
    for row in matches.values():
        assert (
            row.match_probability >= 0.5
            and row.likely_matches >= 1
            and len(row.agreeing_fields) >= 2
        )
        assert matches[row.matched_id].match_weight >= row.match_weight


def test_unsupervised_linkage_finds_injected_duplicates(spark, warehouse):
    rng = random.Random(1)

    def make_random_customer(index: int) -> dict:
        # First name correlates with state; the model must not treat that correlation as evidence of a match.
        first_name_id = int(rng.paretovariate(0.4)) % 400
        return customer(
            f"C{index:05d}",
            first_name=f"first{first_name_id}",
            last_name=f"last{rng.randrange(3000)}",
            email=(
                "counter@shop.test" if rng.random() < 0.02 else f"user{index}@shop.test"
            ),
            phone=rng.choice([f"0{rng.randrange(10**9):09d}"] * 9 + ["0000000000"]),
            state=f"state{rng.choice([first_name_id, rng.randrange(12)]) % 12}",
        )

    customers = [make_random_customer(i) for i in range(4000)]
    copy_rates = {
        "first_name": 0.95,
        "last_name": 0.85,
        "email": 0.6,
        "phone": 0.7,
        "state": 0.95,
    }
    duplicates = [
        make_random_customer(i + 10_000)
        | {
            field: row[field]
            for field, rate in copy_rates.items()
            if rng.random() < rate
        }
        for i, row in enumerate(customers[:400])
    ]
    matches = linkage.match_customers(
        warehouse, make_feed_df(spark, CUSTOMERS, customers + duplicates)
    ).collect()
    predicted_pairs = {(max(row[:2]), min(row[:2])) for row in matches}
    true_pairs = {
        (duplicate["customer_id"], row["customer_id"])
        for duplicate, row in zip(duplicates, customers)
    }
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.85 * len(true_pairs)
    m_probabilities = {
        row.field: row.agrees_if_same_person
        for row in warehouse.read(linkage.MATCH_MODEL).collect()
    }
    assert m_probabilities == pytest.approx(copy_rates, abs=0.15)
