"""Unsupervised probabilistic record linkage based on Fellegi and Sunter (1969).

Each account pair has an agreement pattern: a bitmask of the fields on which it agrees. The model only
needs pair counts by pattern and contact frequency. These are derived from the sizes of the groups
that agree on each set of fields, so all pairs are counted without being generated.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_count,
    col,
    collect_list,
    explode,
    getbit,
    greatest,
    isnotnull,
    length,
    lit,
    log2,
    sequence,
    struct,
    when,
)

from patronlake.functions.contacts import usable_email, usable_phone
from patronlake.functions.text import empty_as_null, lower
from patronlake.operators.frames import create_literal_df
from patronlake.operators.joins import lookup
from patronlake.sources.scratch import materialize
from patronlake.sources.warehouse import Warehouse

MATCH_MODEL = "customer_match_model"
MATCHES = "customer_matches"

MATCH_FIELDS = ("first_name", "last_name", "email", "phone", "state")
CONTACT_FIELDS = ("email", "phone")

# (agreement pattern, email frequency, phone frequency). A frequency is 0 if the pair disagrees on that field.
PairKind = tuple[int, int, int]

_AGREEMENT_PATTERNS = range(2 ** len(MATCH_FIELDS))

# Frequencies are rounded down to this many significant bits to limit the number of pair kinds.
_FREQUENCY_DIGITS = 3

_MOST_ITERATIONS = 50_000


class ModelConvergenceError(RuntimeError):
    """Expectation maximisation did not converge."""


@dataclass(frozen=True)
class MatchModel:
    """The prior match probability and per-field agreement probabilities for matches (m) and non-matches (u)."""

    match_share: float
    if_same_person: tuple[float, ...]
    if_different: tuple[float, ...]

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters as a DataFrame with one row per field."""
        rows = zip(
            MATCH_FIELDS,
            self.if_same_person,
            self.if_different,
            [self.match_share] * len(MATCH_FIELDS),
        )
        schema = "field string, agrees_if_same_person double, agrees_if_different double, match_share double"
        return create_literal_df(spark, rows, schema)


def match_customers(
    warehouse: Warehouse, customers: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Fit the model on deduplicated customers, write the model and its matches, and return the matches."""
    accounts = materialize(normalize_match_fields(customers))
    account_count = accounts.count()
    shared_values = materialize(find_shared_values(accounts))
    model = fit_model(count_pairs(shared_values, account_count), account_count)
    with warehouse.change() as change:
        change.replace(MATCH_MODEL, model.as_frame(warehouse.spark))
        return change.replace(
            MATCHES, find_best_matches(shared_values, account_count, model, threshold)
        )


def normalize_match_fields(customers: DataFrame) -> DataFrame:
    """Normalize each account's fields for comparison. Nulls never match."""
    return customers.filter(isnotnull("customer_id")).select(
        "customer_id",
        empty_as_null(lower("first_name")).alias("first_name"),
        empty_as_null(lower("last_name")).alias("last_name"),
        usable_email(col("email")).alias("email"),
        usable_phone("phone").alias("phone"),
        empty_as_null("state").alias("state"),
    )


def find_shared_values(accounts: DataFrame) -> DataFrame:
    """Return the accounts that share at least one field value with another account.

    Each field is a struct of its `value` and frequency (`holders`), or null if the value is not shared.
    """
    unpivoted = accounts.unpivot(
        "customer_id", list(MATCH_FIELDS), "field", "value"
    ).dropna()
    frequencies = (
        unpivoted.groupBy("field", "value")
        .agg(F.count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    pivot_columns = (
        F.max(when(col("field") == name, struct("value", "holders"))).alias(name)
        for name in MATCH_FIELDS
    )
    return (
        lookup(unpivoted, frequencies, ["field", "value"], "inner")
        .groupBy("customer_id")
        .agg(*pivot_columns)
    )


def count_pairs(shared_values: DataFrame, accounts: int) -> dict[PairKind, int]:
    """Return the exact number of account pairs for each observed `PairKind`."""

    def bucket_frequency(name: str) -> Column:
        frequency = col(f"{name}.holders")
        bucket_width = F.pow(
            2.0, greatest(length(F.bin(frequency)) - _FREQUENCY_DIGITS, lit(0))
        ).cast("long")
        return (
            when(
                _is_field_in_pattern(MATCH_FIELDS.index(name)),
                frequency - frequency % bucket_width,
            )
            .otherwise(0)
            .alias(name)
        )

    group_size = col("count").cast("decimal(18,0)")
    groups = (
        _explode_agreement_patterns(shared_values)
        .groupBy("pattern", *map(bucket_frequency, CONTACT_FIELDS), "values")
        .count()
    )
    ordered_pair_counts = (
        groups.groupBy("pattern", *CONTACT_FIELDS)
        .agg(F.sum(group_size * (group_size - 1)))
        .collect()
    )

    # Use inclusion-exclusion to convert "agrees on at least these fields" to "agrees on exactly these fields".
    exact_counts = Counter({(0, 0, 0): math.comb(accounts, 2)})
    for superset, *frequencies, ordered_count in ordered_pair_counts:
        for pattern in (
            pattern for pattern in _AGREEMENT_PATTERNS if superset & pattern == pattern
        ):
            masked_frequencies = (
                count * (pattern >> MATCH_FIELDS.index(name) & 1)
                for name, count in zip(CONTACT_FIELDS, frequencies)
            )
            exact_counts[pattern, *masked_frequencies] += (-1) ** (
                superset ^ pattern
            ).bit_count() * (int(ordered_count) // 2)
    return dict(+exact_counts)


def fit_model(pair_counts: Mapping[PairKind, int], accounts: int) -> MatchModel:
    """Fit the model to the pair counts by expectation maximisation, anchored on shared contacts.

    Non-matching pairs grow quadratically with the number of accounts, while true matches grow linearly.
    On large data, an unconstrained mixture would mistake any weak correlation, such as regional first
    names, for the match class. Matches are therefore only estimated directly among pairs that share a
    contact, and extrapolated to the rest. As in scoring, contacts are down-weighted by frequency, so a
    widely shared value such as a store's email contributes without being treated as a personal one.
    Counts are smoothed with a pseudocount of 0.5 so that no single field is conclusive.
    """
    kinds = np.array(sorted(pair_counts), np.int64).reshape(-1, 1 + len(CONTACT_FIELDS))
    pairs = np.array([pair_counts[kind] for kind in sorted(pair_counts)], float)
    agrees = (kinds[:, :1] >> np.arange(len(MATCH_FIELDS))) & 1
    is_contact = np.isin(MATCH_FIELDS, CONTACT_FIELDS)
    shares_contact = agrees[:, is_contact].any(axis=1)
    relative_frequencies = np.zeros(agrees.shape)
    relative_frequencies[:, is_contact] = kinds[:, 1:] / max(accounts, 1)

    def estimate_agreement_rates(counts: np.ndarray) -> np.ndarray:
        return (counts @ agrees + 0.5) / (counts.sum() + 1)

    matches = pairs / np.where(kinds[:, 1:] > 0, kinds[:, 1:], np.inf).min(axis=1)
    for _ in range(_MOST_ITERATIONS):
        m_probs = np.where(
            is_contact,
            estimate_agreement_rates(matches),
            estimate_agreement_rates(matches * shares_contact),
        )
        u_probs = estimate_agreement_rates(pairs - matches)
        adjusted_u_probs = np.where(is_contact, relative_frequencies, u_probs)
        expected_matches = (matches.sum() + 0.5) * np.where(
            agrees, m_probs, 1 - m_probs
        ).prod(axis=1)
        expected_non_matches = ((pairs - matches).sum() + 0.5) * np.where(
            agrees, adjusted_u_probs, 1 - u_probs
        ).prod(axis=1)
        previous = matches
        matches = np.where(
            shares_contact,
            pairs * expected_matches / (expected_matches + expected_non_matches),
            np.minimum(expected_matches, pairs),
        )
        if np.allclose(matches, previous, rtol=1e-7):
            match_share = (matches.sum() + 0.5) / (pairs.sum() + 1)
            return MatchModel(
                float(match_share), tuple(m_probs.tolist()), tuple(u_probs.tolist())
            )
    raise ModelConvergenceError(
        f"The match model still moves after {_MOST_ITERATIONS} iterations."
    )


def find_best_matches(
    shared_values: DataFrame, accounts: int, model: MatchModel, threshold: float
) -> DataFrame:
    """Return the best match and the number of `likely_matches` for each account that has any.

    A pair is a likely match if it agrees on at least one field and its match probability is at least
    `threshold`. Rare values carry more weight than common ones, so a widely shared value such as a
    store's email is weak evidence. Ties are broken by the smallest id.
    """

    def compute_field_weight(field_index: int) -> Column:
        m_prob = model.if_same_person[field_index]
        u_prob = model.if_different[field_index]
        disagreement_weight = lit(math.log2((1 - m_prob) / (1 - u_prob)))
        agreement_weight = log2(
            m_prob * accounts / col(f"{MATCH_FIELDS[field_index]}.holders")
        )
        return when(
            _is_field_in_pattern(field_index),
            greatest(agreement_weight, disagreement_weight),
        ).otherwise(disagreement_weight)

    prior_weight = math.log2(model.match_share / (1 - model.match_share))
    group_keys = ["pattern", "values"]
    candidates = (
        _explode_agreement_patterns(shared_values)
        .select(
            "customer_id",
            *group_keys,
            sum(
                map(compute_field_weight, range(len(MATCH_FIELDS))), prior_weight
            ).alias("match_weight"),
        )
        .filter(col("match_weight") >= math.log2(threshold / (1 - threshold)))
    )
    groups = candidates.groupBy(*group_keys).agg(
        F.min("customer_id").alias("matched_id"), (F.count("*") - 1).alias("others")
    )
    matches_to_min_id = materialize(
        lookup(candidates, groups, group_keys, "inner")
        .filter("customer_id != matched_id")
        .drop("values")
    )
    reverse_matches = matches_to_min_id.groupBy(
        col("matched_id").alias("first"), "pattern", "match_weight", "others"
    ).agg(F.min("customer_id").alias("matched_id"))

    def count_exact_pattern_matches(group: Column) -> Column:
        """Count the matches that have exactly this group's pattern, using inclusion-exclusion.

        Agreeing on more fields never lowers the weight, so every required superset group passes the threshold.
        """

        def add_signed_count(acc: Column, other_group: Column) -> Column:
            differing_bits = other_group["pattern"].bitwiseXOR(group["pattern"])
            signed_count = other_group["others"] * (
                1 - 2 * (bit_count(differing_bits) % 2)
            )
            return acc + when(
                differing_bits.bitwiseAND(group["pattern"]) == 0, signed_count
            ).otherwise(0)

        return aggregate("groups", lit(0).cast("long"), add_signed_count)

    sort_key = struct(
        -col("match_weight"), "matched_id", -col("pattern"), "pattern", "match_weight"
    )
    agreeing_fields = array(
        *(
            when(_is_field_in_pattern(field_index), name)
            for field_index, name in enumerate(MATCH_FIELDS)
        )
    )
    likely_match_count = aggregate(
        "groups",
        lit(0).cast("long"),
        lambda acc, group: acc + count_exact_pattern_matches(group),
    )
    return (
        matches_to_min_id.unionByName(
            reverse_matches.withColumnRenamed("first", "customer_id")
        )
        .groupBy("customer_id")
        .agg(
            F.min(sort_key).alias("best"),
            collect_list(struct("pattern", "others")).alias("groups"),
        )
        .select(
            "customer_id",
            "groups",
            "best.matched_id",
            "best.pattern",
            "best.match_weight",
        )
        .select(
            "customer_id",
            "matched_id",
            array_compact(agreeing_fields).alias("agreeing_fields"),
            "match_weight",
            (1 / (1 + F.pow(2.0, -col("match_weight")))).alias("match_probability"),
            likely_match_count.alias("likely_matches"),
        )
    )


def _is_field_in_pattern(field_index: int) -> Column:
    return getbit("pattern", lit(field_index)) == 1


def _explode_agreement_patterns(shared_values: DataFrame) -> DataFrame:
    """Return one row per account and non-empty subset (`pattern`) of its shared fields, with their `values`."""
    shared_mask = sum(
        when(isnotnull(name), 1 << field_index).otherwise(0)
        for field_index, name in enumerate(MATCH_FIELDS)
    )
    values = array(
        *(
            when(_is_field_in_pattern(field_index), col(f"{name}.value"))
            for field_index, name in enumerate(MATCH_FIELDS)
        )
    )
    return (
        shared_values.withColumn(
            "pattern", explode(sequence(lit(1), lit(len(_AGREEMENT_PATTERNS) - 1)))
        )
        .filter(col("pattern").bitwiseAND(shared_mask) == col("pattern"))
        .withColumn("values", values)
    )
