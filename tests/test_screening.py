"""Test that validation finds the rows to quarantine without ranking the entire dataset."""

from patronlake.operators.dedup import flag_best
from patronlake.operators.frames import create_literal_df
from patronlake.quality import quarantine
from tests.archives import days_ago
from tests.compare import assert_same_rows


def test_only_duplicate_or_invalid_rows_are_ranked(spread_spark, monkeypatch):
    ranked_row_counts = []

    def flag_best_spy(df, *args, **kwargs):
        ranked_row_counts.append(df.count())
        return flag_best(df, *args, **kwargs)

    monkeypatch.setattr(quarantine, "flag_best", flag_best_spy)
    quarantine_candidates = [
        ("again", "C1", "CART", days_ago(3), "SUPERSEDED"),
        ("again", "C1", "CART", days_ago(2), None),
        ("again", "C2", "CART", days_ago(1), "UNKNOWN_CUSTOMER"),
        ("stranger", "C3", "CART", days_ago(1), "UNKNOWN_CUSTOMER"),
        ("nobody", None, "CART", days_ago(1), "UNKNOWN_CUSTOMER"),
        ("untyped", "C1", None, days_ago(1), "UNKNOWN_LABEL"),
        (None, "C1", "CART", days_ago(1), "NULL_ID"),
    ]
    expected = quarantine_candidates + [
        (f"E{i}", "C1", "CART", days_ago(1), None) for i in range(500)
    ]
    schema = "event_id string, customer_id string, event_type string, load_date date"
    events_df = create_literal_df(spread_spark, [row[:-1] for row in expected], schema)
    valid_customers_df = create_literal_df(
        spread_spark, [("C1",)], "customer_id string"
    )
    assert_same_rows(
        quarantine.validate_versioned_facts(
            events_df, "event_id", "event_type", valid_customers_df
        ),
        expected,
    )
    assert ranked_row_counts == [len(quarantine_candidates)]
