"""Spend segment and activity status as CASE expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from patronlake.rules import SEGMENTS, STANDARD_ACTIVITY, RecencyRule, SpendBands


def spend_segment(spend: Column, bands: SpendBands = SEGMENTS) -> Column:
    """Return the label of the highest band whose minimum spend is met."""
    segment = when(spend.isNull(), bands.below)
    for label, min_spend in bands.floors:
        segment = segment.when(spend >= min_spend, label)
    return segment.otherwise(bands.below)


def activity_status(
    days_since: Column, rule: RecencyRule = STANDARD_ACTIVITY
) -> Column:
    """Map days since the last activity to a status label. Null input means no recorded activity."""
    status = when(days_since.isNull(), rule.never)
    for label, max_days in rule.limits:
        status = status.when(days_since <= max_days, label)
    return status.otherwise(rule.older)
