"""Find prospects whose web behaviour resembles that of VIP customers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p

from patronlake.operators.neighbours import nearest_neighbours
from patronlake.plans.gold import EVENT_COUNT_SPEC
from patronlake.sources.scratch import materialize


def find_vip_lookalikes(
    profile: DataFrame, engagement_metrics: DataFrame, n_prospects: int = 5
) -> DataFrame:
    """Find each VIP's nearest non-VIP neighbours by log-transformed event type and channel counts."""
    count_cols = list(EVENT_COUNT_SPEC.by_label)
    points = materialize(
        profile.select(
            "customer_id", (col("customer_segment") == "VIP").alias("is_vip")
        )
        .join(engagement_metrics, "customer_id")
        .select(
            "customer_id", "is_vip", *(log1p(name).alias(name) for name in count_cols)
        )
    )
    vips, non_vips = (
        points.filter(col("is_vip") == is_vip).drop("is_vip")
        for is_vip in (True, False)
    )
    return nearest_neighbours(vips, non_vips, n_prospects).toDF(
        "vip_id", "prospect_no", "prospect_id", "distance"
    )
