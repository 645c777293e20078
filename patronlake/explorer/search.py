"""Search, filter and rank customer profiles."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    contains,
    count,
    count_if,
    desc,
    lit,
    regexp_replace,
    rlike,
    try_reflect,
    when,
)

from patronlake.functions.text import lower
from patronlake.operators.dedup import build_sort_struct
from patronlake.operators.frames import explode_records, create_literal_df, union_all
from patronlake.operators.ordering import add_row_number, add_group_row_number

SEARCHED_COLUMNS = ("customer_id", "first_name", "last_name", "email")
STATUS_COLUMN = "customer_activity_status"
FACETS = ("customer_segment", STATUS_COLUMN, "customer_status")

# Number of saved searches evaluated in a single scan of the profile table.
SEARCHES_PER_SCAN = 100

_SAVED_SEARCH_COUNTS_SCHEMA = "search_id long, is_valid boolean, matched_customers long, total_customers long, top_customer_id string"


@dataclass(frozen=True)
class Search:
    """Search criteria for the explorer. A blank term or an empty list applies no filter.

    The term is trimmed, lowercased and matched against the space-separated ID, names and email. It
    is a Java regular expression unless `is_literal` is set. For the 16-column profile table, set
    `status_column` to customer_status.
    """

    term: str | None = None
    segments: Sequence[str | None] | None = None
    statuses: Sequence[str | None] | None = None
    is_literal: bool = False
    status_column: str = STATUS_COLUMN

    def matches(self, text: Column | None = None) -> Column:
        """Build the filter predicate for this request. Pass `text` to reuse a precomputed `searchable_text`."""
        condition = lit(True)
        for column, selected_labels in (
            ("customer_segment", self.segments),
            (self.status_column, self.statuses),
        ):
            if selected_labels:
                condition &= col(column).isin(
                    [label for label in selected_labels if label is not None]
                )
        if self.term:
            text = searchable_text() if text is None else text
            term = _normalize_term(lit(self.term))
            condition &= (term == "") | (
                contains(text, term) if self.is_literal else rlike(text, term)
            )
        return condition


def searchable_text() -> Column:
    """Concatenate the search columns into one lowercase string, skipping nulls."""
    return lower(concat_ws(" ", *SEARCHED_COLUMNS))


def find_customers(profile: DataFrame, request: Search) -> DataFrame:
    """Return the profiles matching a request. An invalid regex raises ValueError before any rows are read."""
    is_valid = _is_valid_term(lit(request.term).cast("string"), lit(request.is_literal))
    if (
        not create_literal_df(profile.sparkSession, [(1,)], "one int")
        .select(is_valid)
        .first()[0]
    ):
        raise ValueError(
            f"{request.term!r} is not a regular expression. Search for it as plain text instead."
        )
    return profile.filter(request.matches())


def count_matches(profile: DataFrame, request: Search) -> DataFrame:
    """Return a single row with the matched and total customer counts."""
    return profile.agg(
        count_if(request.matches()).alias("matched_customers"),
        count("*").alias("total_customers"),
    )


def rank_by_spend(profile: DataFrame, status_column: str = STATUS_COLUMN) -> DataFrame:
    """Select the explorer's result columns and add a `sort_position` by descending spend."""
    selected_df = profile.select(
        *SEARCHED_COLUMNS,
        "customer_segment",
        status_column,
        "total_orders",
        "total_spend",
    )
    return add_row_number(
        selected_df,
        [desc("total_spend"), asc_nulls_last("customer_id")],
        "sort_position",
    )


def explore(profile: DataFrame, request: Search) -> DataFrame:
    """Return the matching customers ranked by spend, with the matched and total customer counts."""
    ranked_df = rank_by_spend(find_customers(profile, request), request.status_column)
    return ranked_df.withColumns(
        {
            "matched_customers": ranked_df.agg(count("*")).scalar(),
            "total_customers": profile.agg(count("*")).scalar(),
        }
    )


def facet_values(profile: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Return the distinct non-null values of each facet, numbered in sort order."""
    options = (
        profile.unpivot([], list(facets), "facet", "facet_value").dropna().distinct()
    )
    return add_group_row_number(
        options, ["facet"], [asc("facet_value")], "sort_position"
    )


def count_saved_searches(profile: DataFrame, saved_searches: DataFrame) -> DataFrame:
    """Return the match count and top spender for each saved search.

    Each search becomes a predicate built from literals, which compiles its regex once per task and
    avoids a cross join between profiles and searches. An invalid regex matches no rows.
    """
    is_literal = coalesce("is_literal", lit(False))
    searches = saved_searches.withColumns(
        {"is_literal": is_literal, "is_valid": _is_valid_term(col("term"), is_literal)}
    )
    batch_counts = [
        _count_searches(profile, batch)
        for batch in batched(searches.toLocalIterator(), SEARCHES_PER_SCAN)
    ]
    return union_all(
        batch_counts
        or [create_literal_df(profile.sparkSession, [], _SAVED_SEARCH_COUNTS_SCHEMA)]
    )


def _count_searches(profile: DataFrame, saved_searches: Sequence[Row]) -> DataFrame:
    def build_predicate(row: Row) -> Column:
        request = Search(row.term, row.segments, row.statuses, row.is_literal)
        return request.matches(col("_text")) if row.is_valid else lit(False)

    match_flags_df = profile.withColumn("_text", searchable_text()).select(
        build_sort_struct([-col("total_spend")], ["customer_id"]).alias("customer"),
        *(
            build_predicate(row).alias(f"match_{index}")
            for index, row in enumerate(saved_searches)
        ),
    )
    return match_flags_df.select(
        explode_records(
            {
                "search_id": lit(row.search_id).cast("long"),
                "is_valid": row.is_valid,
                "matched_customers": count_if(f"match_{index}"),
                "total_customers": count("*"),
                "top_customer_id": F.min(when(col(f"match_{index}"), col("customer")))[
                    "customer_id"
                ],
            }
            for index, row in enumerate(saved_searches)
        )
    )


def _normalize_term(term: Column) -> Column:
    return lower(regexp_replace(term, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))


def _is_valid_term(term: Column, is_literal: Column) -> Column:
    compiled = try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), _normalize_term(term)
    )
    return is_literal | term.isNull() | compiled.isNotNull()
