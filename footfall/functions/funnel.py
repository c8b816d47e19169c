"""Metrics for the view, cart and purchase conversion funnel."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.schemas import CART, FUNNEL_EVENTS, PURCHASE, VIEW

# Maps each funnel step's count column to its event type.
FUNNEL_COLUMNS = {"n_view": VIEW, "addtocart": CART, "transaction": PURCHASE}

# Maps each conversion rate to its numerator and denominator count columns.
CONVERSION_RATES = {
    "view_to_cart_rate": ("addtocart", "n_view"),
    "cart_to_transaction_rate": ("transaction", "addtocart"),
    "view_to_transaction_rate": ("transaction", "n_view"),
}


def is_event(*event_types: str) -> Column:
    """Check whether `event` exactly matches one of `event_types`."""
    return F.col("event").isin(*event_types)


def is_funnel_event() -> Column:
    """Check whether the event is a view, a cart add or a purchase."""
    return is_event(*FUNNEL_EVENTS)


def all_not_null(first_col: str, *other_cols: str) -> Column:
    """Check that all given columns are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet scan."""
    return (
        F.col(first_col).isNotNull() & all_not_null(*other_cols)
        if other_cols
        else F.col(first_col).isNotNull()
    )


def funnel_counts(weight: str | None = None) -> list[Column]:
    """Build a conditional count for each funnel step, defaulting to 0. This pivots with a single shuffle.

    For pre-aggregated rows, `weight` names the column holding the event count.
    """
    event_count = F.col(weight) if weight else F.lit(1)
    return [
        F.coalesce(F.sum(F.when(is_event(event_type), event_count)), F.lit(0)).alias(
            column
        )
        for column, event_type in FUNNEL_COLUMNS.items()
    ]


def funnel_sums() -> list[Column]:
    """Build a sum for each funnel count column, treating null as 0."""
    return [
        F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in FUNNEL_COLUMNS
    ]


def ratio(numerator: str, denominator: str) -> Column:
    """Divide `numerator` by `denominator`, returning 0 if `denominator` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: str, denominator: str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or 0 if `denominator` is 0."""
    return ratio(numerator, denominator) * 100


def conversion_rates(*names: str) -> dict[str, Column]:
    """Compute the named conversion rates (all three by default) as percentages from the funnel count columns."""
    return {
        name: percent(*CONVERSION_RATES[name]) for name in names or CONVERSION_RATES
    }
