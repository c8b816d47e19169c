"""Plans for visitor behaviour analytics: carts, sessions and retention."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import attribution, carts, visitors, visits
from footfall.sources.tables import raw_events


def item_ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track visitors through each item's ordered view, cart and purchase funnel, so no rate can exceed 100%."""
    return carts.ordered_funnel(raw_events(spark, data_dir))


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carts with no purchase yet, for abandoned-cart reminders."""
    return carts.unbought_carts(raw_events(spark, data_dir))


def purchase_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the buyer's first view, view count and time in cart for each purchase."""
    return carts.lead_times(raw_events(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the items its buyer viewed in the preceding week, to see which pages convert."""
    return attribution.attribution(raw_events(spark, data_dir))


def cart_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly cart-to-purchase survival curve, for timing reminders."""
    return carts.cart_survival(raw_events(spark, data_dir))


def item_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find what each item's viewers bought instead, to recommend alternatives and trace lost sales."""
    return carts.bought_instead(raw_events(spark, data_dir))


def repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repurchased items and the days between purchases, for timing replenishment offers."""
    return carts.repurchases(raw_events(spark, data_dir))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the archive with a 30-minute inactivity timeout and count the events in each session."""
    return visits.sessions(raw_events(spark, data_dir))


def landing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session counts and outcomes by landing item."""
    return visits.landing_item_stats(raw_events(spark, data_dir))


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per visitor for customer analytics: active period, activity, orders and preferences."""
    return visitors.profiles(raw_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new visitors."""
    return visitors.cohort_retention(raw_events(spark, data_dir))


def conversion_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the funnel by human, bot and unknown visitors, since crawlers lower the overall conversion rate."""
    return visitors.conversion_by_visitor_type(
        visitors.classify_visitors(raw_events(spark, data_dir))
    )
