"""What the daily snapshots tell about listings over time: prices, trends, and which are gone.

The stored table keeps only the latest price, so these jobs read the snapshots
again. One listing may make up much of all rows, since sponsored ones return on
every page. So each listing is first reduced to one row a day, and only then
put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homesift.functions import cleaning as C
from homesift.operators.cleaning import backfilled_price, case_by_site, raw_object_records
from homesift.operators.medians import group_medians
from homesift.operators.normalize import merge_keys
from homesift.operators.records import field
from homesift.session import materialize
from homesift.sources.tables import read_table

KEY_FIELDS = ["site_name", "url", "prop_id", "listing_url"]
PRICE_FIELDS = [*KEY_FIELDS, "price", "price_raw", "description"]
LISTING = ["source_site", "listing_key"]
STALE_AFTER = 5  # runs that a listing may miss


def asking_price() -> str:
    """A record's price in rupees by its site's rule."""
    return case_by_site({
        "olx": C.currency_number(field("price")),
        "housing,makaan,nobroker": C.plain_number(field("price")),
        "magicbricks": C.plain_number(field("price_raw")),
        "proptiger": C.price_label_to_rupees(field("price").str),
        "squareyards": backfilled_price(),
    }, C.guarded_price(field("price_raw")))


def daily_prices(records: DataFrame) -> DataFrame:
    """Each listing's ``price`` on each ``snapshot_date`` that gives one.

    The last record of the day that has a price above 0 counts. Records without a
    key, or whose own site isn't that of the snapshot, are left out.
    """
    keyed = merge_keys(records.withColumn("price", F.expr(asking_price())), "price")
    # A condition inside the aggregate, as a filter would make Spark work the price and key out again to test them.
    usable = F.expr("source_site = site_name AND listing_key IS NOT NULL AND price > 0 AND price < double('Infinity')")
    return keyed.groupBy(*LISTING, "snapshot_date").agg(F.max(F.when(usable, F.struct("pos", "price"))).alias("last")) \
        .where("last IS NOT NULL").select(*LISTING, "snapshot_date", "last.price")


def price_changes(prices: DataFrame) -> DataFrame:
    """The days on which a listing's price differs from that of its latest earlier day with a price."""
    before = F.lag("price").over(Window.partitionBy(*LISTING).orderBy("snapshot_date"))
    return prices.withColumn("old_price", before).where("old_price <> price").select(
        *LISTING, "snapshot_date", "old_price", F.col("price").alias("new_price"),
        ((F.col("price") - F.col("old_price")) / F.col("old_price") * 100).alias("change_pct"))


def track_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a listing's asking price over the snapshots."""
    return price_changes(daily_prices(raw_object_records(spark, tables_dir, PRICE_FIELDS)))


def locality_trends(prices: DataFrame, stored: DataFrame) -> DataFrame:
    """The median price per square foot of each locality's listings in each week, from Monday on.

    A listing counts once a week, with its last price. Stored listings without a
    locality or an area above 0 are left out.
    """
    weekly = prices.groupBy(*LISTING, F.date_trunc("week", "snapshot_date").cast("date").alias("week_start")) \
        .agg(F.max_by("price", "snapshot_date").alias("price"))
    places = stored.where("locality IS NOT NULL AND area_sqft > 0 AND area_sqft < double('Infinity')") \
        .select("source_site", F.col("listing_id").alias("listing_key"), "locality", "area_sqft")
    rates = weekly.join(places, LISTING).select("locality", "week_start", (F.col("price") / F.col("area_sqft")).alias("rate"))
    return group_medians(rates, ["locality", "week_start"], "rate", "median_price_per_sqft") \
        .select("locality", "week_start", F.col("n").alias("listings"), "median_price_per_sqft")


def locality_price_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asking prices per square foot by locality and week."""
    prices = materialize(daily_prices(raw_object_records(spark, tables_dir, PRICE_FIELDS)), "daily-prices")
    return locality_trends(prices, read_table(spark, tables_dir, "stored_listings"))


def run_calendar(raw: DataFrame) -> DataFrame:
    """The number of snapshots that each site has after each day, from the day before its first to its last.

    Days between snapshots are filled in, so that any day can be looked up by an
    equal join. There is one row for each site and day.
    """
    runs = raw.select(F.col("site_name").alias("source_site"), F.col("snapshot_date").alias("day")).distinct()
    site = Window.partitionBy("source_site")
    later = site.orderBy(F.desc("day"))
    spans = runs.withColumn("missed", F.row_number().over(later)).withColumn("from", F.lag("day").over(site.orderBy("day")))
    # A snapshot is still to come on each day from the previous one until the day before it.
    days = spans.select("source_site", "missed", F.explode(F.sequence(F.coalesce("from", F.date_sub("day", 1)), F.date_sub("day", 1))).alias("day"))
    return days.unionByName(runs.groupBy("source_site").agg(F.max("day").alias("day")).withColumn("missed", F.lit(0)))


def last_seen(records: DataFrame) -> DataFrame:
    """The latest snapshot day of each listing, from rows with its key."""
    return records.groupBy(*LISTING).agg(F.max("snapshot_date").alias("seen_on"))


def staleness(stored: DataFrame, last: DataFrame, raw: DataFrame, stale_after: int = STALE_AFTER) -> DataFrame:
    """Each stored listing's last day in a snapshot and the number of its site's snapshots since.

    ``last`` has each listing's last day by ``last_seen``. A listing that was never
    seen counts from its last merge. Days without a snapshot of the site aren't
    missed, and a listing that returns is active again.
    """
    calendar = run_calendar(raw)
    bounds = calendar.groupBy("source_site").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    rows = stored.select("id", "source_site", F.col("listing_id").alias("listing_key"), F.to_date("consolidated_at_utc").alias("merged_on")) \
        .join(last, LISTING, "left").join(bounds, "source_site", "left") \
        .select("id", "source_site", F.coalesce("seen_on", "merged_on").alias("last_seen"), "first", "last") \
        .withColumn("day", F.greatest(F.least("last_seen", "last"), "first"))
    missed = F.coalesce("missed", F.lit(0)).cast("long")
    return rows.join(calendar, ["source_site", "day"], "left").select(
        "id", "last_seen", missed.alias("missed_runs"), F.when(missed > stale_after, "stale").otherwise("active").alias("status"))


def mark_stale_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored listings with their last day seen, and whether they are gone."""
    last = materialize(last_seen(merge_keys(raw_object_records(spark, tables_dir, KEY_FIELDS))), "last-seen")
    return staleness(read_table(spark, tables_dir, "stored_listings"), last, read_table(spark, tables_dir, "raw_records"))


def median_days_online(stored: DataFrame, stale: DataFrame) -> DataFrame:
    """Each locality's listings, how many are gone, and the median number of days that they stay.

    ``stale`` is the result of ``staleness``. A listing still online has been there
    for at least its days so far, so it counts among those that could have gone
    until then, and no longer (the Kaplan-Meier estimate). The median is null where
    fewer than half are estimated to have gone. Listings without a locality, or
    last seen before they were scraped, are left out.
    """
    days = stored.select("id", "locality", F.to_date("scraped_at_utc").alias("from")).join(stale, "id") \
        .select("locality", F.date_diff("last_seen", "from").alias("days"), (F.col("status") == "stale").cast("int").alias("gone")) \
        .where("locality IS NOT NULL AND days >= 0")
    # One row for each locality and number of days, however many listings there are.
    counts = days.groupBy("locality", "days").agg(F.count("*").alias("n"), F.sum("gone").alias("gone"))
    place = Window.partitionBy("locality")
    stay = F.when(F.col("gone") < F.col("at_risk"), F.log1p(-F.col("gone") / F.col("at_risk"))).otherwise(float("-inf"))
    staying = counts.withColumn("at_risk", F.sum("n").over(place.orderBy(F.desc("days")))) \
        .withColumn("staying", F.round(F.exp(F.sum(stay).over(place.orderBy("days"))), 9))
    return staying.groupBy("locality").agg(F.sum("n").alias("listings"), F.sum("gone").alias("gone"),
                                           F.min(F.when(F.col("staying") <= 0.5, F.col("days"))).alias("median_days"))


def measure_time_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long listings stay online in each locality, counting those still online."""
    return median_days_online(read_table(spark, tables_dir, "stored_listings"), mark_stale_listings(spark, tables_dir))
