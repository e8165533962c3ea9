"""How customers' details change and how soon they buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import strip_whitespace
from tillroll.locations import ensure_checkpoint_dir
from tillroll.operators.links import connected_components, join_dealt

#: the details followed over time, by their column in the cleaned table
DETAILS = {"city": "city", "email": "email_masked", "phone": "phone_masked"}


def customer_history(cleaned: DataFrame) -> DataFrame:
    """The city and masked contacts of every customer with the periods in which they
    held. A day's value is its most frequent one, the first by code point on a tie. A
    value holds until the day before another one; the latest has no end.

    Rows are counted per day before they are put in order, so an account that
    everybody shares costs one row per calendar day."""
    day = F.to_date("transaction_date").alias("day")
    details = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(c).alias("value")) for name, c in DETAILS.items()])
    dated = cleaned.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    counts = (
        dated.select("customer_id", day, F.inline(details))
        .where(F.col("value").isNotNull())
        .groupBy("customer_id", "attribute", "day", "value").agg((-F.count(F.lit(1))).alias("rarity"))
    )
    daily = counts.groupBy("customer_id", "attribute", "day").agg(F.min(F.struct("rarity", "value"))["value"].alias("value"))
    in_time = Window.partitionBy("customer_id", "attribute").orderBy("day")
    starts = daily.withColumn("before", F.lag("value").over(in_time)).where(~F.col("value").eqNullSafe(F.col("before")))
    return starts.select(
        "customer_id", "attribute", "value", F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(in_time), 1).alias("valid_to"),
    )


def repurchase_curve(cleaned: DataFrame) -> DataFrame:
    """The share of customers who have bought again after each number of days since
    their first purchase. Customers who may still return count as waiting for as long
    as they have been seen to wait (Kaplan-Meier estimate).

    Only days on which someone returned have a row. A customer brings at most one
    value per calendar day, and the curve one row per length of wait."""
    ensure_checkpoint_dir(cleaned.sparkSession)
    dated = cleaned.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    days = F.sort_array(F.collect_set(F.to_date("transaction_date")))
    buyers = dated.groupBy("customer_id").agg(days.alias("on")).select(
        F.get("on", F.lit(0)).alias("first"), F.get("on", F.lit(1)).alias("second"), F.array_max("on").alias("last")
    ).checkpoint()
    until = F.coalesce("second", buyers.agg(F.max("last").alias("last")).scalar())
    waits = buyers.groupBy(F.date_diff(until, "first").alias("days")).agg(
        F.count(F.lit(1)).alias("waits"), F.count("second").alias("bought")
    )
    at_least = Window.orderBy(F.col("days").desc())
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.lit(1.0) - F.col("bought") / F.col("waiting")
    returned = waits.withColumn("waiting", F.sum("waits").over(at_least)).where("bought > 0")
    return returned.select("days", "waiting", "bought", (1 - F.product(left).over(so_far)).alias("share")).orderBy("days")


def customer_identities(rows: DataFrame) -> DataFrame:
    """The person behind every customer account: accounts that share an email or a phone
    belong together, also through others. ``person_id`` is the person's smallest
    customer id and ``accounts`` their number of accounts.

    Case and outer white space do not matter, nor does the ``.0`` of a phone stored as
    a number. Missing contacts link nobody. Only digests of contacts are stored."""
    ensure_checkpoint_dir(rows.sparkSession)
    email = F.lower(strip_whitespace(F.col("email")))
    phone = F.regexp_replace(strip_whitespace(F.col("phone")), r"\.0\z", "")
    digests = [F.when(c != "", F.unhex(F.sha2(F.concat(F.lit(kind), c), 256))) for kind, c in (("email:", email), ("phone:", phone))]
    known = rows.where(F.col("customer_id").isNotNull())
    used = known.select("customer_id", F.explode(F.array(*digests)).alias("contact")).distinct().checkpoint()

    contacts = used.where(F.col("contact").isNotNull())
    shared = contacts.groupBy("contact").agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("last")).where("a < last")
    links = join_dealt(contacts, shared.drop("last"), "contact").where("customer_id > a").select("a", F.col("customer_id").alias("b"))
    people = connected_components(links).toDF("customer_id", "person_id").checkpoint()
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return used.select("customer_id").distinct().join(join_dealt(people, sizes, "person_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id"), F.coalesce("accounts", F.lit(1)).alias("accounts")
    )
