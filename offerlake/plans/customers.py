"""Customer-level metrics: activity per member, segments, cohorts and profiles.

Events are reduced to one row per customer_id first (Spark combines these
counts map-side, so a shared card with a large share of all rows costs no
more than any other key), and only then joined with the member dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions import parsing as P
from offerlake.functions.measures import (
    COMPLETED,
    RECEIVED,
    STUDY_START,
    TRANSACTION,
    age_group,
    band_by_edges,
    completion_rate,
    count_label,
    money_sum,
    share,
)
from offerlake.operators.cleaning import sql_double, with_clean_tables

INCOME_EDGES = (50000, 75000, 100000)
HOURS_PER_WEEK = 168
SPEND_EDGES = (25, 50, 100, 200)


def _zero_money():
    return F.lit(0).cast("decimal(18,2)")


def customer_activity(clean_events: DataFrame) -> DataFrame:
    """Per non-null customer_id: receipts, completions, transactions, spend,
    rewards, and first and last readable event time."""
    t = P.read_time("time")
    return (
        clean_events.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count_label("event", RECEIVED).alias("offers_received"),
            count_label("event", COMPLETED).alias("offers_completed"),
            F.count("amount").alias("transactions"),
            money_sum("amount").alias("total_spend"),
            F.sum(F.when(F.col("event") == COMPLETED, F.col("reward"))).cast("bigint").alias("rewards"),
            F.min(t).alias("first_event_time"),
            F.max(t).alias("last_event_time"),
        )
    )


def customer_metrics(clean_members: DataFrame, clean_events: DataFrame) -> DataFrame:
    """One row per valid customer: receipts, completions, rate, transactions, spend and rewards."""
    activity = customer_activity(clean_events)
    return (
        clean_members.select("customer_id")
        .join(activity, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("offers_received", F.lit(0)).alias("offers_received"),
            F.coalesce("offers_completed", F.lit(0)).alias("offers_completed"),
            completion_rate("offers_completed", "offers_received").alias("completion_rate"),
            F.coalesce("transactions", F.lit(0)).alias("transactions"),
            F.coalesce("total_spend", _zero_money()).alias("total_spend"),
            F.coalesce("rewards", F.lit(0)).cast("bigint").alias("rewards"),
        )
    )


def customer_segments(
    clean_members: DataFrame,
    clean_events: DataFrame,
    income_edges: Sequence[float] = INCOME_EDGES,
    spend_edges: Sequence[float] = SPEND_EDGES,
) -> DataFrame:
    """Customers, spend and completion rate per income band and spend band."""
    metrics = customer_metrics(clean_members, clean_events)
    banded = metrics.join(clean_members.select("customer_id", "income"), "customer_id").select(
        band_by_edges("income", income_edges).cast("int").alias("income_band"),
        band_by_edges("total_spend", spend_edges).cast("int").alias("spend_band"),
        "total_spend",
        "offers_received",
        "offers_completed",
    )
    return (
        banded.groupBy("income_band", "spend_band")
        .agg(
            F.count("*").alias("customers"),
            F.sum("total_spend").cast("decimal(18,2)").alias("total_spend"),
            F.sum("offers_completed").alias("_c"),
            F.sum("offers_received").alias("_r"),
        )
        .withColumn("completion_rate", completion_rate("_c", "_r"))
        .drop("_c", "_r")
    )


def customer_profile_wide(clean_members: DataFrame, clean_events: DataFrame) -> DataFrame:
    """One wide row per valid customer: attributes, age band, activity, spend and tenure."""
    activity = customer_activity(clean_events)
    return clean_members.join(activity, "customer_id", "left").select(
        "customer_id",
        "gender",
        "age",
        age_group("age").alias("age_group"),
        "income",
        "became_member_on",
        F.coalesce("offers_received", F.lit(0)).alias("offers_received"),
        F.coalesce("offers_completed", F.lit(0)).alias("offers_completed"),
        F.coalesce("transactions", F.lit(0)).alias("transactions"),
        F.coalesce("total_spend", _zero_money()).alias("total_spend"),
        "first_event_time",
        "last_event_time",
        F.datediff(F.to_date(F.lit(STUDY_START)), F.col("became_member_on")).alias("member_days"),
    )


def recipient_flags(clean_events: DataFrame) -> DataFrame:
    """Per customer who received an offer: whether they ever completed one."""
    return (
        clean_events.where(F.col("customer_id").isNotNull() & F.col("event").isin(RECEIVED, COMPLETED))
        .groupBy("customer_id")
        .agg(
            F.bool_or(F.col("event") == RECEIVED).alias("received"),
            F.bool_or(F.col("event") == COMPLETED).alias("completed"),
        )
        .where(F.col("received"))
    )


def completer_age_distribution(clean_members: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Per age band: recipients who completed an offer and recipients who never did."""
    flags = recipient_flags(clean_events)
    return (
        clean_members.select("customer_id", age_group("age").alias("age_group"))
        .join(flags, "customer_id")
        .groupBy("age_group")
        .agg(F.count_if(F.col("completed")).alias("completers"), F.count_if(~F.col("completed")).alias("non_completers"))
        .withColumn("completer_share", share("completers", F.col("completers") + F.col("non_completers")))
    )


def _received_completed_per_customer(clean_events: DataFrame) -> DataFrame:
    return (
        clean_events.where(F.col("customer_id").isNotNull() & F.col("event").isin(RECEIVED, COMPLETED))
        .groupBy("customer_id")
        .agg(count_label("event", RECEIVED).alias("received"), count_label("event", COMPLETED).alias("completed"))
    )


def income_analysis(clean_members: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Receipts, completions, mean income and completion rate per 10,000 income band."""
    per_customer = _received_completed_per_customer(clean_events)
    income = F.col("income")
    known = income.isNotNull() & ~F.isnan(income)
    n = F.col("received") + F.col("completed")
    return (
        clean_members.select("customer_id", "income")
        .join(per_customer, "customer_id")
        .withColumn("income_band", F.when(known, (F.floor(income / 10000) * 10000).cast("bigint")))
        .groupBy("income_band")
        .agg(
            F.sum("received").cast("bigint").alias("offers_received"),
            F.sum("completed").cast("bigint").alias("offers_completed"),
            F.try_divide(F.sum(F.when(known, income * n)), F.sum(F.when(known, n)).cast("double")).alias("avg_income"),
        )
        .withColumn("completion_rate", completion_rate("offers_completed", "offers_received"))
    )


def demographic_completion_rollup(clean_members: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Completion counts and rates by gender and age band with subtotals and a total.

    level is 'gender_age', 'gender', 'age' or 'all'; columns not grouped on are null.
    """
    per_customer = _received_completed_per_customer(clean_events)
    rows = clean_members.select("customer_id", "gender", age_group("age").alias("age_group")).join(
        per_customer, "customer_id"
    )
    gid = F.grouping_id("gender", "age_group")
    return (
        rows.cube("gender", "age_group")
        .agg(
            F.sum("received").cast("bigint").alias("offers_received"),
            F.sum("completed").cast("bigint").alias("offers_completed"),
            gid.alias("_gid"),
        )
        .select(
            F.when(F.col("_gid") == 0, "gender_age")
            .when(F.col("_gid") == 1, "gender")
            .when(F.col("_gid") == 2, "age")
            .otherwise("all")
            .alias("level"),
            "gender",
            "age_group",
            "offers_received",
            "offers_completed",
            completion_rate("offers_completed", "offers_received").alias("completion_rate"),
        )
    )


def membership_cohorts(clean_members: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Offer response per membership start year (a null date forms a null cohort)."""
    per_customer = _received_completed_per_customer(clean_events)
    return (
        clean_members.select("customer_id", F.year("became_member_on").alias("cohort_year"))
        .join(per_customer, "customer_id", "left")
        .groupBy("cohort_year")
        .agg(
            F.count("*").alias("members"),
            F.count_if(F.col("received") > 0).alias("recipients"),
            F.coalesce(F.sum("received"), F.lit(0)).cast("bigint").alias("offers_received"),
            F.coalesce(F.sum("completed"), F.lit(0)).cast("bigint").alias("offers_completed"),
        )
        .withColumn("completion_rate", completion_rate("offers_completed", "offers_received"))
    )


def member_retention_by_cohort(clean_members: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Per membership start year and study week: members, members active that week, and their share.

    A member is active in a week (floor(hour / 168)) when any cleaned event row
    names them in it. Events are reduced to distinct (customer, week) pairs
    before they meet the members, so a busy card is one row per week.
    """
    weeks = (
        clean_events.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.floor(P.read_time("time") / F.lit(float(HOURS_PER_WEEK))).cast("bigint").alias("week"))
        .where(F.col("week").isNotNull())
        .distinct()
    )
    cohorts = clean_members.select("customer_id", F.year("became_member_on").alias("cohort_year"))
    sizes = cohorts.groupBy("cohort_year").agg(F.count("*").alias("members"))
    active = cohorts.join(weeks, "customer_id").groupBy("cohort_year", "week").agg(F.count("*").alias("active_members"))
    return active.join(sizes, active["cohort_year"].eqNullSafe(sizes["cohort_year"])).select(
        active["cohort_year"],
        "week",
        "members",
        "active_members",
        share("active_members", "members").alias("active_share"),
    )


def membership_growth(clean_members: DataFrame) -> DataFrame:
    """New and cumulative members per calendar month of joining.

    The running total is a window over the monthly table, which has one row
    per month and so stays small at any scale.
    """
    monthly = (
        clean_members.where(F.col("became_member_on").isNotNull())
        .groupBy(F.trunc("became_member_on", "month").alias("month"))
        .agg(F.count("*").alias("new_members"))
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_members", F.sum("new_members").over(running)).orderBy("month")


def top_spenders(clean_events: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the largest total spend, ties by customer_id; ranks 1 to k.

    orderBy + limit plans as a per-partition top-k followed by a merge, so only
    k rows per partition ever move.
    """
    spend = (
        clean_events.where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
        .groupBy("customer_id")
        .agg(money_sum("amount").alias("total_spend"), F.count("*").alias("transactions"))
    )
    order = [F.col("total_spend").desc(), F.col("customer_id").asc()]
    top = spend.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "customer_id", "total_spend", "transactions"
    )


def inter_purchase_gaps(clean_events: DataFrame) -> DataFrame:
    """Per customer with two or more purchases: count, span and mean hours between purchases."""
    t = P.read_time("time")
    purchases = clean_events.where(
        (F.col("event") == TRANSACTION) & F.col("customer_id").isNotNull() & F.col("amount").isNotNull()
    ).select("customer_id", t.alias("t"))
    return (
        purchases.where(F.col("t").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").alias("purchases"), (F.max("t") - F.min("t")).alias("span_hours"))
        .where(F.col("purchases") >= 2)
        .withColumn("mean_gap_hours", F.col("span_hours") / (F.col("purchases") - 1).cast("double"))
    )


# DuckDB statements of the queries above, used to test them.

_AGE_BAND = """CASE WHEN age < 20 THEN 'Under 20' WHEN age < 30 THEN '20-29' WHEN age < 40 THEN '30-39'
     WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59' WHEN age < 70 THEN '60-69' ELSE '70+' END"""


def _rate(c: str, r: str) -> str:
    return f"TRY_CAST(CAST({c} AS DOUBLE) / nullif({r}, 0) * 100 AS DECIMAL(5,2))"


_ACTIVITY = f"""
SELECT customer_id,
       count(*) FILTER (WHERE event = 'offer received') AS r,
       count(*) FILTER (WHERE event = 'offer completed') AS c,
       count(amount) AS tx,
       sum(TRY_CAST(amount AS DECIMAL(18,2))) AS spend,
       sum(reward) FILTER (WHERE event = 'offer completed') AS rw,
       min({sql_double('time')}) AS t0, max({sql_double('time')}) AS t1
FROM clean_offer_events WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_METRICS_SQL = with_clean_tables(f"""
SELECT m.customer_id, coalesce(r, 0) AS offers_received, coalesce(c, 0) AS offers_completed,
       {_rate('coalesce(c, 0)', 'coalesce(r, 0)')} AS completion_rate,
       coalesce(tx, 0) AS transactions, CAST(coalesce(spend, 0) AS DECIMAL(18,2)) AS total_spend,
       CAST(coalesce(rw, 0) AS BIGINT) AS rewards
FROM clean_members m LEFT JOIN ({_ACTIVITY}) a USING (customer_id)
""")

CUSTOMER_SEGMENTS_SQL = with_clean_tables(f"""
, metrics AS (
  SELECT m.customer_id, m.income, coalesce(r, 0) AS r, coalesce(c, 0) AS c,
         CAST(coalesce(spend, 0) AS DECIMAL(18,2)) AS spend
  FROM clean_members m LEFT JOIN ({_ACTIVITY}) a USING (customer_id)
)
SELECT CAST(CASE WHEN income IS NULL OR isnan(income) THEN NULL WHEN income >= 100000 THEN 100000
            WHEN income >= 75000 THEN 75000 WHEN income >= 50000 THEN 50000 ELSE 0 END AS INTEGER) AS income_band,
       CAST(CASE WHEN spend >= 200 THEN 200 WHEN spend >= 100 THEN 100 WHEN spend >= 50 THEN 50
            WHEN spend >= 25 THEN 25 ELSE 0 END AS INTEGER) AS spend_band,
       count(*) AS customers, CAST(sum(spend) AS DECIMAL(18,2)) AS total_spend,
       {_rate('sum(c)', 'sum(r)')} AS completion_rate
FROM metrics GROUP BY 1, 2
""")

CUSTOMER_PROFILE_WIDE_SQL = with_clean_tables(f"""
SELECT m.customer_id, gender, age, {_AGE_BAND} AS age_group, income, became_member_on,
       coalesce(r, 0) AS offers_received, coalesce(c, 0) AS offers_completed, coalesce(tx, 0) AS transactions,
       CAST(coalesce(spend, 0) AS DECIMAL(18,2)) AS total_spend,
       t0 AS first_event_time, t1 AS last_event_time,
       CAST(DATE '2026-11-02' - became_member_on AS INTEGER) AS member_days
FROM clean_members m LEFT JOIN ({_ACTIVITY}) a USING (customer_id)
""")

_JOINED = """
SELECT m.customer_id, m.gender, m.age, m.income, e.event
FROM clean_members m
JOIN (SELECT * FROM clean_offer_events WHERE event IN ('offer received', 'offer completed')) e USING (customer_id)
"""

COMPLETER_AGE_DISTRIBUTION_SQL = with_clean_tables(f"""
, flags AS (
  SELECT customer_id, bool_or(event = 'offer completed') AS done
  FROM clean_offer_events WHERE event IN ('offer received', 'offer completed')
  GROUP BY customer_id HAVING bool_or(event = 'offer received')
)
SELECT {_AGE_BAND} AS age_group, count(*) FILTER (WHERE done) AS completers,
       count(*) FILTER (WHERE NOT done) AS non_completers,
       count(*) FILTER (WHERE done) / count(*) AS completer_share
FROM clean_members JOIN flags USING (customer_id) GROUP BY 1
""")

INCOME_ANALYSIS_SQL = with_clean_tables(f"""
SELECT CASE WHEN income IS NULL OR isnan(income) THEN NULL ELSE CAST(floor(income / 10000) * 10000 AS BIGINT) END AS income_band,
       count(*) FILTER (WHERE event = 'offer received') AS offers_received,
       count(*) FILTER (WHERE event = 'offer completed') AS offers_completed,
       avg(income) FILTER (WHERE NOT isnan(income)) AS avg_income,
       {_rate("count(*) FILTER (WHERE event = 'offer completed')", "count(*) FILTER (WHERE event = 'offer received')")} AS completion_rate
FROM ({_JOINED}) GROUP BY 1
""")

DEMOGRAPHIC_COMPLETION_ROLLUP_SQL = with_clean_tables(f"""
SELECT CASE grouping(gender, age_group) WHEN 0 THEN 'gender_age' WHEN 1 THEN 'gender' WHEN 2 THEN 'age' ELSE 'all' END AS level,
       gender, age_group,
       count(*) FILTER (WHERE event = 'offer received') AS offers_received,
       count(*) FILTER (WHERE event = 'offer completed') AS offers_completed,
       {_rate("count(*) FILTER (WHERE event = 'offer completed')", "count(*) FILTER (WHERE event = 'offer received')")} AS completion_rate
FROM (SELECT *, {_AGE_BAND} AS age_group FROM ({_JOINED}))
GROUP BY CUBE (gender, age_group)
""")

MEMBERSHIP_COHORTS_SQL = with_clean_tables(f"""
SELECT CAST(year(became_member_on) AS INTEGER) AS cohort_year, count(*) AS members,
       count(*) FILTER (WHERE r > 0) AS recipients,
       CAST(coalesce(sum(r), 0) AS BIGINT) AS offers_received, CAST(coalesce(sum(c), 0) AS BIGINT) AS offers_completed,
       {_rate('coalesce(sum(c), 0)', 'coalesce(sum(r), 0)')} AS completion_rate
FROM clean_members m LEFT JOIN ({_ACTIVITY}) a USING (customer_id)
GROUP BY 1
""")

MEMBER_RETENTION_BY_COHORT_SQL = with_clean_tables(f"""
, weeks AS (
  SELECT DISTINCT customer_id, CAST(floor(t / 168) AS BIGINT) AS week
  FROM (SELECT customer_id, {sql_double('time')} AS t FROM clean_offer_events WHERE customer_id IS NOT NULL)
  WHERE t IS NOT NULL
),
cohorts AS (SELECT customer_id, CAST(year(became_member_on) AS INTEGER) AS cohort_year FROM clean_members),
sizes AS (SELECT cohort_year, count(*) AS members FROM cohorts GROUP BY 1)
SELECT c.cohort_year, w.week, s.members, count(*) AS active_members,
       CAST(count(*) AS DOUBLE) / s.members AS active_share
FROM cohorts c JOIN weeks w USING (customer_id) JOIN sizes s ON c.cohort_year IS NOT DISTINCT FROM s.cohort_year
GROUP BY c.cohort_year, w.week, s.members
""")

MEMBERSHIP_GROWTH_SQL = with_clean_tables("""
SELECT month, new_members, CAST(sum(new_members) OVER (ORDER BY month) AS BIGINT) AS cumulative_members
FROM (SELECT CAST(date_trunc('month', became_member_on) AS DATE) AS month, count(*) AS new_members
      FROM clean_members WHERE became_member_on IS NOT NULL GROUP BY 1)
ORDER BY month
""")

TOP_SPENDERS_SQL = with_clean_tables("""
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_spend, transactions
FROM (SELECT customer_id, CAST(sum(TRY_CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_spend,
             count(*) AS transactions
      FROM clean_offer_events WHERE customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY customer_id)
ORDER BY total_spend DESC, customer_id
LIMIT 100
""")

INTER_PURCHASE_GAPS_SQL = with_clean_tables(f"""
SELECT customer_id, count(*) AS purchases, max(t) - min(t) AS span_hours,
       (max(t) - min(t)) / (count(*) - 1) AS mean_gap_hours
FROM (SELECT customer_id, {sql_double('time')} AS t FROM clean_offer_events
      WHERE event = 'transaction' AND customer_id IS NOT NULL AND amount IS NOT NULL)
WHERE t IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
""")
