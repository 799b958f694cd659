"""The company response feed: re-sent copies, latest answers, overdue complaints.

Every per-complaint pick is a grouped ``max_by``/``min_by`` (partial
aggregation before the shuffle on complaint_id), so a complaint with many
events costs one small struct per map task, not a sort of all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicload.functions import micros_between
from civicload.plans.history import with_as_of

COPY_KEY = ["complaint_id", "event_time", "response", "timely", "note"]
EVENT_COLUMNS = ["response_id", "complaint_id", "event_time", "received_at", "response", "timely", "note"]
FINAL_PENDING = ("Acknowledged", "In progress")


def dedup_response_events(responses: DataFrame) -> DataFrame:
    """One row per group of re-sent copies: the copy with the lowest response_id.

    Copies agree on complaint_id, event_time, response, timely and note, with
    NULL equal to NULL (grouping treats NULLs as one value).
    """
    firsts = responses.groupBy(*COPY_KEY).agg(
        F.min_by(F.struct(*EVENT_COLUMNS), F.col("response_id")).alias("__e")
    )
    return firsts.select([F.col(f"__e.{c}").alias(c) for c in EVENT_COLUMNS])


def latest_response_per_complaint(responses: DataFrame) -> DataFrame:
    """Per complaint: the event with the latest event_time (ties to the lowest response_id)."""
    order = F.struct(F.col("event_time"), (-F.col("response_id")).alias("neg_id"))
    return responses.groupBy("complaint_id").agg(
        F.max_by(F.struct("response_id", "event_time", "response", "timely"), order).alias("__l"),
        F.count(F.lit(1)).alias("events"),
    ).select(
        "complaint_id", "__l.response_id", "__l.event_time", "__l.response", "__l.timely",
        F.col("events").cast("bigint"),
    )


def overdue_complaints(responses: DataFrame, as_of=None, days: int = 15) -> DataFrame:
    """Complaints whose latest answer is still pending ``days`` after the first event.

    ``as_of`` defaults to the greatest ``received_at``; only events received by
    then count.
    """
    seen = with_as_of(responses, "received_at", as_of).filter(F.col("received_at") <= F.col("__as_of"))
    order = F.struct(F.col("event_time"), (-F.col("response_id")).alias("neg_id"))
    per = seen.groupBy("complaint_id").agg(
        F.min("event_time").alias("first_event_time"),
        F.max_by(F.struct("event_time", "response"), order).alias("__l"),
        F.first("__as_of").alias("__as_of"),
    )
    open_micros = micros_between("first_event_time", "__as_of")
    return per.filter(
        F.col("__l.response").isin(*FINAL_PENDING) & (open_micros > F.lit(days * 86_400_000_000))
    ).select(
        "complaint_id", "first_event_time",
        F.col("__l.event_time").alias("last_event_time"),
        F.col("__l.response").alias("last_response"),
        F.floor(open_micros / F.lit(86_400_000_000)).cast("int").alias("days_open"),
    )


def time_to_final_answer(responses: DataFrame, current: DataFrame, stored: DataFrame) -> DataFrame:
    """Per product, how many complaints still wait after so many days: ``at_risk, closed, open_share``.

    Complaints are those with a response event, as in ``current`` or else in
    ``stored``, with a product and a date. They close on the day of their first final
    answer, or are open until the day of the last event of all. Open ones count among
    those at risk for as long as they were seen (the Kaplan-Meier estimate).
    """
    final = F.when(~F.col("response").isin(*FINAL_PENDING), F.col("event_time"))
    answered = responses.groupBy("complaint_id").agg(F.to_date(F.min(final)).alias("closed_on"))
    last = responses.select(F.to_date(F.max("event_time"))).scalar()
    known = current.select(F.col("id").cast("bigint").alias("id"), "product", "date_received")
    older = stored.join(known.select(F.col("id").alias("__id")), F.col("id") == F.col("__id"), "left_anti")
    named = known.union(older.select("id", "product", "date_received")).filter("product <> 'nan' and date_received is not null")
    until = F.coalesce("closed_on", last)
    days = named.join(answered, F.col("id") == F.col("complaint_id")).select(
        "product", F.greatest(F.lit(0), F.datediff(until, "date_received")).alias("days"), F.col("closed_on").isNotNull().alias("closed"))
    per_day = days.groupBy("product", "days").agg(F.count("*").alias("n"), F.count_if("closed").alias("closed"))
    rest = Window.partitionBy("product").orderBy(F.desc("days"))
    at_risk = per_day.withColumn("at_risk", F.sum("n").over(rest)).filter("closed > 0")
    so_far = Window.partitionBy("product").orderBy("days")
    return at_risk.select("product", "days", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far).alias("open_share"))


def orphan_responses(responses: DataFrame, *known_ids: DataFrame) -> DataFrame:
    """Events naming a complaint id absent from every ``known_ids`` frame (one ``id`` column each)."""
    out = responses
    for ids in known_ids:
        k = ids.select(F.col("id").cast("bigint").alias("__known")).distinct()
        out = out.join(k, out["complaint_id"] == k["__known"], "left_anti")
    return out.select("response_id", "complaint_id", "event_time", "received_at")
