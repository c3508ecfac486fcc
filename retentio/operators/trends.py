"""Satisfaction over time: monthly headline figures and shifts around interactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio import config
from retentio.functions.columns import is_pre_churn, normalize_stage, utc_day, utc_month

PROMOTER_FROM = 9.0
DETRACTOR_TO = 6.0


def _percent(cond: Column, among: Column) -> Column:
    """Percent of the rows in `among` where cond holds; null without such rows."""
    return F.avg(F.when(among, cond.cast("double"))) * F.lit(100.0)


def executive_kpi_trend(responses: DataFrame) -> DataFrame:
    """Net promoter score and positive CSAT share per month, with the change in points.

    A change needs figures in two months that follow each other; it is null across a gap.
    """
    score, stage = F.col("Score"), F.col("Etapa")
    nps, csat = F.col("Tipo_Metrica") == config.NPS, F.col("Tipo_Metrica") == config.CSAT
    positive = score >= config.CSAT_POSITIVE_FROM
    rows = responses.filter(score.isNotNull() & (nps | csat) & F.col("Marca_Temporal").isNotNull())
    monthly = rows.groupBy(utc_month("Marca_Temporal").alias("month")).agg(
        (_percent(score >= PROMOTER_FROM, nps) - _percent(score <= DETRACTOR_TO, nps)).alias("nps"),
        _percent(positive, csat & (stage == "Comercializacion")).alias("csat_come"),
        _percent(positive, csat & (stage == config.INCIDENT_STAGE)).alias("csat_inci"))
    # One row per calendar month, so a window over all of them stays small.
    earlier = Window.orderBy("month")
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    follows = number == F.lag(number).over(earlier) + 1
    columns = []
    for c in ("nps", "csat_come", "csat_inci"):
        columns += [F.col(c), F.when(follows, F.col(c) - F.lag(c).over(earlier)).alias(f"{c}_change")]
    return monthly.select("month", *columns)


def nps_shift_after_interactions(interacciones: DataFrame, responses: DataFrame) -> DataFrame:
    """Per interaction stage, mean NPS answer just before and just after each interaction.

    Answers and interactions of a customer are put in time order day by day,
    and the last and next answers of other days are carried over from a table
    with one row per customer and day. No task holds more than one customer's day,
    so an account with a large share of all rows is spread over many tasks.
    """
    stage = normalize_stage(F.col("Tipo_Interaccion"))
    timed = F.col("N_Cliente").isNotNull() & F.col("Marca_Temporal").isNotNull()
    at = F.col("Marca_Temporal").alias("at")
    contacts = interacciones.filter(timed & is_pre_churn(stage)).select(
        "N_Cliente", at, stage.alias("stage"), F.lit(None).cast("long").alias("seq"), F.lit(None).cast("double").alias("score"))
    answers = responses.filter(
        timed & F.col("pre_churn") & (F.col("Tipo_Metrica") == config.NPS) & F.col("Score").isNotNull()).select(
        "N_Cliente", at, F.lit(None).cast("string").alias("stage"), F.col("row_seq").alias("seq"), F.col("Score").alias("score"))
    events = contacts.unionByName(answers).withColumn("day", utc_day("at"))

    # An answer given at the very time of an interaction comes after it.
    answered = F.col("stage").isNull()
    day = Window.partitionBy("N_Cliente", "day")
    until_now = (Window.unboundedPreceding, Window.currentRow)
    forward = day.orderBy(F.col("at"), answered, F.col("seq")).rowsBetween(*until_now)
    backward = day.orderBy(F.col("at").desc(), answered.desc(), F.col("seq").desc()).rowsBetween(*until_now)
    compared = (events.withColumn("before", F.last("score", ignorenulls=True).over(forward))
                .withColumn("after", F.last("score", ignorenulls=True).over(backward))
                .filter(~answered))

    order = F.when(answered, F.struct("at", "seq"))
    days = events.groupBy("N_Cliente", "day").agg(F.min_by("score", order).alias("first"), F.max_by("score", order).alias("last"))
    other_days = (Window.unboundedPreceding, -1)
    customer = Window.partitionBy("N_Cliente")
    carried = days.select(
        "N_Cliente", "day",
        F.last("last", ignorenulls=True).over(customer.orderBy("day").rowsBetween(*other_days)).alias("day_before"),
        F.last("first", ignorenulls=True).over(customer.orderBy(F.col("day").desc()).rowsBetween(*other_days)).alias("day_after"))

    before, after = F.coalesce("before", "day_before"), F.coalesce("after", "day_after")
    both = before.isNotNull() & after.isNotNull()
    found = compared.join(carried, ["N_Cliente", "day"]).groupBy("stage").agg(
        F.count(F.lit(1)).alias("n_interactions"), F.count(F.when(both, 1)).alias("n_compared"),
        F.avg(F.when(both, before)).alias("mean_before"), F.avg(F.when(both, after)).alias("mean_after"),
        F.avg(F.when(both, after - before)).alias("mean_change"))
    stages = interacciones.sparkSession.createDataFrame([(s,) for s in config.PRE_CHURN_STAGES], "stage string")
    return stages.join(found, "stage", "left").fillna(0, ["n_interactions", "n_compared"])


def journey_transitions(interacciones: DataFrame) -> DataFrame:
    """How often each stage is followed by each other one in a customer's history, and how soon.

    An interaction logged twice counts once. The next one is looked up within the customer's
    day first, and then on the customer's next day with any, so that no task holds a large account's whole history.
    """
    others = [c for c in interacciones.columns if c != "row_seq"]
    rows = interacciones.groupBy(*others).agg(F.min("row_seq").alias("row_seq"))
    events = rows.filter(F.col("N_Cliente").isNotNull() & F.col("Marca_Temporal").isNotNull()).select(
        "N_Cliente", F.col("Marca_Temporal").alias("at"), "row_seq", normalize_stage(F.col("Tipo_Interaccion")).alias("stage"))
    events = events.filter(F.col("stage").isin(*config.ALL_STAGES)).withColumn("day", utc_day("at"))
    event, order = F.struct("at", "stage"), F.struct("at", "row_seq")
    followed = events.withColumn("next", F.lead(event).over(Window.partitionBy("N_Cliente", "day").orderBy("at", "row_seq")))
    days = events.groupBy("N_Cliente", "day").agg(F.min_by(event, order).alias("first"))
    later = days.select("N_Cliente", "day", F.lead("first").over(Window.partitionBy("N_Cliente").orderBy("day")).alias("later"))
    found = followed.join(later, ["N_Cliente", "day"]).withColumn("next", F.coalesce("next", "later"))
    hours = (F.unix_micros("next.at") - F.unix_micros("at")) / F.lit(3.6e9)
    pairs = found.groupBy("stage", F.coalesce("next.stage", F.lit(config.NO_NEXT_STAGE)).alias("next_stage")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(hours).alias("mean_hours"))
    # At most one row for each pair of stages.
    share = F.col("n") * F.lit(100.0) / F.sum("n").over(Window.partitionBy("stage"))
    return pairs.select("stage", "next_stage", "n", share.alias("share"), "mean_hours")


def low_csat_churn_ratio(customers: DataFrame, csat: DataFrame) -> DataFrame:
    """How many times likelier customers with few positive CSAT answers are to have churned; those without any answer are left out."""
    low, churned = F.col("CSAT_PctPos") < config.LOW_CSAT_PERCENT, F.col("Churn") * F.lit(100.0)
    known = csat.filter(F.col("CSAT_PctPos").isNotNull()).select("N_Cliente", "CSAT_PctPos")
    out = customers.join(known, "N_Cliente").agg(
        F.count(F.when(low, 1)).alias("n_low"), F.count(F.when(~low, 1)).alias("n_other"),
        F.avg(F.when(low, churned)).alias("churn_low"), F.avg(F.when(~low, churned)).alias("churn_other"))
    return out.withColumn("ratio", F.when(F.col("churn_other") > 0, F.col("churn_low") / F.col("churn_other")))
