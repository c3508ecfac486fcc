"""Running totals of the answers, by question, day and journey stage.

An answer belongs to the stage of its survey, and the survey's row may come later
or change. The stream therefore keeps the stage of each survey and the answers received. When
a stage changes, the survey's earlier answers are taken out of the old
stage's totals and added to the new one's; a new answer is just added. Each batch is a few
joins over all of its rows, and earlier answers are only read for surveys that moved.

Questions are looked up when a report is read, so a corrected metric moves no totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retentio import config
from retentio.functions.columns import normalize_stage, to_number, utc_day
from retentio.operators.responses import question_metric_lookup
from retentio.session import bounded_broadcast, scratch_dir
from retentio.sources import tables as src
from retentio.sources.conform import conform
from retentio.streaming.changelog import changes, current, latest, write_changes
from retentio.streaming.refresh import table_stream

KEYS = ["question", "day", "stage"]
SUMS = ["n_rows", "n_scores", "total"]
# Stands for the day of answers without a time.
NO_DAY = -2 ** 31


def _before(spark: SparkSession, log: str, batch_id: int, keys: list[str]) -> DataFrame | None:
    """A log's table before this batch, without what an earlier attempt at the batch wrote."""
    rows = changes(spark, log) if batch_id else None
    return latest(rows.where(F.col("batch") < batch_id), keys).drop("batch") if rows is not None else None


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS))


def _counted(answers: DataFrame, stages: DataFrame) -> DataFrame:
    """The totals of answers at stages (ID_Encuesta, stage, sign); a sign of -1 takes them out."""
    sign, known = F.col("sign"), F.col("score").isNotNull()
    return _summed(answers.join(stages.where("stage IS NOT NULL"), "ID_Encuesta").select(
        *KEYS, sign.alias("n_rows"), F.when(known, sign).otherwise(0).alias("n_scores"), F.when(known, sign * F.col("score")).otherwise(0.0).alias("total")))


def _surveys_now(sent: DataFrame, before: DataFrame | None) -> DataFrame:
    """ID_Encuesta, row_seq, stage of the surveys sent, by their last row so far, and the stage they had (was)."""
    last = sent.groupBy("ID_Encuesta").agg(F.max(F.struct("row_seq", "stage")).alias("last"))
    if before is None:
        return last.select("ID_Encuesta", "last.*", F.lit(None).cast("string").alias("was"))
    old = before.select("ID_Encuesta", F.struct("row_seq", "stage").alias("old"))
    now = F.greatest("last", "old")
    return last.join(old, "ID_Encuesta", "left").select("ID_Encuesta", now["row_seq"].alias("row_seq"), now["stage"].alias("stage"), F.col("old.stage").alias("was"))


def answer_totals_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                         available_now: bool = False, every: str = "30 seconds") -> StreamingQuery:
    """Keeps `<out>/totals` (a change log of question, day, stage and sums) in line with the answer and survey sheets.

    `<out>/answers` and `<out>/surveys` hold what later batches need to know. The answers
    must name their survey and question; those without either never count.
    """
    def sheet(table: str) -> DataFrame:
        return conform(table_stream(spark, root, table), table)

    # Surveys and answers are each picked out of the whole batch, so their texts and times are only read after that.
    answers = sheet("Respuestas").where("ID_Encuesta IS NOT NULL AND ID_Pregunta IS NOT NULL").select(
        "ID_Encuesta", "row_seq", F.lit(False).alias("is_survey"), F.col("ID_Pregunta").alias("question"),
        F.col("Marca_Temporal").alias("at"), F.col("Respuesta").alias("text"))
    surveys = sheet("Encuestas").where("ID_Encuesta IS NOT NULL").select(
        "ID_Encuesta", "row_seq", F.lit(True).alias("is_survey"), F.lit(None).cast("long").alias("question"),
        F.lit(None).cast("timestamp").alias("at"), F.col("Etapa").alias("text"))
    day = F.coalesce(F.datediff(utc_day("at"), F.lit("1970-01-01").cast("date")), F.lit(NO_DAY))

    def process(batch: DataFrame, batch_id: int) -> None:
        def stored(rows: DataFrame, name: str, keys: list[str]) -> DataFrame:
            write_changes(rows, f"{out}/{name}", batch_id, keys)
            return spark.read.schema(rows.schema).parquet(f"{out}/{name}/batch={batch_id:012d}")

        known = _before(spark, f"{out}/surveys", batch_id, ["ID_Encuesta"])
        new = stored(batch.where("NOT is_survey").select(
            "ID_Encuesta", "question", day.alias("day"), to_number(F.col("text")).alias("score")), "answers", [])
        sent = stored(_surveys_now(batch.where("is_survey").withColumn("stage", normalize_stage(F.col("text"))), known), "surveys", ["ID_Encuesta"])
        plus = F.lit(1).cast("long").alias("sign")
        stages = sent.select("ID_Encuesta", "stage")
        if known is not None:
            stages = stages.union(known.join(sent, "ID_Encuesta", "left_anti").select("ID_Encuesta", "stage"))
        changed = _counted(new, stages.select("*", plus))
        earlier = _before(spark, f"{out}/answers", batch_id, [])
        moved = sent.where("NOT stage <=> was")
        if earlier is not None and not moved.isEmpty():
            sides = moved.select("ID_Encuesta", "stage", plus).union(moved.select("ID_Encuesta", "was", -plus))
            changed = changed.union(_counted(earlier, sides))
        changed = held = _summed(changed).persist()
        try:
            before = _before(spark, f"{out}/totals", batch_id, KEYS)
            if before is not None:
                changed = changed.unionByName(before.join(changed.select(KEYS), KEYS, "left_semi").select(*KEYS, *SUMS))
            write_changes(_summed(changed), f"{out}/totals", batch_id, KEYS)
        finally:
            held.unpersist()

    writer = answers.union(surveys).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()


def means(totals: DataFrame, questions: DataFrame, by: list[str]) -> DataFrame:
    """Answers, scores and mean score by metric and the given columns, over the stages before churn."""
    metrics = question_metric_lookup(questions).select(F.col("ID_Pregunta").alias("question"), F.col("counts_as").alias("metric")).where("metric IS NOT NULL")
    sums = totals.where(F.col("stage").isin(*config.PRE_CHURN_STAGES)).join(bounded_broadcast(metrics), "question").groupBy(*by, "metric").agg(
        *(F.sum(c).alias(c) for c in SUMS))
    mean = F.when(F.col("n_scores") > 0, F.col("total") / F.col("n_scores"))
    return sums.where("n_rows > 0").select(*by, "metric", "n_rows", "n_scores", mean.alias("mean_score"))


def _totals(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame]:
    answer_totals_stream(spark, root, out, f"{out}/_checkpoint", available_now=True).awaitTermination()
    return current(spark, f"{out}/totals", KEYS), src.read_table(spark, root, "Preguntas")


def streaming_stage_score_means(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer counts and mean scores per pre-churn stage and metric, current after each batch."""
    totals, questions = _totals(spark, root, out or scratch_dir(spark, "stage-means"))
    return means(totals, questions, ["stage"]).withColumnRenamed("stage", "Etapa")


def streaming_daily_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily NPS and CSAT volume and mean by answer time.

    Late answers count in their own day, and answers whose survey arrives later are counted then.
    """
    totals, questions = _totals(spark, root, out or scratch_dir(spark, "daily-scores"))
    found = means(totals.where(F.col("day") != NO_DAY), questions, ["day"])
    return found.withColumn("day", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")))
