"""On-demand refresh: atomic publishing, reruns and failed validation."""

import datetime as dt
import os

import pytest

from helpers import assert_same_rows
from retentio.plans.saved_model import restore
from retentio.plans.scoring import ChurnRun
from retentio.sources.tables import SourceCheckError, load_tables
from retentio.streaming import refresh


def test_refresh_publishes_complete_runs(spark, sf0001, tmp_dir):
    out = f"{tmp_dir}/out"
    first = refresh.refresh_now(spark, sf0001, out, run_ts=dt.datetime(2027, 1, 9, 8, 0, 0))
    first_id = refresh.latest_run(spark, out)
    second = refresh.refresh_now(spark, sf0001, out, run_ts=dt.datetime(2027, 1, 9, 9, 0, 0))
    second_id = refresh.latest_run(spark, out)
    assert second_id > first_id
    assert_same_rows([r.asDict() for r in first.collect()], [r.asDict() for r in second.collect()], ["row_seq"])
    for name in refresh.OUTPUTS:
        assert refresh.read_output(spark, out, name).count() > 0
    digest = refresh.read_output(spark, out, "digest").first()
    assert digest["run_date"] == "09/01/2027"
    alerts = refresh.read_output(spark, out, "alerts")
    assert alerts.count() == first.filter("Nivel_Riesgo in ('CRÍTICO', 'ALTO')").count()


def test_published_model_scores_without_a_new_fit(spark, sf0001, tmp_dir):
    published = refresh.refresh_now(spark, sf0001, tmp_dir)
    learned = restore(lambda name: refresh.read_output(spark, tmp_dir, name))
    scored = learned.score(refresh.read_output(spark, tmp_dir, "features")).select("row_seq", "Prob_Churn", "Nivel_Riesgo")
    want = published.select(*scored.columns)
    assert_same_rows([r.asDict() for r in scored.collect()], [r.asDict() for r in want.collect()], ["row_seq"])


def test_a_set_number_of_runs_stays(spark, sf0001, tmp_dir):
    run = ChurnRun(spark, load_tables(spark, sf0001), steps={1: 2, 2: 2, 3: 2})
    day = lambda n: dt.datetime(2027, 1, n)
    refresh.publish_run(run, tmp_dir, "from-before", day(1))
    # As if another session had published the first one.
    refresh._PUBLISHED.pop(tmp_dir)
    being_read = None
    for n in (2, 3, 5, 4):
        refresh.publish_run(run, tmp_dir, f"run-{n}", day(n), keep=2)
        being_read = being_read or refresh.read_output(spark, tmp_dir, "scores")
        if n == 3:
            assert being_read.count() == run.scored.count()
    for name in refresh.OUTPUTS:
        assert sorted(os.listdir(f"{tmp_dir}/{name}")) == ["run=from-before", "run=run-4", "run=run-5"]
    assert refresh.latest_run(spark, tmp_dir) == "run-5"


def test_failed_validation_writes_nothing(spark, sf0001, tmp_dir):
    src_dir = f"{tmp_dir}/src"
    for t in ("clientes", "interacciones", "encuestas", "respuestas"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{src_dir}/{t}.parquet")
    out = f"{tmp_dir}/out"
    with pytest.raises(SourceCheckError):
        refresh.refresh_now(spark, src_dir, out)
    assert not os.path.exists(out)
    assert refresh.latest_run(spark, out) is None
