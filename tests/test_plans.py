"""Physical plans: cleaning stays in the JVM and scans read only used columns."""

from topicloom.plans import corpus_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python_udf(spark, tiny):
    p = _plan(corpus_jobs.clean_corpus_text(spark, tiny))
    assert "EvalPython" not in p and "ArrowEvalPython" not in p


def test_scans_are_pruned(spark, tiny):
    p = _plan(corpus_jobs.union_sources(spark, tiny))
    assert "link" not in p and "published_at" not in p
    assert "BroadcastHashJoin" in p
