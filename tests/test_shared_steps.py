"""Steps that many jobs share run once, and in methods that the JVM compiles."""

from __future__ import annotations
from quire.plans import clustering
from quire.plans.data import StudyData


def reads_submissions(df) -> bool:
    return any("responses.parquet" in path for path in df.inputFiles())


def test_traits_are_read_from_the_submissions_once(spark, small):
    t = clustering.TraitData(spark, small)
    assert reads_submissions(t.oriented)
    assert not reads_submissions(t.imputed)


def test_cluster_profiles_do_not_read_the_submissions_again(spark, small):
    t = clustering.Segmentation(spark, small).t
    labels = t.written.selectExpr("study_id", "submission_id", "1 as cluster")
    assert not reads_submissions(t.profile_rows(labels))


def test_wide_steps_become_methods_that_the_jvm_compiles(spark, small):
    name = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.set(name, "65535")
    StudyData(spark, small)
    assert spark.conf.get(name) == "8000"
    spark.conf.set(name, "4000")
    StudyData(spark, small)
    assert spark.conf.get(name) == "4000"
    spark.conf.set(name, "8000")
