"""Rows that a job rejects are stored with a reason; none is lost."""

import os

import pytest

from vectorloom.plans import index_jobs, ml_jobs, upload_jobs


def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job,good", [
    (index_jobs.load_sentence_vectors, "is_valid"),
    (ml_jobs.load_flower_samples, "is_valid")])
def test_accepted_and_rejected_rows_make_the_input(spark, scratch, job, good):
    rows = job(spark, small(), rejected=scratch + "/bad")
    bad = spark.read.parquet(scratch + "/bad")
    assert bad.count() > 0 and bad.where("reason is null").count() == 0
    assert rows.where(good).count() + bad.count() == rows.count()


def test_index_build_stores_rejected_rows(spark, scratch):
    index_jobs.build_index(spark, small(), scratch)
    assert spark.read.parquet(scratch + "/rejected-rows/*").where("reason is not null").count() > 0


def test_upload_names_do_not_follow_the_session_zone(spark):
    names = []
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        names.append(sorted(r.stored_name for r in upload_jobs.stored_upload_names(spark, small()).collect() if r.stored_name))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert names[0] and names[0] == names[1]


def test_second_ingest_adds_nothing(spark, scratch):
    first = upload_jobs.ingest_uploads(spark, small(), scratch + "/store").count()
    assert upload_jobs.ingest_uploads(spark, small(), scratch + "/store").count() == first
