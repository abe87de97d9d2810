import datetime as dt

from pyspark.sql import functions as F

from vectorloom.operators import uploads as up
from vectorloom.sources.image_store import ingest, read_store

TS = dt.datetime(2024, 1, 2, 3, 4, 5)
SCHEMA = "upload_id bigint, file_name string, content binary, received_at timestamp"


def uploads_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_status_rules(spark):
    names = [None, "", "png", "a.png.exe", "a.png ", "photo.JPG", "x.jpeg", "y.Gif", "../../a.gif"]
    df = uploads_df(spark, [(i, n, b"x", TS) for i, n in enumerate(names)])
    got = [r.status for r in up.validate_uploads(df).orderBy("upload_id").collect()]
    assert got == ["no_file", "empty_name", "bad_extension", "bad_extension", "bad_extension", "ok", "ok", "ok", "ok"]


def test_stored_names(spark):
    names = ["my cat.v2.JPG", "../../a.gif", "résumé.png", "__.png", "C:\\dir\\x y.jpg", "\u00e9\u00e9.png"]
    df = uploads_df(spark, [(i, n, b"x", TS) for i, n in enumerate(names)])
    got = {r.upload_id: r for r in up.with_stored_names(df).collect()}
    n = got[0].stored_name
    assert n.startswith("my_cat_20240102T0304_") and n.endswith(".JPG")
    assert 1000 <= int(n.split("_")[-1].split(".")[0]) <= 9999
    assert (got[0].safe_name, got[0].stem, got[0].extension) == ("my_cat.v2.JPG", "my_cat", "JPG")
    assert got[1].safe_name == "a.gif" and got[1].stored_name.startswith("a_20240102T0304_")
    assert got[2].safe_name == "resume.png"
    assert got[3].safe_name == "png"
    assert got[4].safe_name == "Cdirx_y.jpg"
    assert got[5].safe_name == "ee.png"


def test_collisions_and_rerun(spark, scratch):
    # Made-up file bytes for the test, not a real image.
    content = b"\x89PNG made-up bytes"
    rows = [(1, "a.png", content, TS), (2, "a.png", content, TS), (3, "b.png", None, TS),
            (4, "bad.exe", content, TS), (5, "taken.png", content, TS)]
    df = uploads_df(spark, rows)
    # Uploads 1 and 2 get different four-digit numbers, so both can be stored.
    named = {r.upload_id: r.stored_name for r in up.with_stored_names(df).collect()}
    listing = spark.createDataFrame([("/store/images/" + named[5],)], "path string")
    store = scratch + "/store"
    ingest(df, listing, store, up.place_uploads)
    ingest(df, listing, store, up.place_uploads)
    got = {r.upload_id: r for r in read_store(spark, store).collect()}
    assert len(read_store(spark, store).collect()) == 5
    assert got[4].status == "bad_extension" and got[4].stored_path is None
    assert got[5].status == "collision"
    assert got[1].status == "stored" and got[1].content == content and got[1].length == len(content)
    assert got[3].length is None


def test_store_by_base_name(spark, scratch):
    # Made-up file bytes for the test.
    c = b"made-up bytes"
    rows = [(1, "dir/a.png", c, TS), (2, "other\\a.png", c, TS + dt.timedelta(seconds=1)),
            (3, "x/", c, TS), (4, None, None, TS), (5, "old.png", c, TS)]
    listing = spark.createDataFrame([("/store/images/old.png",)], "path string")
    store = scratch + "/store"
    ingest(uploads_df(spark, rows), listing, store, up.copy_by_base_name)
    got = {r.upload_id: (r.basename, r.status, r.stored_path) for r in read_store(spark, store).collect()}
    assert got[1] == ("a.png", "stored", "/store/images/a.png")
    assert got[2] == ("a.png", "exists", None)
    assert got[3] == ("", "empty_name", None)
    assert got[4][1] == "no_file"
    assert got[5] == ("old.png", "exists", None)
    assert read_store(spark, store).where(F.col("stored_path").isNotNull()).count() == 1
