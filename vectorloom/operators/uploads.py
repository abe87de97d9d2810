"""Image uploads: validation, safe stored names and collision-free placement.

The image store is an append-only table of (upload_id, status, stored_path,
length, content): every outcome and the stored bytes land in one append, so a
rerun can skip uploads already recorded and never writes a path twice.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship the small helper below with the tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Last extensions an image upload may have, compared lower-cased.
ALLOWED_EXTENSIONS = ["png", "jpg", "jpeg", "gif"]
STORE_ROOT = "/store/images/"
# White space as Python's str.split() sees it in ASCII text.
_WS = r"[ \t\n\r\x0B\f\x1C-\x1F]"


@pandas_udf(StringType())
def ascii_fold(names: pd.Series) -> pd.Series:
    """Unicode NFKD decomposition with every non-ASCII character dropped."""
    return names.map(lambda s: None if s is None else
                     unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii"))


def upload_status(file_name: Column) -> Column:
    """no_file, empty_name, bad_extension or ok; nothing is trimmed."""
    ext = F.lower(F.substring_index(file_name, ".", -1))
    return (F.when(file_name.isNull(), "no_file")
            .when(file_name == "", "empty_name")
            .when(~file_name.contains(".") | ~ext.isin(ALLOWED_EXTENSIONS), "bad_extension")
            .otherwise("ok"))


def distinct_uploads(raw: DataFrame) -> DataFrame:
    """One row per upload_id; a resubmitted form repeats the whole row."""
    return raw.dropDuplicates(["upload_id"])


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """``uploads`` plus ``status``."""
    return uploads.withColumn("status", upload_status(F.col("file_name")))


def safe_name(file_name: Column) -> Column:
    """ASCII-only name: '/' to space, white-space runs to '_', other unsafe characters removed."""
    s = F.replace(ascii_fold(file_name), F.lit("/"), F.lit(" "))
    s = F.regexp_replace(s, f"^{_WS}+|{_WS}+$", "")
    s = F.regexp_replace(s, f"{_WS}+", "_")
    s = F.regexp_replace(s, r"[^A-Za-z0-9_.\-]", "")
    return F.regexp_replace(s, r"^[._]+|[._]+$", "")


def four_digits(key: Column) -> Column:
    """A number from 1000 to 9999 fixed by ``key``."""
    return (F.lit(1000) + F.pmod(F.xxhash64(key), F.lit(9000))).cast("int")


def with_stored_names(uploads: DataFrame) -> DataFrame:
    """Add safe_name, stem, extension and stored_name (null when safe_name is empty)."""
    out = uploads.withColumn("safe_name", safe_name(F.col("file_name")))
    stem = F.substring_index("safe_name", ".", 1)
    ext = F.substring_index("safe_name", ".", -1)
    # Cut from the text form, which no session time zone can shift: 2024-05-01 09:30:00 gives 20240501T0930.
    minute = F.substr(F.translate(F.replace(F.col("received_at").cast("string"), F.lit(" "), F.lit("T")), "-:", ""),
                      F.lit(1), F.lit(13))
    stored = F.concat(stem, F.lit("_"), minute, F.lit("_"),
                      four_digits(F.col("upload_id")).cast("string"), F.lit("."), ext)
    return (out.withColumn("stem", stem).withColumn("extension", ext)
            .withColumn("stored_name", F.when(F.col("safe_name") != "", stored)))


def _first_per_target(candidates: DataFrame) -> DataFrame:
    """(upload_id, _stored): the earliest upload (received_at, upload_id) of each target path.

    Uploads are joined back on their own id, so the bytes of uploads that share a popular
    name don't meet in one task.

    A min aggregate (partial per partition, then final), so a popular name does
    not gather its uploads in one task.
    """
    return candidates.groupBy("target").agg(
        F.min(F.struct("received_at", "upload_id"))["upload_id"].alias("upload_id")) \
        .select("upload_id", F.lit(True).alias("_stored"))


def place_uploads(uploads: DataFrame, taken_paths: DataFrame) -> DataFrame:
    """(upload_id, status, stored_path, length, content) for validated, named uploads.

    Rejected uploads keep their status. An accepted upload collides when it has
    no stored name, its target is in ``taken_paths`` (path) or an earlier upload
    claims the same target; otherwise it is stored.
    """
    named = with_stored_names(validate_uploads(uploads))
    target = F.when(F.col("status") == "ok", F.concat(F.lit(STORE_ROOT), F.col("stored_name")))
    named = named.withColumn("target", target)
    free = named.where(F.col("target").isNotNull()).join(
        taken_paths.select(F.col("path").alias("target")), "target", "left_anti")
    winners = _first_per_target(free)
    out = named.join(winners, "upload_id", "left")
    stored = F.col("_stored")
    status = (F.when(F.col("status") != "ok", F.col("status"))
              .when(F.coalesce(stored, F.lit(False)), "stored").otherwise("collision"))
    return out.select("upload_id", status.alias("status"),
                      F.when(F.coalesce(stored, F.lit(False)), F.col("target")).alias("stored_path"),
                      F.length("content").cast("bigint").alias("length"),
                      F.when(F.coalesce(stored, F.lit(False)), F.col("content")).alias("content"))


def base_name_of(file_name: Column) -> Column:
    """Text after the last '/' or '\\'."""
    return F.regexp_extract(file_name, r"([^/\\]*)$", 1)


def copy_by_base_name(uploads: DataFrame, taken_paths: DataFrame) -> DataFrame:
    """(upload_id, basename, status, stored_path, length, content): store under the base name.

    no_file without a name or content, empty_name for an empty base name,
    exists when the target is taken or claimed by an earlier upload, else stored.
    """
    df = uploads.withColumn("basename", base_name_of(F.col("file_name")))
    pre = (F.when(F.col("file_name").isNull() | F.col("content").isNull(), "no_file")
           .when(F.col("basename") == "", "empty_name"))
    df = df.withColumn("_pre", pre).withColumn(
        "target", F.when(F.col("_pre").isNull(), F.concat(F.lit(STORE_ROOT), F.col("basename"))))
    free = df.where(F.col("target").isNotNull()).join(
        taken_paths.select(F.col("path").alias("target")), "target", "left_anti")
    out = df.join(_first_per_target(free), "upload_id", "left")
    stored = F.coalesce(F.col("_stored"), F.lit(False))
    status = F.when(F.col("_pre").isNotNull(), F.col("_pre")).when(stored, "stored").otherwise("exists")
    return out.select("upload_id", "basename", status.alias("status"),
                      F.when(stored, F.col("target")).alias("stored_path"),
                      F.length("content").cast("bigint").alias("length"),
                      F.when(stored, F.col("content")).alias("content"))
