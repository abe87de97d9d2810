"""Document quality by co-training two classifiers that see different sides of a document.

One sees the text's content, the other what is known about the page that held it. In each
round either labels the unlabelled documents it is surest of, and the other learns from
them. In the end both are calibrated on labels that neither has seen, and combined.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.session import checkpoint

PAIR_BUCKETS = 128
SOURCE_BUCKETS = 16
LANG_BUCKETS = 8
VIEWS = ("content", "page")


def content_features(text: str) -> np.ndarray:
    """How often pairs of neighbouring bytes fall into each bucket, and how varied the words are."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    pairs = np.bincount(data[:-1] * np.uint8(31) + data[1:] & np.uint8(PAIR_BUCKETS - 1), minlength=PAIR_BUCKETS) \
        if len(data) > 1 else np.zeros(PAIR_BUCKETS)
    words = text.split()
    return np.append(np.sqrt(pairs / max(len(data), 1)), len(set(words)) / max(len(words), 1) ** 0.7)


def page_features(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """Source, language, size, layout of lines and how well the page compresses."""
    groups = np.zeros(SOURCE_BUCKETS + LANG_BUCKETS)
    groups[zlib.crc32((source or "").encode("utf-8", "replace")) % SOURCE_BUCKETS] = 1
    groups[SOURCE_BUCKETS + zlib.crc32((lang or "").encode("utf-8", "replace")) % LANG_BUCKETS] = 1
    data = text.encode("utf-8", "surrogatepass")
    lines = data.count(b"\n") + 1
    stored = len(zlib.compress(data, 1)) / max(len(data), 1)
    layout = [np.log1p(len(data)), np.log1p(lines), np.log1p(len(data) / lines), stored, stored * np.log1p(len(data)),
              np.log1p(len(data) / (data.count(b" ") + 1))]
    return np.append(groups, layout)


class View(NamedTuple):
    """A linear classifier and the line that turns its margin into calibrated log-odds."""
    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    offset: float = 0.0

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.clip(self.slope * (features @ self.weights + self.intercept) + self.offset, -30, 30)


class QualityModel(NamedTuple):
    content: View
    page: View
    prior: float  # log-odds of good documents among those labelled


def _features(docs: DataFrame, id_col: str, text_col: str, source_col: str, lang_col: str) -> DataFrame:
    def both(texts, sources, langs):
        for text, source, lang in zip(texts, sources, langs):
            text = text or ""
            yield content_features(text), page_features(text, source, lang)

    @F.pandas_udf("content array<float>, page array<float>")
    def views(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(both(texts, sources, langs)), columns=VIEWS, dtype=object)

    return docs.select(F.col(id_col).alias("id"), views(text_col, source_col, lang_col).alias("views")) \
        .select("id", "views.*")


def _fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, steps: int = 25) -> View:
    """Logistic regression by Newton's method on standardised features with a ridge penalty."""
    mean, scale = features.mean(0), features.std(0)
    scale[scale < 1e-9] = np.inf  # constant features get no weight
    x = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    penalty = np.full(x.shape[1], ridge * len(x))
    penalty[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty),
                               x.T @ (labels - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return View(weights[:-1] / scale, float(weights[-1] - mean @ (weights[:-1] / scale)))


class _Labelled(NamedTuple):
    """A bounded set of labelled documents on the driver."""
    content: np.ndarray
    page: np.ndarray
    label: np.ndarray

    @classmethod
    def collect(cls, rows: DataFrame) -> _Labelled:
        table = rows.select(*VIEWS, "label").toArrow()
        widths = PAIR_BUCKETS + 1, SOURCE_BUCKETS + LANG_BUCKETS + 6
        views = [table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
                 for name, width in zip(VIEWS, widths)]
        return cls(*views, table["label"].to_numpy())

    def where(self, mask: np.ndarray) -> _Labelled:
        return _Labelled(*[part[mask] for part in self])

    def plus(self, other: _Labelled) -> _Labelled:
        return _Labelled(*map(np.concatenate, zip(self, other)))


def _surest(pool: DataFrame, models: dict[str, View], n: int, least: float) -> dict[str, DataFrame]:
    """For each view, the ``n`` documents of the pool that it finds best, and as many that it finds worst."""

    @F.pandas_udf("content double, page double")
    def odds(content: pd.Series, page: pd.Series) -> pd.DataFrame:
        if not len(content):
            return pd.DataFrame(columns=VIEWS, dtype=float)
        return pd.DataFrame({name: models[name].log_odds(np.stack(features))
                             for name, features in zip(VIEWS, (content, page))})

    scored = checkpoint(pool.select("row", odds(*VIEWS).alias("odds")), "quality-scored")
    picked = {}
    for name in VIEWS:
        own = scored.select("row", F.col(f"odds.{name}").alias("sure"))
        good = own.where(F.col("sure") >= least).orderBy(F.desc("sure"), "row").limit(n).select("row", F.lit(1.0).alias("label"))
        bad = own.where(F.col("sure") <= -least).orderBy("sure", "row").limit(n).select("row", F.lit(0.0).alias("label"))
        picked[name] = pool.join(F.broadcast(good.unionByName(bad)), "row")  # at most 2n rows
    return picked


def _calibrated(view: View, features: np.ndarray, labels: np.ndarray) -> View:
    """Fit slope and offset on labels that the view has not seen."""
    line = _fit(view.log_odds(features)[:, None], labels)
    return view._replace(slope=max(float(line.weights[0]), 0.0), offset=line.intercept)


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", lang_col: str = "lang", label_col: str = "quality",
                  max_labelled: int = 20_000, rounds: int = 2, per_round: int = 500,
                  sure: float = 3.0) -> QualityModel | None:
    """Co-train both views on at most ``max_labelled`` labelled documents and on all others unlabelled.

    Labels are 1 for good and 0 for poor; documents labelled both ways count as unlabelled. A
    fifth of the labelled ones is kept for calibration. In each round either view hands over
    ``per_round`` documents of each class with log-odds of at least ``sure``, picked from the
    whole corpus. Returns None when the labels don't hold both classes.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")) \
        .agg(F.min(label_col).cast("double").alias("label"), F.max(label_col).alias("most")).where("label = most").drop("most")
    rows = checkpoint(_features(docs, id_col, text_col, source_col, lang_col).join(known, "id", "left")
                      .withColumn("row", F.monotonically_increasing_id()), "quality-features")
    labelled = rows.where("label is not null")
    share = max_labelled / max(labelled.count(), 1)
    if share < 1:  # thin out first, so that no task has to sort more than the sample
        labelled = labelled.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = _Labelled.collect(labelled.orderBy(F.xxhash64("row")).limit(max_labelled))
    held = np.arange(len(sample.label)) % 5 == 0
    held_out, learned = sample.where(held), sample.where(~held)
    if any(len(np.unique(part.label)) < 2 for part in (held_out, learned)):
        return None
    pool = rows.where("label is null").drop("label")
    seen = {name: learned for name in VIEWS}
    for _ in range(rounds):
        models = {name: _fit(getattr(seen[name], name), seen[name].label) for name in VIEWS}
        picked = _surest(pool, models, per_round, sure)
        # What one view is sure of, the other learns.
        seen = {"content": learned.plus(_Labelled.collect(picked["page"])),
                "page": learned.plus(_Labelled.collect(picked["content"]))}
    views = [_calibrated(_fit(getattr(seen[name], name), seen[name].label), getattr(held_out, name), held_out.label)
             for name in VIEWS]
    good = float(sample.label.mean())
    return QualityModel(*views, float(np.log(good / (1 - good))))


def with_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text", source_col: str = "source",
                 lang_col: str = "lang", to: str = "quality_score") -> DataFrame:
    """``docs`` with a struct of the probabilities ``content``, ``page`` and ``both`` that a document is good.

    Every row is scored, those with null or empty texts too. Without a model all are null.
    ``to`` replaces a column of that name; all others stay.
    """
    if model is None:
        return docs.withColumn(to, F.lit(None).cast("struct<content:double,page:double,both:double>"))

    @F.pandas_udf("content double, page double, both double")
    def score(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> pd.DataFrame:
        if not len(texts):
            return pd.DataFrame(columns=[*VIEWS, "both"], dtype=float)
        texts = texts.fillna("")
        content = model.content.log_odds(np.stack([content_features(t) for t in texts]))
        page = model.page.log_odds(np.stack([page_features(*row) for row in zip(texts, sources, langs)]))
        # Given its class, both views of a document count as independent evidence.
        odds = np.stack([content, page, content + page - model.prior])
        return pd.DataFrame(dict(zip([*VIEWS, "both"], 1 / (1 + np.exp(-odds)))))

    return docs.withColumn(to, score(text_col, source_col, lang_col))
