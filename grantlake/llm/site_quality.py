"""Judge documents by their text and by the sites they come from.

A classifier reads each text. Its evidence is combined with what is known of
the document's site and of the section within it: a section's share of good
documents is drawn towards its site's, and a site's towards the share of all
documents, the more strongly the fewer documents it has. How strongly follows
from how much sites differ (empirical Bayes). A document never counts in the
figures that it is judged by.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from grantlake.llm.shingles import text_shingles
from grantlake.llm.staging import saved

_SYMBOLS = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
_CAPITALS = np.array([65 <= b <= 90 for b in range(256)])
_LETTERS = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
_WINDOW = 200  # words


def _new_words(words: np.ndarray) -> float:
    """Mean share of different words in windows of 200, the last of which ends with the text."""
    width = min(_WINDOW, len(words))
    windows = words[: len(words) // width * width].reshape(-1, width)
    if len(words) % width:
        windows = np.vstack([windows, words[-width:]])
    windows = np.sort(windows, axis=1)
    return float(1 + (windows[:, 1:] != windows[:, :-1]).sum(axis=1).mean()) / width


@F.arrow_udf(ArrayType(DoubleType()))
def text_signals(texts: pa.Array) -> pa.Array:
    """Shares of symbols, capitals, repeated neighbours and new words, and the mean word length (in tens).

    Long texts have fewer new words, so that share is a mean over windows.
    """
    rows = []
    for text, words in zip(texts, text_shingles(texts, 1)):
        if not len(words):
            rows.append([0.0] * 5)
            continue
        bytes_ = np.bincount(np.frombuffer(text.as_buffer(), np.uint8), minlength=256)
        letters = max(1, int(bytes_[_LETTERS].sum()))
        rows.append([bytes_[_SYMBOLS].sum() / (letters + bytes_[_SYMBOLS].sum()), bytes_[_CAPITALS].sum() / letters,
                     float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0,
                     _new_words(words), min(letters / len(words), 40) / 10])
    return pa.array(rows, pa.list_(pa.float64()))


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, good: str, rows: str) -> float:
    """How many documents the shared prior is worth, from the variance between groups beyond chance."""
    share, n = F.col(good) / F.col(rows), F.col(rows)
    total = groups.filter(n > 1).agg(F.sum(n).alias("n"), F.sum(good).alias("good"), F.count(F.lit(1)).alias("groups"),
                                     F.sum(n * share * share).alias("squares")).first()
    if not total["groups"] or total["groups"] < 2:
        return 1000.0
    mean = total["good"] / total["n"]
    chance = mean * (1 - mean)
    between = (total["squares"] - total["n"] * mean**2 - (total["groups"] - 1) * chance) / total["n"]
    return float(min(1000.0, max(1.0, chance / between - 1))) if between > 0 and chance > 0 else 1000.0


def judge_documents(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang",
                    keep_from: float = 0.5) -> DataFrame:
    """``doc_id``, ``text_quality``, ``site_quality``, ``section_quality``, ``quality`` and ``keep`` for each row of ``docs``.

    All qualities are probabilities; ``keep`` is set from ``keep_from`` on.
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown) for
    some documents. With labels of one kind only, every text is worth the same.
    Null and empty texts have signals of zero; null sites and sections form
    groups of their own; repeated rows each count. Other columns are ignored.
    """
    read = saved(docs.select("doc_id", F.col(site).alias("site"), F.col(section).alias("section"),
                             text_signals(F.coalesce("text", F.lit(""))).alias("signals")), "signals")
    known = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    training = read.join(known, "doc_id").select("label", array_to_vector("signals").alias("features"))
    mean, kinds = training.agg(F.avg("label"), F.count_distinct("label")).first()
    if kinds == 2:
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(training)
        scored = model.transform(read.withColumn("features", array_to_vector("signals"))).withColumn(
            "text_quality", vector_to_array("probability")[1])
    else:
        scored = read.withColumn("text_quality", F.lit(0.5 if mean is None else float(mean)))
        mean = mean if mean is None else min(max(mean, 1e-6), 1 - 1e-6)
    scored = saved(scored.select("doc_id", F.coalesce("site", F.lit("\0")).alias("site"),
                                 F.coalesce("section", F.lit("\0")).alias("section"), "text_quality"), "evidence")

    sums = [F.sum("text_quality").alias("good"), F.count(F.lit(1)).alias("rows")]
    sections = saved(scored.groupBy("site", "section").agg(*sums), "sections")
    sites = sections.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("rows").alias("site_rows"))
    everywhere = sections.agg(F.sum("good") / F.sum("rows")).first()[0] or 0.5
    site_weight, section_weight = _strength(sites, "site_good", "site_rows"), _strength(sections, "good", "rows")
    prior = saved(sections.join(sites, "site"), "priors")

    own = F.col("text_quality")
    judged = scored.join(prior, ["site", "section"]).withColumn(
        "site_quality", (F.col("site_good") - own + site_weight * everywhere) / (F.col("site_rows") - 1 + site_weight))
    judged = judged.withColumn("section_quality", (F.col("good") - own + section_weight * F.col("site_quality"))
                               / (F.col("rows") - 1 + section_weight))
    base = F.lit(float(mean) if mean is not None else 0.5)
    odds = _logit(own) - _logit(base) + _logit(F.col("section_quality"))
    quality = 1 / (1 + F.exp(-odds))
    return judged.select("doc_id", "text_quality", "site_quality", "section_quality", quality.alias("quality"),
                         (quality >= keep_from).alias("keep"))


def judge_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document in ``folder``."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
