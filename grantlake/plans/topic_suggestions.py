"""Suggest topic codes for projects from the text vectors of other projects.

Each topic is predicted by ridge regression from a document's vector. Sums over
documents are all that training needs: the vectors' second moments and, per
topic, the sum of its documents' vectors. What the prediction would have been
without a document's own labels follows exactly from the fitted weights and the
document's leverage, so no model is trained twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.plans.gold import StarModel, cached_model
from grantlake.plans.search import VECTOR_DIM, valid_documents
from grantlake.sources.landing import Landing, stored

SUGGESTIONS = 5
RIDGE = 10.0
TOPICS_AT_ONCE = 4096  # whose weights every task holds, about 13 MB

_MOMENT = -1  # row numbers below zero hold the second moments


def _unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _sums(labelled: DataFrame) -> DataFrame:
    """``row`` and ``total``: per topic id the sum of its documents' vectors, and the rows of their second moments."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments, topics = 0.0, {}
        for batch in batches:
            if batch.num_rows:
                vectors = _unit_vectors(batch["embedding"])
                moments = moments + vectors.T @ vectors
                for vector, own in zip(vectors, batch["topics"].to_pylist()):
                    for topic in own:
                        topics[topic] = topics.get(topic, 0) + vector
        rows = [*topics.items(), *((_MOMENT - i, x) for i, x in enumerate(moments if topics else []))]
        yield pa.record_batch([pa.array([k for k, _ in rows], pa.int64()), pa.array([x for _, x in rows], pa.list_(pa.float64()))],
                              ["row", "total"])

    def add(table: pa.Table) -> pa.Table:
        total = np.stack(table["total"].combine_chunks().to_numpy(zero_copy_only=False)).sum(axis=0)
        return pa.table({"row": table["row"][:1], "total": pa.array([total], pa.list_(pa.float64()))})

    kind = "row long, total array<double>"
    return labelled.select("embedding", "topics").mapInArrow(partial, kind).groupBy("row").applyInArrow(add, kind)


def suggest(docs: DataFrame, known: DataFrame, count: int = SUGGESTIONS, ridge: float = RIDGE) -> DataFrame:
    """The ``count`` best topics per document of ``docs`` (``id``, ``embedding``), best first.

    ``known`` has distinct pairs of ``id`` and ``topic_code``. Documents without
    a usable vector get no suggestions. A topic is only suggested if another
    document has it. Equal scores go to the smaller code.
    """
    spark = docs.sparkSession
    codes = known.join(valid_documents(docs).select("id"), "id", "left_semi").groupBy("topic_code").agg(F.count(F.lit(1)).alias("held"))
    # One row per topic code.
    order = Window.orderBy("topic_code")
    codes = stored(codes.withColumn("topic", (F.row_number().over(order) - 1).cast("long")), "topic-codes")
    own = known.join(codes, "topic_code").groupBy("id").agg(F.collect_list("topic").alias("topics"))
    rows = stored(valid_documents(docs).select("id", "embedding").join(own, "id", "left").withColumn(
        "topics", F.coalesce("topics", F.array().cast("array<long>"))), "topic-documents")

    sums = stored(_sums(rows.where(F.size("topics") > 0)), "topic-sums")
    moments = np.zeros((VECTOR_DIM, VECTOR_DIM))
    for row in sums.where(F.col("row") <= _MOMENT).collect():
        moments[_MOMENT - row["row"]] = row["total"]
    inverse = np.linalg.inv(moments + ridge * np.eye(VECTOR_DIM))

    schema = "id string, topic long, score double, known boolean"

    def scorer(first: int, held: np.ndarray, weights: np.ndarray):
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                vectors = _unit_vectors(batch["embedding"])
                labels = np.zeros((len(vectors), len(held)), bool)
                own = batch["topics"].to_pylist()
                for row, topics in enumerate(own):
                    labels[row, [t - first for t in topics if first <= t < first + len(held)]] = True
                leverage = ((vectors @ inverse) * vectors).sum(axis=1) * [bool(x) for x in own]
                scores = (vectors @ weights.T - leverage[:, None] * labels) / (1 - leverage[:, None])
                scores[held[None, :] - labels < 1] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
                found = np.isfinite(np.take_along_axis(scores, best, axis=1))
                rows, topics = np.repeat(np.arange(len(vectors)), found.sum(axis=1)), best[found]
                yield pa.record_batch([batch["id"].take(pa.array(rows)), pa.array(topics + first), pa.array(scores[rows, topics]),
                                       pa.array(labels[rows, topics])], ["id", "topic", "score", "known"])
        return score

    parts = [spark.createDataFrame([], schema)]
    for first in range(0, codes.count(), TOPICS_AT_ONCE):
        part = codes.where((F.col("topic") >= first) & (F.col("topic") < first + TOPICS_AT_ONCE))
        table = part.join(sums, part["topic"] == sums["row"]).select("topic", "held", "total").orderBy("topic").collect()
        weights = np.array([r["total"] for r in table]) @ inverse
        parts.append(rows.mapInArrow(scorer(first, np.array([r["held"] for r in table]), weights), schema))
    best = Window.partitionBy("id").orderBy(F.desc("score"), "topic")
    ranked = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.join(codes.select("topic", "topic_code"), "topic").select(
        "id", F.col("rank").cast("int").alias("rank"), "topic_code", "score", "known")


def known_topics(model: StarModel) -> DataFrame:
    """Distinct ``(id, topic_code)`` of all projects."""
    return (model.bridge_project_topic.join(model.dim_topic.select("topic_id", "topic_code"), "topic_id")
            .select(F.col("projectID").alias("id"), "topic_code").distinct())


def suggest_topics(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Five topic codes for every indexed project, learned from the other projects."""
    return suggest(Landing(spark, landed_dir).indexed_docs, known_topics(cached_model(spark, landed_dir)))
