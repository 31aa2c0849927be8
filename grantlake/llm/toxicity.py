"""Score toxic texts with a classifier that learns from weak voters.

1. Words and word beginnings that are far more frequent in texts marked toxic
   form a lexicon. It is dealt out to many voters; each says toxic if a text
   holds one of its terms. Pattern voters look at how many terms a text holds
   and how dense they are.
2. A generative label model estimates from the votes alone how often each voter
   speaks up in toxic and in clean texts, and how votes depend on each other.
   It gives every training text a probability of being toxic.
3. A linear classifier over term counts is trained on those probabilities and
   scores all texts.
"""

from __future__ import annotations

from functools import partial
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, StringType

from grantlake.llm.staging import saved
from grantlake.llm.words import coded_words, slices

_BEGINNINGS = (4, 5)
_LEXICON_VOTERS = 16
_LEXICON = 800  # terms at most
CUT = 0.7  # texts that score this or more count as toxic


def _terms(word: str) -> list[str]:
    """The word in lower case without outer punctuation, and its beginnings followed by a hyphen."""
    word = word.strip(punctuation).lower()
    return [word, *(f"{word[:n]}-" for n in _BEGINNINGS if len(word) >= n)] if word else []


@F.arrow_udf(ArrayType(StringType()))
def _distinct_terms(texts: pa.Array) -> pa.Array:
    rows = []
    for i, j in slices(texts):
        words, codes, bounds = coded_words(texts.slice(i, j - i))
        terms = [_terms(x) for x in words]
        rows += [list({t for c in np.unique(codes[a:b]) for t in terms[c]}) for a, b in zip(bounds, bounds[1:])]
    return pa.array(rows, pa.list_(pa.string()))


def _count_terms(texts: pa.Array, numbers: dict[str, int]) -> np.ndarray:
    """Per text and term, ln(1 + occurrences)."""
    counts = np.zeros((len(texts), len(numbers)), np.float32)
    for i, j in slices(texts):
        words, codes, bounds = coded_words(texts.slice(i, j - i))
        found = [(c, numbers[t]) for c, word in enumerate(words) for t in _terms(word) if t in numbers]
        if not found:
            continue
        word, term = np.array(found).T
        own = np.flatnonzero(np.isin(codes, word))
        text = np.searchsorted(bounds, own, "right") - 1 + i
        # One row of occurrences per term that a word stands for.
        first, last = np.searchsorted(word, codes[own]), np.searchsorted(word, codes[own], "right")
        for step in range(int((last - first).max(initial=0))):
            more = first + step < last
            np.add.at(counts, (text[more], term[(first + step)[more]]), 1)
    return np.log1p(counts)


def _find_lexicon(marked: DataFrame) -> list[str]:
    """Terms at least three times as frequent in toxic texts, allowing for chance; the most telling first."""
    toxic, clean = marked.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    terms = marked.select("toxic", F.explode(_distinct_terms("text")).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
    a, b = F.col("in_toxic") + 0.5, F.col("in_clean") + 0.5
    lift = F.log(a / b) - float(np.log((toxic + 1) / (clean + 1)))
    telling = terms.filter("in_toxic >= 3").withColumn("lift", lift).filter(
        F.col("lift") - F.sqrt(1 / a + 1 / b) > float(np.log(3)))
    return [r["term"] for r in telling.orderBy(F.desc(F.col("lift") * F.col("in_toxic")), "term").limit(_LEXICON).collect()]


def cast_votes(counts: np.ndarray) -> np.ndarray:
    """Votes (1 toxic, 0 not) of all voters on texts whose lexicon counts are ``counts``."""
    held = counts > 0
    voters = [held[:, v::_LEXICON_VOTERS].any(axis=1) for v in range(min(_LEXICON_VOTERS, counts.shape[1]))]
    voters += [held.sum(axis=1) >= n for n in (2, 4, 8)]
    voters += [np.expm1(counts).sum(axis=1) >= n for n in (4, 12)]
    return np.stack(voters, axis=1).astype(float)


def label_model(votes: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each row of ``votes`` is toxic, learnt without labels.

    Expectation maximisation finds how often each voter speaks up in either
    class. Votes that go together beyond what the classes explain then share
    their weight, through the inverse of the covariance within classes.
    """
    toxic = np.clip(votes.mean(axis=1), 0.02, 0.98)
    for _ in range(rounds):
        share = np.clip(toxic.mean(), 0.01, 0.99)
        yes = (toxic @ votes + 0.5) / (toxic.sum() + 1)
        no = ((1 - toxic) @ votes + 0.5) / ((1 - toxic).sum() + 1)
        odds = np.log(share / (1 - share)) + votes @ np.log(yes / no) + (1 - votes) @ np.log((1 - yes) / (1 - no))
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    rest = votes - toxic[:, None] * yes - (1 - toxic)[:, None] * no
    weights = np.linalg.solve(np.cov(rest.T) + 0.02 * np.eye(votes.shape[1]), yes - no)
    odds = np.log(share / (1 - share)) + (votes - (yes + no) / 2) @ weights
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _learn(docs: DataFrame, marks: DataFrame, rows_per_class: int, false_alarms: float, misses: float) -> tuple[dict[str, int], np.ndarray, float]:
    """The lexicon, and the classifier's weights and intercept."""
    picked = marks.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64(F.lit(2), "doc_id")
    picked = picked.filter("toxic = 1").orderBy(order).limit(rows_per_class).union(
        picked.filter("toxic = 0").orderBy(order).limit(rows_per_class))
    # At most 2 * rows_per_class pairs of numbers.
    marked = saved(docs.join(F.broadcast(saved(picked, "picked")), "doc_id").select("doc_id", "text", "toxic"), "marked")
    kinds = marked.agg(F.count_distinct("toxic"), F.avg("toxic")).first()
    numbers = {t: i for i, t in enumerate(_find_lexicon(marked))} if kinds[0] == 2 else {}
    if not numbers:
        share = min(max(kinds[1] or 0.0, 1e-3), 1 - 1e-3)
        return {}, np.zeros(0), float(np.log(share / (1 - share)))

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_count_terms(texts, numbers)), pa.list_(pa.float32()))

    counted = saved(marked.select("doc_id", F.col("toxic").alias("marked"), features("text").alias("counts")), "counts")
    rows = counted.toArrow()
    counts = rows["counts"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    posterior = label_model(cast_votes(counts))
    labels = pa.table({"doc_id": rows["doc_id"], "toxic": pa.array(posterior)})
    soft = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("toxic").alias("weight")),
                             F.struct(F.lit(0.0).alias("label"), (1 - F.col("toxic")).alias("weight"))))
    training = counted.join(docs.sparkSession.createDataFrame(labels), "doc_id").select(
        array_to_vector("counts").alias("features"), soft.alias("soft")).select("features", "soft.*")
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=60, standardization=False).fit(training)
    weights = model.coefficients.toArray()
    # The cut between the classes comes from the marked texts, not from how rare toxic ones are.
    odds, toxic = counts @ weights, rows["marked"].to_numpy() == 1
    cut = max(np.quantile(odds[~toxic], 1 - false_alarms), np.quantile(odds[toxic], misses))
    return numbers, weights, float(np.log(CUT / (1 - CUT)) - cut)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, for one document in three."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def score_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000, false_alarms: float = 0.0075,
                   misses: float = 0.02) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``toxic_score``, from 0 to 1.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0 or null for unknown) for some
    documents; those that :func:`held_out` names are left out. Training takes
    at most ``rows_per_class`` texts of either kind, and of their words the 800
    most telling ones that at least three toxic texts hold. Scores are set so that
    the share ``false_alarms`` of the clean training texts reaches 0.7, or fewer if
    no more than the share ``misses`` of the toxic ones then falls short. Whole
    texts are scored; null and empty ones like texts without toxic terms. Without
    labels of both kinds every text gets the share of toxic labels. Other columns
    stay; ``toxic_score`` replaces one of that name.
    """
    docs_texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marks = labels.filter("toxic in (0, 1)").filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    numbers, weights, intercept = _learn(docs_texts, marks, rows_per_class, false_alarms, misses)
    score = partial(_score, numbers=numbers, weights=weights, intercept=intercept)

    @F.arrow_udf("double")
    def toxic(texts: pa.Array) -> pa.Array:
        return score(texts)

    return docs.withColumn("toxic_score", toxic(F.coalesce("text", F.lit(""))))


def _score(texts: pa.Array, numbers: dict[str, int], weights: np.ndarray, intercept: float) -> pa.Array:
    return pa.array(1 / (1 + np.exp(-(_count_terms(texts, numbers) @ weights + intercept))), pa.float64())


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document in ``folder``; 0.7 and more counts as toxic."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxic_score").alias("score"),
                         (F.col("toxic_score") >= 0.7).cast("int").alias("predicted"))
