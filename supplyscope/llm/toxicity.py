"""Severity of toxic language by cumulative-link ordinal regression.

The model gives P(grade > k) = logistic(w . x + b[k]) for each threshold k: one
weight for each word, shared by all thresholds, and falling intercepts. It is
fitted as one logistic regression over rows (text, threshold) whose label says
whether the text's grade lies above the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.llm.batches import release, stored

#: Labelled texts to fit on, at most about; drawn by a hash of the text.
SAMPLED_TEXTS = 20_000
#: Words that can carry a weight: the most frequent ones that occur in several labelled texts.
WORDS = 1 << 16
LEAST_TEXTS = 3
#: Distinct marking words from which a toxic text counts as severe.
SEVERE_MARKS = 3
_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def _words(text: str) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS)), "")


def _with_features(rows: DataFrame, words: CountVectorizerModel, thresholds: int, threshold: Column) -> DataFrame:
    """Add the vector of a text's words and of the threshold it is held against."""
    which = F.array(*((threshold == k).cast("double") for k in range(thresholds)))
    rows = words.transform(rows).withColumn("severity_threshold", array_to_vector(which))
    return VectorAssembler(inputCols=["severity_tf", "severity_threshold"], outputCol="severity_features").transform(rows)


@dataclass
class SeverityModel:
    """One weight for each word, and how far each threshold lies above the first."""

    words: CountVectorizerModel
    regression: LogisticRegressionModel
    steps: list[float]

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `severity`, the expected grade, and `toxic_share`, the chance of a grade above 0.

        Needs a column text; a null text is scored as an empty one.
        """
        rows = documents.select(F.struct("*").alias("row"), _words("text").alias("severity_words"))
        scored = self.regression.transform(_with_features(rows, self.words, len(self.steps), F.lit(0)))
        margin = vector_to_array("severity_margins")[1]
        above = [1 / (1 + F.exp(-(margin + step))) for step in self.steps]
        return scored.select("row.*", sum(above[1:], above[0]).alias("severity"), above[0].alias("toxic_share"))


def grade_texts(labelled: DataFrame) -> DataFrame:
    """Turn a toxic label of 0 or 1 into grades: 0 clean, 1 toxic, 2 severe.

    Words that are over 20 times as frequent in toxic texts as in clean ones
    mark toxicity; a toxic text with SEVERE_MARKS of them is severe. Needs
    columns text and toxic, and returns severity_words and grade.
    """
    rows = labelled.select(_words("text").alias("severity_words"), "toxic")
    counts = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = max(counts.get(0, 0), 1), max(counts.get(1, 0), 1)
    uses = rows.select("toxic", F.explode("severity_words").alias("word")).groupBy("word")
    uses = uses.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    marks = uses.where((F.col("bad") > 2) & (F.col("bad") / toxic > 20 * F.col("good") / clean))
    # A number stands for a text here, as its words would be repeated for each of them.
    rows = rows.withColumn("words_key", F.xxhash64("severity_words"))
    used = rows.where("toxic = 1").select("words_key", F.explode("severity_words").alias("word")).distinct()
    found = used.join(marks.select("word"), "word").groupBy("words_key").agg(F.count("*").alias("marks"))
    rows = rows.join(found, "words_key", "left")
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("marks") >= SEVERE_MARKS, 2).otherwise(1)
    return rows.select("severity_words", grade.alias("grade"))


def fit_severity(graded: DataFrame) -> SeverityModel | None:
    """Fit the model to severity_words and grade (0, 1, ...); None with fewer than two grades."""
    top, least, size = graded.agg(F.max("grade"), F.min("grade"), F.count("*")).first()
    if top == least:
        return None
    rows = graded.select("severity_words", "grade", F.explode(F.array(*map(F.lit, range(top)))).alias("threshold"))
    rows = rows.withColumn("label", (F.col("grade") > F.col("threshold")).cast("double"))
    learner = LogisticRegression(
        featuresCol="severity_features",
        rawPredictionCol="severity_margins",
        probabilityCol="severity_chances",
        predictionCol="severity_class",
        elasticNetParam=1.0,  # most words say nothing about toxicity and get no weight
        regParam=0.05 / size**0.5,
        standardization=False,
        maxIter=60,
    )
    release(rows.sparkSession)  # the fit needs much of the driver's memory itself
    words = CountVectorizer(vocabSize=WORDS, minDF=LEAST_TEXTS, binary=True, inputCol="severity_words", outputCol="severity_tf").fit(graded)
    rows = stored(_with_features(rows, words, top, F.col("threshold")).select("label", "severity_features"), "severity-features")
    regression = learner.fit(rows)
    release(rows.sparkSession)
    steps = regression.coefficients.toArray()[len(words.vocabulary) :]
    return SeverityModel(words, regression, [float(s - steps[0]) for s in steps])


def rate_toxicity(documents: DataFrame, labels: DataFrame, reject_above: float | None = None) -> DataFrame:
    """Rate all documents by a model learned from the labelled ones.

    `documents` has columns doc_id and text, `labels` doc_id and toxic (0 or
    1); others are kept, or ignored in `labels`. Adds severity (0 to 2),
    toxic_share and toxic: whether toxic_share is over `reject_above`, or, when
    that is None, over what one in a thousand clean labelled texts exceeds, but
    not below 0.1 nor above 0.5. Null and empty
    texts are rated as texts without words. Without labels of both kinds
    nothing is toxic. Labels that are null are left out; of documents with
    several labels each counts.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    share = min(1.0, SAMPLED_TEXTS / max(known.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)
    labelled = documents.select("doc_id", "text").join(known.where(drawn), "doc_id")
    labelled = stored(labelled, "labelled")
    model = fit_severity(stored(grade_texts(labelled), "graded"))
    if model and reject_above is None:
        clean = model.score(documents.select("doc_id", "text").join(known.where("toxic = 0"), "doc_id"))
        reject_above = min(0.5, max(0.1, clean.agg(F.percentile_approx("toxic_share", 0.999, 10_000)).first()[0]))
    if model is None:
        rated = documents.withColumns({"severity": F.lit(0.0), "toxic_share": F.lit(0.0)})
    else:
        rated = model.score(documents)
    return rated.withColumn("toxic", F.col("toxic_share") > (reject_above or 0.0))
