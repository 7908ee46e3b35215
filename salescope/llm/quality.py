"""Score document quality by co-training two classifiers that see different sides of a document.

One classifier sees only the text: its words and what it looks like. The other sees only what is
known about the document: source, language and length. Both start from the labelled documents. In
each round the documents that one of them is sure about, among all that have no label, become extra
training rows of the other. At the end a small model combines both on labelled rows that neither was
trained on.

Each classifier counts words (or properties) of good and bad documents with naive Bayes, which takes
one pass however many documents there are. A logistic regression on a bounded number of other
labelled rows then turns these counts into calibrated odds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.outputs import run_folder, write_table

# Each calibration uses about this many labelled documents. Words are counted in all documents.
SAMPLE = 20_000
ROUNDS, SURE = 3, 0.97
HASHED_WORDS, HASHED_PROPERTIES = 1 << 15, 1 << 12
# Equal texts share a fold: 0 combines the classifiers, 1 calibrates them, the others train them.
FOLDS = 4
TEXT_FEATURES = ["repeated", "word_length", "symbols", "capitals", "digits", "lines", "stops"]


def text_features(text: Column) -> dict[str, Column]:
    """What a text looks like, as shares that do not grow with its length."""
    chars = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str, of: Column = chars) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / of

    words = F.regexp_count(text, F.lit(r"\S+")) + F.lit(1)
    return {"word_length": F.least(chars / words, F.lit(50.0)),
            "repeated": share(r"(?<!\S)(\S+)\s+(?=\1(?!\S))") * F.col("word_length"),
            "symbols": share(r"[^\p{L}\p{N}\s.,]"), "capitals": share(r"\p{Lu}"),
            "digits": share(r"\p{N}"), "lines": share(r"\n"), "stops": share(r"[.,]")}


def featurise(docs: DataFrame) -> DataFrame:
    """``(doc_id, blank, fold, text_words, text_shape, page_words)`` of (doc_id, text, lang, source).

    ``text_words`` tells which words occur, with less weight for each in a text of many words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    features = text_features(text)
    rows = docs.withColumn("word_length", features.pop("word_length")).select(
        "doc_id", "word_length", *[column.alias(name) for name, column in features.items()],
        (~text.rlike(r"\S")).alias("blank"), F.pmod(F.xxhash64(text), F.lit(FOLDS)).alias("fold"),
        F.split(F.lower(text), r"[^\p{L}\p{N}]+").alias("words"),
        F.coalesce(F.col("lang"), F.lit("none")).alias("about_lang"),
        F.coalesce(F.col("source"), F.lit("none")).alias("about_source"),
        F.floor(F.log2(F.length(text) + F.lit(1))).cast("string").alias("about_size"))
    steps = [HashingTF(inputCol="words", outputCol="present", numFeatures=HASHED_WORDS, binary=True),
             Normalizer(inputCol="present", outputCol="text_words"),
             VectorAssembler(inputCols=TEXT_FEATURES, outputCol="text_shape"),
             FeatureHasher(inputCols=["about_lang", "about_source", "about_size"],
                           outputCol="page_words", numFeatures=HASHED_PROPERTIES)]
    return PipelineModel(steps).transform(rows).select(
        "doc_id", "blank", "fold", "text_words", "text_shape", "page_words")


# What each classifier counts, and what else its odds depend on.
VIEWS = {"text": ("text_words", ["text_shape"]), "page": ("page_words", [])}


def _log_odds(rows: DataFrame, model, name: str) -> DataFrame:
    """Add the log-odds of "good" as ``name``."""
    scored = model.transform(rows)
    raw = vector_to_array("rawPrediction")
    return scored.withColumn(name, raw[1] - raw[0]).drop("rawPrediction", "probability", "prediction")


def _weigh(rows: DataFrame, inputs: list[str]) -> PipelineModel:
    """A logistic regression of ``good`` on the columns ``inputs``."""
    both = VectorAssembler(inputCols=inputs, outputCol="inputs")
    fitted = LogisticRegression(featuresCol="inputs", labelCol="good", regParam=1e-3, maxIter=50).fit(
        both.transform(rows))
    return PipelineModel([both, fitted])


@dataclass(frozen=True)
class ViewModel:
    """One classifier: log-odds by counted words, then calibrated with the other inputs."""

    counted: NaiveBayesModel
    weighed: PipelineModel

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the probability that a featurised document is good as ``name``, and its log-odds
        as ``<name>_odds``."""
        scored = self.weighed.transform(_log_odds(rows, self.counted, "counted"))
        raw = vector_to_array("rawPrediction")
        return scored.withColumns({name: vector_to_array("probability")[1], f"{name}_odds": raw[1]}).drop(
            "rawPrediction", "probability", "prediction", "counted", "inputs")


def fit_view(view: str, taught: DataFrame, calibrate: DataFrame) -> ViewModel:
    """Count words in ``taught`` and calibrate on other labelled rows."""
    words, others = VIEWS[view]
    counted = NaiveBayes(featuresCol=words, labelCol="good", smoothing=0.1).fit(taught.select(words, "good"))
    return ViewModel(counted, _weigh(_log_odds(calibrate, counted, "counted"), ["counted", *others]))


@dataclass(frozen=True)
class QualityModel:
    """The two classifiers and the model that combines their log-odds."""

    views: dict[str, ViewModel]
    combined: PipelineModel

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``quality``, the probability that a featurised document is good."""
        for view, model in self.views.items():
            rows = model.score(rows, view)
        return self.combined.transform(rows).withColumn("quality", vector_to_array("probability")[1])


def co_train(rows: DataFrame, sample: int = SAMPLE, rounds: int = ROUNDS,
             sure: float = SURE) -> QualityModel | None:
    """Fit on featurised documents with ``good``: 1, 0, or null where unknown. None if the labelled
    documents of any fold are not of both kinds."""
    known, pool = rows.where(F.col("good").isNotNull()), rows.where(F.col("good").isNull())
    parts = known.groupBy(F.least("fold", F.lit(2)).alias("part"), "good").count().collect()
    if len(parts) < 6:
        return None

    def labelled(part: int) -> DataFrame:
        """About ``sample`` rows of a fold, chosen by key so that every run takes the same."""
        share = min(1.0, sample / sum(r["count"] for r in parts if r.part == part))
        return known.where((F.col("fold") == part) & (
            F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(1 << 30)) <= int(share * (1 << 30)))).cache()

    combine, calibrate = labelled(0), labelled(1)
    train = known.where("fold > 1")
    views = {view: fit_view(view, train, calibrate) for view in VIEWS}
    for _ in range(rounds):
        taught = {}
        for teacher, pupil in (("text", "page"), ("page", "text")):
            guess = views[teacher].score(pool, "guess")
            taught[pupil] = train.unionByName(guess.where(
                (F.col("guess") >= sure) | (F.col("guess") <= 1 - sure)).withColumn(
                "good", (F.col("guess") >= 0.5).cast("int")).select(train.columns))
        views = {view: fit_view(view, taught[view], calibrate) for view in VIEWS}
    scored = combine
    for view, model in views.items():
        scored = model.score(scored, view)
    model = QualityModel(views, _weigh(scored, [f"{view}_odds" for view in VIEWS]))
    combine.unpersist()
    calibrate.unpersist()
    return model


def score_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``(doc_id, quality, keep)`` for every row of ``docs``.

    ``labels`` has (doc_id, quality): 1 for good documents, 0 for bad ones. Texts that are null or
    hold only white space get quality 0. Very long texts are read whole. If the labels do not tell
    good from bad, every other document gets quality 1. An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), *[F.col(c).cast("string") for c in ("text", "lang", "source")])
    good = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("good"))
    rows = write_table(featurise(rows).join(good, "doc_id", "left"), run_folder(docs.sparkSession, "quality"))
    model = co_train(rows)
    scored = rows.withColumn("quality", F.lit(1.0)) if model is None else model.score(rows)
    quality = F.when(F.col("blank"), 0.0).otherwise(F.col("quality"))
    return scored.select("doc_id", quality.alias("quality"), (quality >= least).alias("keep"))
