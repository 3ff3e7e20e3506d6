"""Models fitted with Spark ML: star rating from review text, open status from business profile
and activity, visitor segments, and review topics per business.

Feature extraction and fitting are Spark ML stages, so training data stays partitioned; only
model coefficients reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (CountVectorizer, FeatureHasher, HashingTF, IDF, RegexTokenizer, StandardScaler,
                                StopWordsRemover, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.businesses import business_weekly_hours
from footfall.session import checkpoint_root, scratch_path
from footfall.sources.schemas import ATTRIBUTE_FIELDS, COMPLIMENT_FIELDS

# Reviews before this day train the star model; the rest are predicted.
STAR_CUTOFF = dt.date(2020, 1, 1)
TOKEN_PATTERN = r"(?U)[^\w']+"
SEED = 7


def _tokenizer(input_col: str = "text", output_col: str = "tokens") -> RegexTokenizer:
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=TOKEN_PATTERN, toLowercase=True)


def review_star_prediction(reviews: DataFrame, cutoff: dt.date = STAR_CUTOFF) -> DataFrame:
    """Predicted stars (1-5) for reviews on or after ``cutoff``, from a text model fitted on
    earlier reviews: hashed word TF-IDF into a multinomial logistic regression."""
    rows = reviews.where(F.col("stars").isNotNull() & F.col("date").isNotNull()).select(
        "review_id", "text", "stars", "date")
    train = rows.where(F.col("date") < F.lit(cutoff))
    test = rows.where(F.col("date") >= F.lit(cutoff))
    pipeline = Pipeline(stages=[
        _tokenizer(),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="stars", family="multinomial",
                           maxIter=30, regParam=0.002, elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    predicted = F.least(F.greatest(F.round("prediction"), F.lit(1.0)), F.lit(5.0)).cast("int")
    return scored.select("review_id", "stars", predicted.alias("predicted_stars"))


def star_prediction_quality(predictions: DataFrame) -> DataFrame:
    """One row: test rows, accuracy, and the share of the most frequent stars value."""
    per_value = predictions.groupBy("stars").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted_stars") == F.col("stars")).alias("hits"))
    return per_value.agg(F.sum("n").alias("test_rows"), (F.sum("hits") / F.sum("n")).alias("accuracy"),
                         (F.max("n") / F.sum("n")).alias("majority_share"))


def business_features(cleaned: DataFrame, reviews: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per business ID: profile, hours, review and check-in activity, and the open label."""
    hours = business_weekly_hours(cleaned).groupBy("business_id").agg(
        F.max("weekly_hours").alias("weekly_hours"), F.max("open_days").alias("open_days"))
    profile = cleaned.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.max("is_open").alias("is_open"), F.avg("stars").alias("stars"),
        F.max("review_count").alias("review_count"),
        *[F.max(a).alias(a) for a in ATTRIBUTE_FIELDS])
    activity = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("review_stars"),
        F.max("date").alias("last_review"), F.min("date").alias("first_review"))
    visits = daily.groupBy("business_id").agg(F.sum("checkins").alias("checkins"), F.max("day").alias("last_checkin"))
    days = reviews.agg(F.max("date").alias("day")).unionAll(daily.agg(F.max("day")))
    latest = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    joined = profile.join(hours, "business_id", "left").join(activity, "business_id", "left").join(visits, "business_id", "left")
    return joined.select(
        "business_id", "is_open", *ATTRIBUTE_FIELDS,
        F.coalesce("stars", F.lit(0.0)).alias("stars"),
        F.log1p(F.coalesce("review_count", F.lit(0))).alias("log_review_count"),
        F.coalesce("weekly_hours", F.lit(0.0)).alias("weekly_hours"),
        F.coalesce("open_days", F.lit(0)).cast("double").alias("open_days"),
        F.log1p(F.coalesce("reviews", F.lit(0))).alias("log_reviews"),
        F.coalesce("review_stars", F.lit(0.0)).alias("review_stars"),
        F.coalesce(F.datediff(latest, "last_review"), F.lit(4000)).cast("double").alias("days_since_review"),
        F.coalesce(F.datediff("last_review", "first_review"), F.lit(0)).cast("double").alias("review_span"),
        F.log1p(F.coalesce("checkins", F.lit(0))).alias("log_checkins"),
        F.coalesce(F.datediff(latest, "last_checkin"), F.lit(4000)).cast("double").alias("days_since_checkin"),
    )


NUMERIC_BUSINESS_FEATURES = ["stars", "log_review_count", "weekly_hours", "open_days", "log_reviews", "review_stars",
                             "days_since_review", "review_span", "log_checkins", "days_since_checkin"]


def _stored_model(model: PipelineModel) -> PipelineModel:
    """The model written and read back, which leaves out its training summary.

    That summary holds the session, which can't be sent to tasks once it has observed metrics.
    """
    path = scratch_path(SparkSession.active(), "model")
    model.save(path)
    return PipelineModel.load(path)


def business_open_prediction(features: DataFrame, test_fraction: float = 0.25) -> DataFrame:
    """Probability that each business is open, from a logistic regression fitted on labelled
    businesses outside a hash-chosen hold-out; ``held_out`` marks the rows not used in fitting."""
    labelled = features.where(F.col("is_open").isin(0, 1)).withColumn("label", F.col("is_open").cast("double"))
    bucket = (F.abs(F.xxhash64("business_id")) % 1000) < int(test_fraction * 1000)
    pipeline = Pipeline(stages=[
        FeatureHasher(inputCols=list(ATTRIBUTE_FIELDS), outputCol="attrs", numFeatures=1 << 10,
                      categoricalCols=list(ATTRIBUTE_FIELDS)),
        VectorAssembler(inputCols=NUMERIC_BUSINESS_FEATURES, outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="scaled"),
        VectorAssembler(inputCols=["scaled", "attrs"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = _stored_model(pipeline.fit(labelled.where(~bucket)))
    scored = model.transform(features.withColumn("held_out", bucket))
    p_open = vector_to_array("probability")[1]
    return scored.select("business_id", "is_open", p_open.alias("open_probability"),
                         (p_open >= 0.5).cast("int").alias("predicted_open"), "held_out")


def open_prediction_quality(predictions: DataFrame) -> DataFrame:
    """One row: held-out labelled rows, accuracy and area under the ROC curve."""
    held = predictions.where(F.col("held_out") & F.col("is_open").isin(0, 1)).select(
        F.col("is_open").cast("double").alias("label"), F.col("open_probability").alias("score"), "predicted_open")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
    return held.agg(F.count(F.lit(1)).alias("rows"),
                    F.avg((F.col("predicted_open") == F.col("label")).cast("double")).alias("accuracy")).withColumn(
        "auc", F.lit(auc))


USER_FEATURES = ["review_count", "useful", "funny", "cool", "fans", "compliments", "average_stars",
                 "reviews_written", "review_stars"]


def user_segments(users: DataFrame, reviews: DataFrame, k: int = 6) -> DataFrame:
    """Visitor segments by k-means over log-scaled votes, fans, compliments and review activity."""
    written = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews_written"),
                                             F.avg("stars").alias("review_stars"))
    compliments = sum((F.coalesce(F.col(c), F.lit(0)) for c in COMPLIMENT_FIELDS), F.lit(0))
    base = users.where(F.col("user_id").isNotNull()).select(
        "user_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("review_count", "useful", "funny", "cool", "fans")],
        compliments.alias("compliments"), F.coalesce("average_stars", F.lit(0.0)).alias("average_stars"))
    rows = base.join(written, "user_id", "left").select(
        "user_id",
        *[F.log1p(F.col(c)).alias(c) for c in ("review_count", "useful", "funny", "cool", "fans", "compliments")],
        "average_stars", F.log1p(F.coalesce("reviews_written", F.lit(0))).alias("reviews_written"),
        F.coalesce("review_stars", F.lit(0.0)).alias("review_stars"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=USER_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED, maxIter=40),
    ])
    model = pipeline.fit(rows)
    return model.transform(rows).select("user_id", F.col("segment").cast("int").alias("segment"),
                                        *[F.col(c) for c in USER_FEATURES])


def review_topic_model(reviews: DataFrame, k: int = 8, vocab: int = 5000) -> DataFrame:
    """Topic mix per business: LDA over review word counts, each review's topic distribution
    averaged over the business's reviews. Rows ``(business_id, topic, weight)``."""
    texts = reviews.where(F.col("text") != "NA").select("business_id", "text")
    counting = Pipeline(stages=[
        _tokenizer(),
        StopWordsRemover(inputCol="tokens", outputCol="words"),
        CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocab, minDF=3),
    ]).fit(texts)
    # Stored, since each of the model's iterations would otherwise read and split all texts again.
    checkpoint_root(reviews.sparkSession)
    counts = counting.transform(texts).select("business_id", "features").checkpoint()
    model = LDA(k=k, maxIter=20, seed=SEED, optimizer="online", featuresCol="features").fit(counts)
    mixed = model.transform(counts).select("business_id", F.posexplode(vector_to_array("topicDistribution")).alias("topic", "w"))
    return mixed.groupBy("business_id", F.col("topic").cast("int").alias("topic")).agg(F.avg("w").alias("weight"))


def topic_terms(reviews: DataFrame, k: int = 8, vocab: int = 5000, terms: int = 10) -> DataFrame:
    """The top terms of each topic, for reading what the topics mean."""
    texts = reviews.where(F.col("text") != "NA").select("text")
    stages = [_tokenizer(), StopWordsRemover(inputCol="tokens", outputCol="words"),
              CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocab, minDF=3)]
    prep = Pipeline(stages=stages).fit(texts)
    lda = LDA(k=k, maxIter=20, seed=SEED, optimizer="online").fit(prep.transform(texts))
    words = prep.stages[-1].vocabulary
    topics = lda.describeTopics(terms)
    spark = reviews.sparkSession
    vocab_df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "term_index int, term string")
    return (topics.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "t"))
            .select("topic", "pos", F.col("t.termIndices").alias("term_index"), F.col("t.termWeights").alias("weight"))
            .join(vocab_df, "term_index").select("topic", "pos", "term", "weight"))
