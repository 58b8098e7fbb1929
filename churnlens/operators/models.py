"""Learned replacements and companions for the rule-based churn risk score.

All fitting uses Spark ML, so training data stays distributed.  Where the
inputs collapse to a handful of distinct rows (three binary risk signals),
the data is aggregated first and the model is fitted on weighted counts,
which gives the same optimum as fitting on every account.

Accounts (or events) whose id ends in 0 or 1 form a held-out test set that is
never used for training, so quality can be measured honestly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, LDA
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    CountVectorizer,
    OneHotEncoder,
    RegexTokenizer,
    StandardScaler,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.analyses import MISSING_FEEDBACK, TERM_SEPARATOR
from churnlens.operators.customer360 import (
    HIGH_PRIORITIES,
    RISK_HIGH_PRIORITY_MIN_TICKETS,
    RISK_TICKET_VOLUME_ABOVE,
)
from churnlens.settings import DEFAULT_AS_OF, as_date
from churnlens.sources.tables import checkpoint_root, read_table, write_table

SEED = 20240101


def held_out(id_col: str) -> Column:
    """Rows whose id ends in 0 or 1: the test set, never trained on."""
    return F.substring(F.col(id_col), -1, 1).isin("0", "1")


# ---------------------------------------------------------------------------
# Risk weight calibration
# ---------------------------------------------------------------------------

RISK_SIGNALS = ["no_early_usage", "many_high_priority", "many_tickets"]


def risk_signals(c360: DataFrame) -> DataFrame:
    """The three 0/1 risk signals and the churn label of each account."""
    return c360.select(
        (F.col("feature_usage_first_30d") == 0).cast("int").alias("no_early_usage"),
        (F.col("high_priority_tickets") >= RISK_HIGH_PRIORITY_MIN_TICKETS).cast("int").alias("many_high_priority"),
        (F.col("total_tickets") > RISK_TICKET_VOLUME_ABOVE).cast("int").alias("many_tickets"),
        F.when(F.col("is_churned") == 1, 1.0).otherwise(0.0).alias("label"),
    )


def risk_weight_calibration(c360: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Logistic-regression weights of the three risk signals against observed churn.

    Maximises the log-likelihood minus ``penalty``/2 times the sum of squared
    signal weights (the intercept is not penalised).  Accounts collapse to at
    most 16 weighted rows (signal pattern x label) before fitting; Spark's
    objective averages the weighted loss, so the penalty is divided by the
    total weight to keep the optimum of the per-account problem.
    """
    signals = risk_signals(c360)
    counts = signals.groupBy(*RISK_SIGNALS, "label").agg(F.count(F.lit(1)).cast("double").alias("w"))
    total = counts.agg(F.sum("w")).first()[0] or 0.0
    assembled = VectorAssembler(inputCols=RISK_SIGNALS, outputCol="features").transform(counts)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="w", regParam=penalty / total if total else 0.0,
        elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12,
    )
    model = lr.fit(assembled)
    weights = [float(model.intercept)] + [float(v) for v in model.coefficients]
    spark = c360.sparkSession
    terms = spark.createDataFrame(
        list(zip(["intercept", *RISK_SIGNALS], weights)), "term string, weight double"
    )
    support = signals.agg(
        F.count(F.lit(1)).alias("intercept"), *[F.sum(c).cast("bigint").alias(c) for c in RISK_SIGNALS]
    )
    names = ["intercept", *RISK_SIGNALS]
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    long = support.select(F.expr(f"stack({len(names)}, {pairs}) as (term, accounts)"))
    return terms.join(long, "term").select("term", "weight", F.col("accounts").cast("bigint").alias("accounts"))


# ---------------------------------------------------------------------------
# Churn propensity
# ---------------------------------------------------------------------------

CATEGORICAL = ["account_plan_tier", "industry", "referral_source"]


def account_features(accounts, subs, usage, tickets, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-account numeric and categorical features, none taken from churn events.

    Every branch is aggregated to one row per account before joining.
    """
    as_of = F.lit(as_date(as_of))
    sub_side = subs.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_subscriptions"),
        F.count_if(F.col("end_date").isNull()).alias("n_open"),
        F.count_if(F.col("end_date") < as_of).alias("n_ended"),
        F.count_if(F.col("is_trial") == F.lit(True)).alias("n_trial"),
        F.count_if(F.col("upgrade_flag") == F.lit(True)).alias("n_upgrades"),
        F.count_if(F.col("downgrade_flag") == F.lit(True)).alias("n_downgrades"),
        F.count_if(F.col("auto_renew_flag") == F.lit(True)).alias("n_auto_renew"),
        F.sum(F.coalesce("mrr_amount", F.lit(0))).cast("double").alias("total_mrr"),
        F.max("seats").alias("max_seats"),
        F.datediff(as_of, F.max("start_date")).alias("days_since_last_start"),
        F.datediff(as_of, F.max("end_date")).alias("days_since_last_end"),
    )
    owners = subs.filter(F.col("account_id").isNotNull()).select("subscription_id", "account_id")
    per_sub = usage.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("usage_count").alias("_usage"),
        F.sum("error_count").alias("_errors"),
        F.max(F.when(F.col("usage_date") <= as_of, F.col("usage_date"))).alias("_last"),
        F.sum(F.when(F.col("usage_date").between(F.date_sub(as_of, 89), as_of), F.col("usage_count"))).alias("_u90"),
        F.countDistinct("usage_date").alias("_days"),
    )
    usage_side = per_sub.join(owners, "subscription_id").groupBy("account_id").agg(
        F.sum("_rows").cast("double").alias("usage_rows"),
        F.sum("_usage").cast("double").alias("usage_total"),
        F.sum("_errors").cast("double").alias("usage_errors"),
        F.datediff(as_of, F.max("_last")).alias("days_since_last_usage"),
        F.sum("_u90").cast("double").alias("usage_last_90d"),
        F.sum("_days").cast("double").alias("active_days"),
    )
    feature_side = (
        usage.filter(F.col("feature_name").isNotNull())
        .select("subscription_id", "feature_name").distinct()
        .join(owners, "subscription_id")
        .groupBy("account_id").agg(F.countDistinct("feature_name").alias("distinct_features"))
    )
    ticket_side = tickets.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.count_if(F.col("priority").isin(*HIGH_PRIORITIES)).alias("n_high_priority"),
        F.count_if(F.col("escalation_flag") == F.lit(True)).alias("n_escalated"),
        F.count_if(F.col("closed_at").isNull()).alias("n_open_tickets"),
        F.avg("satisfaction_score").alias("mean_satisfaction"),
        F.avg("resolution_time_hours").alias("mean_resolution_hours"),
    )
    base = accounts.select(
        "account_id",
        "account_plan_tier",
        "industry",
        F.lower(F.trim("referral_source")).alias("referral_source"),
        F.coalesce(F.col("seats"), F.lit(0)).cast("double").alias("seats"),
        F.when(F.col("is_trial") == F.lit(True), 1.0).otherwise(0.0).alias("trial_account"),
        F.datediff(as_of, F.col("signup_date")).alias("tenure_days"),
    )
    joined = (
        base.join(sub_side, "account_id", "left")
        .join(usage_side, "account_id", "left")
        .join(feature_side, "account_id", "left")
        .join(ticket_side, "account_id", "left")
    )
    numeric = [c for c in joined.columns if c not in ("account_id", *CATEGORICAL)]
    filled = joined.select(
        "account_id",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in numeric],
    )
    return filled


def _numeric_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in ("account_id", "label", *CATEGORICAL)]


def propensity_pipeline(features: DataFrame) -> Pipeline:
    """Elastic-net logistic regression over one-hot categories and standardised numbers.

    The L1 part drops attributes that carry no churn signal instead of
    letting them fit noise, which a small or weakly informative training set
    would otherwise reward.
    """
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=_numeric_columns(features) + [f"{c}_vec" for c in CATEGORICAL], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.5,
                            standardization=True, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


# Regularisation strengths tried by cross-validation on the training accounts.
PROPENSITY_REG_GRID = [0.01, 0.02, 0.05, 0.1]


def churn_propensity(features: DataFrame, labels: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit on accounts outside the test set and score every account.

    The regularisation strength is chosen by 3-fold cross-validation (area
    under the ROC curve) on the training accounts only.

    ``labels`` holds ``account_id`` and ``is_churned``.  The fitted pipeline is
    saved to ``model_path`` when given, for scoring new accounts.
    """
    data = features.join(labels.select("account_id", "is_churned"), "account_id", "left").withColumn(
        "label", F.when(F.col("is_churned") == 1, 1.0).otherwise(0.0)
    ).drop("is_churned")
    # One row per account: materialise it once so cross-validation folds do not recompute it.
    checkpoint_root(data.sparkSession)
    data = data.checkpoint()
    pipeline = propensity_pipeline(features)
    lr = pipeline.getStages()[-1]
    grid = ParamGridBuilder().addGrid(lr.regParam, PROPENSITY_REG_GRID).build()
    search = CrossValidator(
        estimator=pipeline, estimatorParamMaps=grid, numFolds=3, seed=SEED, parallelism=len(PROPENSITY_REG_GRID),
        evaluator=BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC"),
    )
    model = search.fit(data.filter(~held_out("account_id"))).bestModel
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(data)
    return scored.select("account_id", vector_to_array("probability")[1].alias("churn_probability"))


def load_propensity_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# ---------------------------------------------------------------------------
# Churn reason from feedback text
# ---------------------------------------------------------------------------

def usable_feedback(churn: DataFrame) -> Column:
    return (F.col("feedback_text") != MISSING_FEEDBACK) & (F.trim(F.col("feedback_text")) != "")


@dataclass
class ReasonModel:
    """A multinomial naive Bayes model of churn reasons, held as two tables.

    ``classes`` has one row per reason: its log prior and the log weight of a
    known term that it was never given for.  ``terms`` has one row per term and
    reason seen together: what that adds to the log weight.
    """

    classes: DataFrame
    terms: DataFrame


def _feedback_tokens(churn: DataFrame, *columns: str) -> DataFrame:
    """One row per term of each event with usable feedback."""
    terms = F.split(F.lower("feedback_text"), TERM_SEPARATOR)
    return churn.filter(usable_feedback(churn)).select(*columns, F.explode(terms).alias("term")).filter("term <> ''")


def fit_reason_model(churn: DataFrame, root: str | None = None) -> ReasonModel:
    """Fit the reason classifier on labelled events with usable feedback outside the test set.

    Term counts are grouped and joined as tables, so neither the vocabulary nor
    the model has to fit the driver.  With ``root`` both tables are stored there.
    """
    train = churn.filter(usable_feedback(churn) & F.col("reason_code").isNotNull() & ~held_out("churn_event_id"))
    counts = _feedback_tokens(train, "reason_code").groupBy("reason_code", "term").agg(F.count(F.lit(1)).alias("n"))
    events, vocabulary = train.count(), counts.select("term").distinct().count()
    classes = (
        train.groupBy("reason_code").agg(F.count(F.lit(1)).alias("events"))
        .join(counts.groupBy("reason_code").agg(F.sum("n").alias("tokens")), "reason_code", "left")
        .select("reason_code", F.log(F.col("events") / events).alias("prior"),
                (-F.log(F.coalesce("tokens", F.lit(0)) + vocabulary + 1)).alias("unseen"))
    )
    terms = counts.select("reason_code", "term", F.log(F.col("n") + 1).alias("gain"))
    if root:
        return ReasonModel(write_table(classes, root, "classes"), write_table(terms, root, "terms"))
    return ReasonModel(classes, terms)


def load_reason_model(spark: SparkSession, root: str) -> ReasonModel:
    """The newest model that :func:`fit_reason_model` stored under ``root``."""
    return ReasonModel(read_table(spark, root, "classes"), read_table(spark, root, "terms"))


def predict_reasons(model: ReasonModel, churn: DataFrame) -> DataFrame:
    """Predicted reason of every event with usable feedback, one of the reasons seen in training.

    Terms unknown to the model count for nothing; equal scores go to the greatest reason.
    """
    found = _feedback_tokens(churn, "churn_event_id").join(model.terms, "term")
    gains = found.groupBy("churn_event_id", "reason_code").agg(F.sum("gain").alias("gain"))
    known = _feedback_tokens(churn, "churn_event_id").join(model.terms.select("term").distinct(), "term", "left_semi")
    sizes = known.groupBy("churn_event_id").agg(F.count(F.lit(1)).alias("known"))
    # Reasons are a handful of codes, so every event is scored against all of them.
    classes = [F.struct(*[F.lit(v).alias(c) for c, v in r.asDict().items()]) for r in model.classes.collect()]
    classes = F.array(*classes).cast("array<struct<reason_code:string,prior:double,unseen:double>>")
    every = churn.filter(usable_feedback(churn)).select("churn_event_id", F.inline(classes))
    score = F.col("prior") + F.coalesce("known", F.lit(0)) * F.col("unseen") + F.coalesce("gain", F.lit(0.0))
    scored = every.join(sizes, "churn_event_id", "left").join(gains, ["churn_event_id", "reason_code"], "left")
    # Rounded, so that the order in which gains were added never decides.
    best = F.max(F.struct(F.round(score, 9), "reason_code")).alias("best")
    return scored.groupBy("churn_event_id").agg(best).select("churn_event_id", F.col("best.reason_code").alias("predicted_reason"))


def churn_reason_from_feedback(churn: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit the reason classifier, save it when ``model_path`` is given, and label every usable event.

    Terms are lower-cased, so the case of the feedback never changes a prediction.
    """
    return predict_reasons(fit_reason_model(churn, model_path), churn)


# ---------------------------------------------------------------------------
# Behaviour clusters
# ---------------------------------------------------------------------------

CLUSTER_FEATURES = ["usage_rows", "usage_total", "active_days", "distinct_features", "n_tickets",
                    "n_high_priority", "total_mrr", "seats", "n_subscriptions", "tenure_days"]


def account_behaviour_clusters(features: DataFrame, k: int = 6) -> DataFrame:
    """K-means segments of accounts over standardised usage, support and revenue profiles.

    Heavy-tailed counts are log-scaled before standardising so that a few
    very large accounts do not form clusters of their own.
    """
    # One row per account: materialise it once, else each fit and the result read all usage again.
    checkpoint_root(features.sparkSession)
    features = features.select("account_id", *CLUSTER_FEATURES).checkpoint()
    logged = features.select(
        "account_id", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(c) for c in CLUSTER_FEATURES]
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED, maxIter=50),
    ])
    clustered = pipeline.fit(logged).transform(logged).select("account_id", F.col("cluster").cast("int"))
    return clustered.join(features, "account_id")


# ---------------------------------------------------------------------------
# Feedback topics
# ---------------------------------------------------------------------------

def churn_feedback_topics(churn: DataFrame, tickets: DataFrame, k: int = 5, top_terms: int = 8) -> DataFrame:
    """LDA themes of churn feedback with the high-priority ticket load of the accounts behind them.

    One row per topic and top term: the term's weight in the topic, the number
    of events whose dominant topic it is, and the mean number of high or
    urgent tickets of those events' accounts.
    """
    events = churn.filter(usable_feedback(churn)).select("churn_event_id", "account_id", "feedback_text")
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="feedback_text", outputCol="tokens", pattern=TERM_SEPARATOR, gaps=True,
                       toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="terms"),
        CountVectorizer(inputCol="terms", outputCol="features", vocabSize=2**31 - 1, minDF=1.0),
        LDA(k=k, maxIter=30, seed=SEED, optimizer="online", featuresCol="features"),
    ])
    model = pipeline.fit(events)
    vocabulary = model.stages[2].vocabulary
    lda = model.stages[3]
    spark = churn.sparkSession
    vocab = spark.createDataFrame(list(enumerate(vocabulary)), "term_index int, term string")
    described = lda.describeTopics(top_terms).select(
        "topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "t")
    ).select(
        F.col("topic").cast("int").alias("topic"),
        (F.col("pos") + 1).cast("int").alias("term_rank"),
        F.col("t.termIndices").cast("int").alias("term_index"),
        F.col("t.termWeights").alias("term_weight"),
    )
    terms = described.join(vocab, "term_index").drop("term_index")
    # Feedback without any term belongs to no topic.
    assigned = model.transform(events).where(F.size("terms") > 0).select(
        "account_id", F.array_position(
            vector_to_array("topicDistribution"), F.array_max(vector_to_array("topicDistribution"))
        ).cast("int").alias("_pos")
    ).withColumn("topic", F.col("_pos") - 1)
    load = tickets.groupBy("account_id").agg(
        F.count_if(F.col("priority").isin(*HIGH_PRIORITIES)).alias("_high")
    )
    per_topic = assigned.join(load, "account_id", "left").groupBy("topic").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(F.coalesce(F.col("_high"), F.lit(0))).alias("mean_high_priority_tickets"),
    )
    out = terms.join(per_topic, "topic", "left")
    return out.select(
        "topic", "term_rank", "term", "term_weight",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        "mean_high_priority_tickets",
    )
