"""Predict each term's renewal probability, so that staff can call at-risk customers first."""

from __future__ import annotations

from datetime import datetime, timedelta
from os import PathLike

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import (
    date_of,
    due_date,
    ends_after,
    timestamp_ntz_lit,
    start_of_day,
)
from lapsewatch.operators.copies import count_distinct_rows
from lapsewatch.operators.joins import union_by_name
from lapsewatch.operators.scans import SlicedWindowScan
from lapsewatch.plans.recipients import get_staff_memberships
from lapsewatch.plans.register import filter_known_customers
from lapsewatch.plans.terms import (
    GRACE_DAYS,
    get_expiring_billed_terms,
    get_term_outcomes,
)
from lapsewatch.plans.watched import within_days
from lapsewatch.settings import DEFAULT_SETTINGS, Settings
from lapsewatch.sinks.folders import Folder
from lapsewatch.sinks.scratch import OutputPath, materialized, resolve_output_folder
from lapsewatch.sinks.versions import VersionStore
from lapsewatch.sources.tables import TableSource, Tables

_NUM_HASHED_FEATURES = 1 << 12


def _categorical_features() -> dict[str, Column]:
    """Return categorical features that use only the term and earlier terms, to avoid leakage."""
    due_col = due_date("end_ts")
    return {
        "service": F.col("service_name"),
        "length_class": F.floor(
            2 * F.log2(F.datediff(due_col, date_of("begin_ts")) + 1)
        ),
        # A term that ends partway through a day was usually terminated early.
        "ends_with_day": F.col("end_ts") <= due_col.cast("timestamp_ntz"),
        "due_month": F.month(due_col),
        "loyalty": F.least("earlier_terms", F.lit(6)),
        "start_class": F.signum(
            F.datediff(date_of("begin_ts"), due_date("earlier_end_ts"))
        ),
    }


def _with_features(df: DataFrame) -> DataFrame:
    feature_cols = list(_categorical_features())
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(df)


def train(terms_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on terms with a known ``renewed`` label.

    Terms with identical features and label are aggregated into one weighted row, so the data is
    read once and the iterations run on a table that barely grows with the input. One unit of weight
    per class acts as a prior, which keeps the fit well defined when terms are few or all identical.
    """
    training_df = count_distinct_rows(
        terms_df.withColumns(_categorical_features()).select(
            *_categorical_features(), "renewed"
        ),
        "weight",
    )
    prior_df = terms_df.sparkSession.sql(
        "SELECT explode(array(true, false)) AS renewed, 1L AS weight"
    )
    # Sort the rows so that the sums, and therefore the model, are the same on every run.
    training_df = materialized(
        union_by_name([training_df, prior_df]).orderBy(*training_df.columns)
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-4, standardization=False, maxIter=40, tol=1e-5
    )
    return regression.fit(
        _with_features(training_df).withColumn("label", F.expr("double(renewed)"))
    )


def _is_training_row(settings: Settings) -> Column:
    return F.col("end_ts") < timestamp_ntz_lit(datetime(settings.today.year - 1, 1, 1))


def _train_and_save(
    terms_df: DataFrame, settings: Settings, model_store: VersionStore
) -> None:
    with model_store.draft() as folder:
        train(terms_df.filter(_is_training_row(settings))).save((folder / "model").path)


def score_renewals(terms_df: DataFrame, model_store: VersionStore) -> DataFrame:
    """Add ``renew_probability`` to each term using the latest saved model."""
    model = LogisticRegressionModel.load((model_store.current().folder / "model").path)
    predictions_df = model.transform(
        _with_features(terms_df.withColumns(_categorical_features()))
    )
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return predictions_df.select(
        *terms_df.columns, probability.alias("renew_probability")
    )


def renewal_prediction(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    target: OutputPath = None,
) -> DataFrame:
    """Train the renewal model, save it to ``target``, and score the held-out terms.

    Terms that ended before last year form the training set. Later terms are labeled ``test`` rows
    if their grace period is over, and unlabeled ``score`` rows otherwise.
    """
    test_cutoff = timestamp_ntz_lit(
        start_of_day(settings.today) - timedelta(days=GRACE_DAYS + 1)
    )
    terms_df = materialized(get_term_outcomes(Tables.open(spark, source), history=True))

    model_store = VersionStore(resolve_output_folder(spark, target, "renewal-model"))
    _train_and_save(terms_df, settings, model_store)

    has_outcome = F.col("end_ts") < test_cutoff
    return score_renewals(
        terms_df.filter(~_is_training_row(settings)), model_store
    ).select(
        "subscription_id",
        F.when(has_outcome, "test").otherwise("score").alias("split"),
        F.when(has_outcome, F.col("renewed")).alias("renewed"),
        "renew_probability",
    )


def renewal_scores(
    spark: SparkSession,
    source: TableSource,
    models: str | PathLike[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score terms that have not ended or been renewed, using the model saved in ``models``."""
    terms_df = get_term_outcomes(Tables.open(spark, source), history=True)
    open_terms_df = terms_df.filter(ends_after("end_ts", settings.now)).filter(
        "NOT renewed"
    )
    return score_renewals(open_terms_df, VersionStore(Folder(spark, models))).select(
        "subscription_id", "customer_id", "service_name", "end_ts", "renew_probability"
    )


def renewals_at_risk(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    target: OutputPath = None,
) -> DataFrame:
    """Rank the customers on each staff group's call list by expected number of lapses.

    A subscription is *open* if it ends within the look-ahead window and has no renewal.
    ``expected_lapses`` sums the lapse probabilities of a customer's open subscriptions, using the
    model saved in ``target``. Subscriptions that are not a term of a subscription line cannot be
    scored and are counted separately. If ``target`` holds no model, one is trained and saved first.
    Customers without a staff group are ranked together under a null ``group_id``.
    """
    tables = Tables.open(spark, source)
    model_store = VersionStore(resolve_output_folder(spark, target, "renewal-model"))
    if model_store.latest() is None:
        _train_and_save(get_term_outcomes(tables, history=True), settings, model_store)

    expiring_df = get_expiring_billed_terms(tables, settings)
    terms_df = get_term_outcomes(tables, history=True, among=expiring_df).filter(
        within_days(settings)("end_ts")
    )
    scores_df = score_renewals(terms_df, model_store).select(
        "subscription_id", "renewed", "renew_probability"
    )
    # Probabilities have six decimal places, so summing them as decimals is exact in any order.
    expected_lapses = F.zeroifnull(
        F.sum(1 - F.col("renew_probability").cast("decimal(7, 6)"))
    )
    per_customer_df = (
        expiring_df.join(scores_df, "subscription_id", "left")
        .filter("renewed IS NOT TRUE")
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS open_count"),
            F.expr("count_if(renewed IS NULL) AS unscored_count"),
            F.expr("min(end_ts) AS first_end_ts"),
            expected_lapses.cast("double").alias("expected_lapses"),
        )
    )
    risks_df = materialized(filter_known_customers(per_customer_df, tables))
    groups_df = get_staff_memberships(tables, settings.codes, risks_df).select(
        "customer_id", "group_id"
    )
    call_lists_df = risks_df.join(groups_df, "customer_id", "left").withColumn(
        "calm", -F.col("expected_lapses")
    )
    ranked_df = SlicedWindowScan(["group_id"]).numbered(
        call_lists_df, ["calm", "customer_id"], "place"
    )
    return ranked_df.select("group_id", "customer_id", "place", *risks_df.columns[1:])
