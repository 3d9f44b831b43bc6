"""Detect likely typos in end dates, which would trigger notices years too early or too late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.functions.dates import date_of, due_date
from lapsewatch.operators.copies import count_distinct_rows
from lapsewatch.operators.joins import skew_join
from lapsewatch.operators.scans import SlicedWindowScan
from lapsewatch.sinks.scratch import materialized
from lapsewatch.sources.tables import TableSource, Tables

_DAYS_PER_MONTH = 365.25 / 12
_PLACEHOLDER_SHARE = 1 / 50

# Year offsets that replace the units, tens or hundreds digit of ``end_year`` with any other digit.
_TYPO_CANDIDATES_SQL = """flatten(transform(array(1, 10, 100), place ->
    transform(sequence(0, 9), digit -> int((digit - end_year div place % 10) * place))))"""


def suspect_end_dates(
    spark: SparkSession, source: TableSource, placeholder_terms: int = 5
) -> DataFrame:
    """Rank the subscriptions whose end date is probably mistyped, and suggest a correction.

    A term is suspect if it ends before it begins, or lasts more than twice the usual length for its
    service, unless its billing document ends on the same day. Its ``score`` grows with the distance
    from the usual lengths. It is higher if changing one digit of the year gives a length common for
    the service, and highest if that correction also moves the end closer to the document's end.

    An end date shared by at least ``placeholder_terms`` suspect terms and at least 2% of all suspect
    terms is a ``placeholder`` rather than a typo. Such terms rank last and get no suggested date.
    """
    tables = Tables.open(spark, source)
    term_days = F.datediff(due_date("end_ts"), date_of("begin_ts"))
    term_months = F.floor(term_days / _DAYS_PER_MONTH + 0.5).cast("int")
    terms_df = (
        tables["subscriptions"]
        .filter("begin_ts IS NOT NULL AND end_ts IS NOT NULL")
        .select(
            "subscription_id",
            "customer_id",
            "doc_id",
            "service_name",
            "begin_ts",
            "end_ts",
        )
        .withColumns(
            {
                "service": F.coalesce("service_name", F.lit("")),
                "term_months": term_months,
            }
        )
        .withColumn("end_year", F.year("end_ts"))
    )
    group_cols = ["service", "term_months", "end_year"]
    term_counts_df = count_distinct_rows(
        terms_df.select("subscription_id", *group_cols).distinct().select(*group_cols),
        "terms",
    )
    suspects_df = materialized(
        terms_df.join(
            materialized(_find_length_outliers(materialized(term_counts_df))),
            group_cols,
        )
        .filter("term_months > 0 OR end_ts <= begin_ts")
        .distinct()
        .withColumn("suggested_end_ts", F.expr("end_ts + make_ym_interval(slip)"))
    )
    placeholder_threshold = max(
        placeholder_terms, suspects_df.count() * _PLACEHOLDER_SHARE
    )
    placeholders_df = count_distinct_rows(
        suspects_df.select("end_ts"), "sharers"
    ).filter(F.col("sharers") >= placeholder_threshold)
    doc_ends_df = (
        tables["billing_docs"]
        .groupBy("doc_id")
        .agg(F.max("end_ts").alias("doc_end_ts"))
    )

    def days_from_doc_end(end_col: str) -> Column:
        return F.abs(F.datediff(due_date(end_col), due_date("doc_end_ts")))

    matches_doc_end = days_from_doc_end("end_ts").eqNullSafe(0) & (
        F.col("term_months") > 0
    )
    doc_supports_suggestion = days_from_doc_end("suggested_end_ts") < days_from_doc_end(
        "end_ts"
    )
    is_typo = F.isnull("sharers")
    typo_reason = F.expr("IF(end_ts <= begin_ts, 'ends_before_begin', 'too_long')")
    score = F.round(
        F.col("oddness") * F.when(doc_supports_suggestion, 1.5).otherwise(1), 6
    )
    scored_df = (
        skew_join(suspects_df, doc_ends_df, "doc_id", "left")
        # Safe to broadcast: at most 50 end dates can each account for 2% of the suspect terms.
        .join(F.broadcast(placeholders_df), "end_ts", "left")
        .filter(~matches_doc_end)
        .select(
            "subscription_id",
            "customer_id",
            "service_name",
            "begin_ts",
            "end_ts",
            F.when(is_typo, typo_reason).otherwise("placeholder").alias("reason"),
            "term_months",
            "usual_months",
            "doc_end_ts",
            F.when(is_typo, F.col("suggested_end_ts")).alias("suggested_end_ts"),
            F.when(is_typo, score).otherwise(0.0).alias("score"),
        )
    )
    with_sort_key_df = scored_df.withColumn("trust", -F.col("score"))
    ranked_df = SlicedWindowScan([]).numbered(
        with_sort_key_df, ["trust", "subscription_id"], "place"
    )
    return ranked_df.select("place", *scored_df.columns)


def _find_length_outliers(term_counts_df: DataFrame) -> DataFrame:
    """Find outlier term lengths per service and end year.

    ``oddness`` is the anomaly score and ``slip`` is the most likely correction in years. The usual
    length is the 95th percentile, capped at three times the median so that errors in a small service
    cannot dominate it. The calendar bounds the number of distinct lengths per service.
    """
    lengths_df = term_counts_df.groupBy("service", "term_months").agg(
        F.sum("terms").alias("terms")
    )
    service_window = Window.partitionBy("service")
    valid_count = F.expr("IF(term_months >= 0, terms, 0)")
    lengths_df = lengths_df.withColumn(
        "share", F.try_divide(valid_count, F.sum(valid_count).over(service_window))
    )
    lengths_df = lengths_df.withColumn(
        "up_to", F.sum("share").over(service_window.orderBy("term_months"))
    )

    def percentile(fraction: float) -> Column:
        return F.min(F.when(F.col("up_to") >= fraction, F.col("term_months"))).over(
            service_window
        )

    usual_months = F.greatest(F.least(percentile(0.95), 3 * percentile(0.5)), F.lit(1))
    lengths_df = lengths_df.withColumn("usual_months", usual_months)
    plausible_df = lengths_df.filter(
        "term_months BETWEEN 1 AND usual_months"
    ).selectExpr("service", "term_months AS repaired", "share AS support")
    deviation_sql = (
        "greatest(-term_months, term_months - usual_months, 1) / usual_months"
    )
    return (
        lengths_df.filter("term_months <= 0 OR term_months > 2 * usual_months")
        .join(term_counts_df.drop("terms"), ["service", "term_months"])
        .withColumn("slip", F.explode(F.expr(_TYPO_CANDIDATES_SQL)))
        .withColumn("repaired", F.expr("term_months + 12 * slip"))
        .join(plausible_df, ["service", "repaired"], "left")
        .groupBy("service", "term_months", "end_year", "usual_months")
        .agg(F.expr("max(IF(support IS NULL, NULL, struct(support, slip))) AS best"))
        .selectExpr(
            "service",
            "term_months",
            "end_year",
            "usual_months",
            "best.slip",
            f"log1p({deviation_sql}) * (0.1 + sqrt(coalesce(best.support, 0))) AS oddness",
        )
    )
