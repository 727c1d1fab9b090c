"""Train on confirmed fraud and score later transactions to detect fraud the four rules miss.

The model is a logistic regression, so its coefficients are interpretable. To avoid data leakage,
features use only the transaction itself, earlier transactions, the dimensions and the training
period.

All features have low cardinality, so identical examples are aggregated into weighted rows.
Training iterates over that table, which barely grows with transaction volume.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardloom.functions.times import instant
from cardloom.operators.joins import lookup_join
from cardloom.plans.fraud.labels import with_fraud_label
from cardloom.plans.fraud.rules import DEFAULT_RULES, with_fraud_flags
from cardloom.plans.scoring.habits import (
    build_card_profiles,
    get_enriched_transactions,
    with_card_profile,
)
from cardloom.plans.star import get_card_accounts
from cardloom.schema import CLIENTS, Table
from cardloom.sources.scratch import materialize, new_scratch_path
from cardloom.sources.tables import Tables
from cardloom.sources.warehouse import Warehouse, open_tables

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = datetime(2024, 2, 22)

SCORES = Table(
    "fraud_scores",
    {
        "trans_id": "string",
        "trans_date": "timestamp_ntz",
        "is_fraud": "boolean",
        "score": "double",
    },
)
MODEL_QUALITY = Table(
    "fraud_model_quality",
    {
        "model_path": "string",
        "scored": "bigint",
        "frauds": "bigint",
        "area_under_roc": "double",
    },
)

# Decays from 4 immediately after the client's previous transaction to 0 about two hours later.
_RECENCY_BUCKET = (
    "rint(4 * exp(((prev1.trans_date - trans_date) div interval '1' second) / 3600))"
)
_AMOUNT_BUCKET = "rint(2 * log_amount)"
_IS_NEW_CITY = "trans_date - first_in_city < interval '3' hour"

# SQL expression for each feature; nulls are imputed as 0.
FEATURES = {
    "succeeded": "coalesce(oper_result, '') not rlike '(?i)reject|timeout'",
    "is_payment": "oper_type = 'PAYMENT'",
    "is_withdrawal": "oper_type = 'WITHDRAWAL'",
    "brings_money": "oper_type in ('DEPOSIT', 'REFUND')",
    "at_atm": "terminal_type = 'ATM'",
    "at_night": "hour(trans_date) < 6",
    "amount": _AMOUNT_BUCKET,
    # Squared distance from the bucket of a typical amount (about 1,000).
    "extreme_amount": f"pow({_AMOUNT_BUCKET} - 14, 2)",
    "above_usual_amount": "rint(log_amount - try_divide(usual_sum, usual_count))",
    # Cash withdrawals should be a multiple of the banknote denomination.
    "odd_cash_amount": "oper_type = 'WITHDRAWAL' and amt % 50 != 0",
    "new_card": "trans_date - first_use < interval '3' hour",
    "new_city": _IS_NEW_CITY,
    "new_city_at_night": f"{_IS_NEW_CITY} and hour(trans_date) < 6",
    "other_city": "city != prev1.city",
    "haste": _RECENCY_BUCKET,
    "haste_in_new_city": f"if({_IS_NEW_CITY}, {_RECENCY_BUCKET}, 0)",
    "after_larger_refusal": "prev1.oper_result = 'REJECT' and prev1.amt > amt",
    "refusal_before_that": "prev2.oper_result = 'REJECT' and prev2.amt > amt",
    "city_hop": "city_hop",
    "decline_run": "decline_run",
    "expired_passport": "expired_passport",
    "expired_account": "expired_account",
}


def build_transaction_features(tables: Tables, cutoff: datetime) -> DataFrame:
    """Build each transaction's ``features``; card baseline amounts use data before ``cutoff``."""
    training_amount = F.when(F.col("trans_date") < instant(cutoff), F.col("log_amount"))
    baseline_aggs = {
        "usual_sum": F.sum(training_amount),
        "usual_count": F.count(training_amount),
    }
    transactions_df = get_enriched_transactions(tables)
    passports_df = tables.read(CLIENTS.current).select("client_id", "passport_valid_to")
    holders_df = lookup_join(get_card_accounts(tables), passports_df, "client_id")
    profiles_df = lookup_join(
        build_card_profiles(transactions_df, **baseline_aggs), holders_df, "card_num"
    )
    # Treat a card with an unknown holder as a separate client.
    activity_df = with_card_profile(transactions_df, profiles_df).withColumn(
        "client_id", F.expr("coalesce(client_id, 'card ' || card_num)")
    )
    feature_exprs = ", ".join(
        f"coalesce(double({sql}), 0)" for sql in FEATURES.values()
    )
    materialized_df = materialize(activity_df, "activity")
    return with_fraud_flags(
        materialized_df, ["trans_date", "trans_id"], DEFAULT_RULES
    ).selectExpr("trans_id", "trans_date", f"array({feature_exprs}) as features")


def train_model(labeled_df: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Fit the model on transactions and labels known before ``cutoff``; save it to a new path."""
    label = (F.col("confirmed_at") < instant(cutoff)).eqNullSafe(True).cast("double")
    train_df = labeled_df.filter(F.col("trans_date") < instant(cutoff)).select(
        "features", label
    )
    # Add one all-zero example per class as a prior, so training works with no confirmed fraud.
    prior_df = labeled_df.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        f"array_repeat(0d, {len(FEATURES)}) as features", "double(id) as label"
    )
    weighted_df = materialize(
        prior_df.union(train_df).groupBy("features", "label").count(), "examples"
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=40, tol=1e-4
    )
    estimator.fit(weighted_df.withColumn("features", array_to_vector("features"))).save(
        model_path
    )


def score_transactions(features_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``score``, the fraud probability predicted by the saved model."""
    model = LogisticRegressionModel.load(model_path)
    scored_df = model.transform(
        features_df.withColumn("features", array_to_vector("features"))
    )
    return scored_df.select(
        *features_df.columns, vector_to_array("probability")[1].alias("score")
    )


def evaluate_scores(scores_df: DataFrame) -> DataFrame:
    """Return one row with ROC AUC, the probability that fraud outranks a legitimate transaction.

    Scores are binned in 1% log-scale steps, so the window sorts under 3,000 rows at any volume.
    """
    bins_df = scores_df.groupBy(
        F.expr("floor(100 * ln(greatest(score, 1e-12))) as step")
    ).agg(
        F.expr("count_if(is_fraud) as frauds"),
        F.expr("count_if(not is_fraud) as honest"),
    )
    negatives_below = F.sum("honest").over(Window.orderBy("step")) - F.col("honest") / 2
    return bins_df.withColumn("outranked", negatives_below).selectExpr(
        "coalesce(sum(frauds + honest), 0) as scored",
        "coalesce(sum(frauds), 0) as frauds",
        "try_divide(sum(frauds * outranked), double(sum(frauds)) * sum(honest)) as area_under_roc",
    )


def store_scores(warehouse: Warehouse, labeled_df: DataFrame, model_path: str) -> None:
    """Score labeled transactions and write the scores and their evaluation metrics."""
    with warehouse.transaction("score-transactions") as txn:
        scores_df = score_transactions(labeled_df, model_path).select(*SCORES.columns)
        metrics_df = evaluate_scores(txn.replace(SCORES, scores_df).result().rows)
        metrics_write = txn.append(
            MODEL_QUALITY, metrics_df.withColumn("model_path", F.lit(model_path))
        )
    log.info(
        "quality of the fraud model: %s", metrics_write.result().rows.first().asDict()
    )


def train_and_score(
    tables: Tables,
    warehouse: Warehouse,
    model_path: str,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> None:
    """Train on the transactions before ``cutoff``; score the later ones with the saved model."""
    features_df = build_transaction_features(tables, cutoff)
    labeled_df = materialize(with_fraud_label(features_df, tables), "features")
    train_model(labeled_df, cutoff, model_path)
    store_scores(
        warehouse, labeled_df.filter(F.col("trans_date") >= instant(cutoff)), model_path
    )


def fraud_score_model(
    spark: SparkSession, location: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on transactions before ``cutoff`` and return fraud probabilities for the rest."""
    warehouse = Warehouse.scratch(spark)
    model_path = new_scratch_path(spark, "fraud-model")
    train_and_score(open_tables(spark, location), warehouse, model_path, cutoff)
    return warehouse.read(SCORES)
