"""Confirmed fraud labels, derived from transactions that cardholders disputed as fraudulent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators.joins import lookup_join
from cardloom.operators.picking import first_per_key
from cardloom.schema import CHARGEBACKS, FACTS
from cardloom.sources.scratch import materialize
from cardloom.sources.tables import Tables
from cardloom.sources.warehouse import Warehouse


def add_disputes(warehouse: Warehouse, disputes: DataFrame) -> None:
    """Deduplicate disputes by ``chargeback_id`` and append those not already stored."""
    with warehouse.transaction("add-disputes") as txn:
        new_disputes = first_per_key(disputes, ["chargeback_id"], ["filed_at"])
        if txn.base.has_table(CHARGEBACKS):
            new_disputes = new_disputes.join(
                txn.read(CHARGEBACKS), "chargeback_id", "anti"
            )
        txn.append(CHARGEBACKS, new_disputes)


def read_confirmed_fraud(tables: Tables) -> DataFrame:
    """Return each fraudulent ``trans_id`` with its first fraud dispute time as ``confirmed_at``."""
    disputes = tables.read(CHARGEBACKS).filter("reason = 'FRAUD'")
    return disputes.groupBy("trans_id").agg(F.expr("min(filed_at) as confirmed_at"))


def with_fraud_label(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``is_fraud`` and ``confirmed_at`` columns."""
    labelled = lookup_join(df, read_confirmed_fraud(tables), "trans_id")
    return labelled.selectExpr("*", "confirmed_at is not null as is_fraud")


def defrauded_cards(tables: Tables) -> DataFrame:
    """Return each card with confirmed fraud and its earliest fraud time as ``first_fraud``."""
    fraud_facts = lookup_join(
        tables.read(FACTS), read_confirmed_fraud(tables), "trans_id", "semi"
    )
    cards = fraud_facts.groupBy("card_num").agg(
        F.expr("min(trans_date) as first_fraud")
    )
    return materialize(cards, "defrauded-cards")
