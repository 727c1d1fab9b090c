"""Per-client streaming state whose update cost scales with the batch size.

Each batch appends new rows for its own clients, without sorting or rewriting those of other
clients. Stale rows are filtered out on read and removed by periodic compaction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardloom.operators.joins import lookup_join
from cardloom.operators.sequence import last_n_per_key
from cardloom.schema import Table
from cardloom.sources.transaction import Transaction


@dataclass(frozen=True)
class ClientState:
    """A state table where the last ``depth`` rows per ``client``, by ``order``, are current."""

    table: Table
    order: Sequence[str]
    depth: int = 1

    def current(self, df: DataFrame) -> DataFrame:
        return last_n_per_key(df, ["client"], self.order, self.depth)

    def of(self, txn: Transaction, clients_df: DataFrame) -> DataFrame:
        """Return the current state for the given clients, compacting the table if needed."""
        txn.compact(self.table, self.current)
        return self.current(
            lookup_join(txn.read(self.table), clients_df, "client", "semi")
        )


def materialize_batch_clients(txn: Transaction, batch_df: DataFrame) -> DataFrame:
    """Materialize a batch's distinct clients so Spark can tell whether to broadcast them."""
    return txn.keep(batch_df.select("client").distinct())
