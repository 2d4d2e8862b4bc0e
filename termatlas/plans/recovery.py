"""Simulate failure recovery: interrupt a reload, inspect the warehouse and rerun the reload."""

from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame

from termatlas.operators.keys import stack
from termatlas.plans.load import load_star, count_table_rows
from termatlas.schemas import STAR_TABLES
from termatlas.scratch import materialize
from termatlas.sources.warehouse import Warehouse


class InjectedLoadError(RuntimeError):
    """Raised deliberately to simulate a load failure."""


@dataclass(frozen=True)
class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails every load just before staging the `stop_before` table."""

    stop_before: str = "terms"

    def stage(self, load_id: int, name: str, df: DataFrame) -> None:
        if name == self.stop_before:
            raise InjectedLoadError(f"Stopped before {name}")
        super().stage(load_id, name, df)


def simulate_load_restart(
    initial_df: DataFrame,
    reload_df: DataFrame,
    aliases: DataFrame,
    groups: DataFrame,
    warehouse: Warehouse,
    stop_before: str = "terms",
) -> DataFrame:
    """Load `initial_df`, interrupt a load of `reload_df` between two tables, then restart it.

    Returns each table's reader-visible row count (`visible_rows`) per `phase`: stopped or restarted.
    """
    load_star(initial_df, aliases, groups, warehouse)
    with suppress(InjectedLoadError):
        failing_warehouse = FaultInjectingWarehouse(
            **vars(warehouse), stop_before=stop_before
        )
        load_star(reload_df, aliases, groups, failing_warehouse)
    stopped_counts = _count_visible_rows(warehouse)
    load_star(reload_df, aliases, groups, warehouse)
    return stack(
        "phase",
        {"stopped": stopped_counts, "restarted": _count_visible_rows(warehouse)},
    )


def _count_visible_rows(warehouse: Warehouse) -> DataFrame:
    views = {name: warehouse.table(name) for name in STAR_TABLES}
    return materialize(count_table_rows(views, "visible_rows"))
