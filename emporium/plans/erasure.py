"""Erase persons from every layer of a lake, so that no later refresh brings them back.

Every layer loses all rows of the persons' customer ids and orders, so silver and gold stand as if built from the rows
that are left.  They are built anew only if they lag behind bronze; otherwise the cost is that of finding the rows
and writing their partitions.

Earlier versions of the tables still hold the persons until their folders are deleted; :func:`folders_to_delete` lists
them for the storage's clean-up.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from emporium.entities import ENTITIES
from emporium.plans.gold import DEFAULT_AS_OF, GOLD_TABLES
from emporium.plans.refresh import note_as_current, refresh_if_stale
from emporium.plans.silver import TABLE_NAMES, TRANSFORMS, silver_keys
from emporium.sources.bronze import BronzeStore
from emporium.sources.lake import Lake
from emporium.sources.tables import LANDED, same_keys

#: Entities with personal rows, and what ties a row to a person.  They are erased in this order, and from bronze last: as
#: long as the headers and customers are in bronze, a run that was stopped finds the same orders again.
PERSONAL = {
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "order_id",
    "orders": "order_id",
    "customers": "customer_id",
}
#: Gold tables with personal rows: the column that ties a row to a person, and the id that it holds.
PERSONAL_GOLD = {
    "dim_customer": ("customer_key", "customer_id"),
    "fact_sales": ("order_id", "order_id"),
    "fact_logistics": ("order_id", "order_id"),
}


def personal_ids(lake: Lake, persons: DataFrame) -> dict[str, DataFrame]:
    """The customer ids and orders that any bronze row links to ``persons`` (customer_unique_id)."""
    bronze = BronzeStore(lake)
    customers = bronze.entity("customers").join(persons, "customer_unique_id", "left_semi").select("customer_id").distinct()
    customers = customers.checkpoint()
    orders = bronze.entity("orders").join(customers, "customer_id", "left_semi").select("order_id").distinct()
    return {"customer_id": customers, "order_id": orders.checkpoint()}


def _keep_reviews_of_others(lake: Lake, orders: DataFrame) -> None:
    """A review filed against ``orders`` and against someone else's order becomes the newest version of the latter."""
    reviews = BronzeStore(lake).entity("order_reviews")
    filed = reviews.join(orders, same_keys(reviews, orders, ["order_id"]), "left_semi").select("review_id").distinct().checkpoint()
    others = reviews.join(orders, same_keys(reviews, orders, ["order_id"]), "left_anti")
    others = others.join(filed, same_keys(others, filed, ["review_id"]), "left_semi").checkpoint()
    if not others.isEmpty():
        table = lake.table("silver", "order_reviews")
        table.upsert(TRANSFORMS["order_reviews"](others), silver_keys("order_reviews"), LANDED, table.version().notes)


def erase_persons(lake: Lake, persons: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> None:
    """Erase ``persons`` (customer_unique_id) from bronze, silver and gold."""
    refresh_if_stale(lake, PERSONAL, as_of)
    ids = personal_ids(lake, persons)
    _keep_reviews_of_others(lake, ids["order_id"])
    for entity, id in PERSONAL.items():
        lake.table("silver", TABLE_NAMES[entity]).remove(ids[id])
    for name, (column, id) in PERSONAL_GOLD.items():
        lake.table("gold", name).remove(ids[id].withColumnRenamed(id, column))
    for entity, id in PERSONAL.items():
        lake.table("bronze", entity).remove(ids[id])
    note_as_current(lake, PERSONAL, as_of)


def folders_to_delete(lake: Lake) -> list[str]:
    """Folders of earlier table versions, which still hold erased rows."""
    tables = [("bronze", entity) for entity in PERSONAL] + [("silver", TABLE_NAMES[entity]) for entity in PERSONAL]
    tables += [("gold", name) for name in GOLD_TABLES]
    return [folder for layer, name in tables for folder in lake.table(layer, name).unused_folders()]


def personal_row_counts(lake: Lake) -> dict[tuple[str, str], int]:
    """Rows per (layer, table) of the tables that hold personal rows; bronze under the names of the raw tables."""
    bronze = BronzeStore(lake)
    counts = {("bronze", ENTITIES[entity].raw_table): bronze.entity(entity).count() for entity in PERSONAL}
    counts |= {("silver", TABLE_NAMES[entity]): lake.table("silver", TABLE_NAMES[entity]).read().count() for entity in PERSONAL}
    return counts | {("gold", name): lake.table("gold", name).read().count() for name in PERSONAL_GOLD}
