"""The nine landed entities of the marketplace data.

Each entity is one CSV file per drop.  In the bronze layer every business
column is text, followed by three lineage columns.  The silver layer keeps
one row per key.
"""

from __future__ import annotations

from dataclasses import dataclass

LINEAGE_COLUMNS = ("run_date", "ingested_at", "source_file")


@dataclass(frozen=True)
class Entity:
    """A landed entity.

    ``name`` is the entity's landing and bronze name (also the file name
    stem, as in ``orders_00.csv``); ``raw_table`` is the name under which a
    folder of raw tables stores it; ``keys`` identify a row in silver;
    ``columns`` are the business columns in file order.
    """

    name: str
    raw_table: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]

    @property
    def all_columns(self) -> tuple[str, ...]:
        return self.columns + LINEAGE_COLUMNS


ORDERS = Entity(
    "orders",
    "order_headers",
    ("order_id",),
    (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
)
ORDER_ITEMS = Entity(
    "order_items",
    "order_items",
    ("order_id", "order_item_id"),
    (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
)
ORDER_PAYMENTS = Entity(
    "order_payments",
    "order_payments",
    ("order_id", "payment_sequential"),
    ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
)
ORDER_REVIEWS = Entity(
    "order_reviews",
    "order_reviews",
    ("review_id",),
    (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
)
PRODUCTS = Entity(
    "products",
    "products",
    ("product_id",),
    (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
)
CUSTOMERS = Entity(
    "customers",
    "customers",
    ("customer_id",),
    ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
)
SELLERS = Entity(
    "sellers",
    "sellers",
    ("seller_id",),
    ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
)
GEOLOCATION = Entity(
    "geolocation",
    "geolocation",
    ("geolocation_zip_code_prefix",),
    (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
)
CATEGORY_NAMES = Entity(
    "product_category_name_translation",
    "category_names",
    ("product_category_name",),
    ("product_category_name", "product_category_name_english"),
)

ENTITIES: dict[str, Entity] = {
    e.name: e
    for e in (
        ORDERS,
        ORDER_ITEMS,
        ORDER_PAYMENTS,
        ORDER_REVIEWS,
        PRODUCTS,
        CUSTOMERS,
        SELLERS,
        GEOLOCATION,
        CATEGORY_NAMES,
    )
}

BY_RAW_TABLE: dict[str, Entity] = {e.raw_table: e for e in ENTITIES.values()}

# The eight entities that have a silver table; the category translation has
# its own silver job that the refresh runs as well.
SILVER_ENTITIES = (
    "orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "geolocation",
    "customers",
    "sellers",
)
