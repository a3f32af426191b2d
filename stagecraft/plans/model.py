"""The bicycle retailer's staging tables and normalized model, as plain configuration.

Two flat staging tables (sales with product attributes inline, customers with the
address inline) are loaded into five tables: a sales fact, product, customer and
address dimensions, and a crosswalk from new product keys to the old product ids.
Varchar limits below are the declared column sizes of the source system.
"""

from __future__ import annotations

from stagecraft.operators.profile import Dependency
from stagecraft.spec import ForeignKey, TableSpec, text, typed

TRANSACTION_ORIG = TableSpec(
    "transaction_orig",
    (
        typed("transaction_id", "bigint"),
        typed("product_id", "int"),
        typed("customer_id", "bigint"),
        typed("transaction_date", "date"),
        typed("online_order", "boolean"),
        text("order_status", 16),
        text("brand", 128),
        text("product_line", 16),
        text("product_class", 16),
        text("product_size", 16),
        typed("list_price", "decimal(16,2)"),
        typed("standard_cost", "decimal(16,2)"),
    ),
)

CUSTOMER_ORIG = TableSpec(
    "customer_orig",
    (
        typed("customer_id", "bigint"),
        text("first_name", 64),
        text("last_name", 64),
        text("gender", 64),
        typed("dob", "date"),
        text("job_title", 128),
        text("job_industry_category", 128),
        text("wealth_segment", 64),
        text("deceased_indicator", 4),
        text("owns_car", 4),
        text("address", 512),
        text("postcode", 32),
        text("state", 64),
        text("country", 128),
        typed("property_valuation", "int"),
    ),
)

STAGING = {spec.name: spec for spec in (TRANSACTION_ORIG, CUSTOMER_ORIG)}

PRODUCTS_ID_CORR = TableSpec(
    "products_id_corr",
    (typed("product_id", "int", False), typed("product_id_old", "int", False)),
    primary_key=("product_id",),
)

PRODUCTS = TableSpec(
    "products",
    (
        typed("product_id", "int", False),
        text("brand", 128),
        text("product_line", 16),
        text("product_class", 16),
        text("product_size", 16),
    ),
    primary_key=("product_id",),
    foreign_keys=(ForeignKey(("product_id",), "products_id_corr", ("product_id",)),),
)

ADDRESSES = TableSpec(
    "addresses",
    (
        typed("address_id", "int", False),
        text("address", 512, False),
        text("postcode", 32, False),
        text("state", 64, False),
        text("country", 128, False),
    ),
    primary_key=("address_id",),
)

CUSTOMERS = TableSpec(
    "customers",
    (
        typed("customer_id", "bigint", False),
        text("first_name", 64, False),
        text("last_name", 64),
        text("gender", 64, False),
        typed("dob", "date"),
        text("job_title", 128),
        text("job_industry_category", 128),
        text("wealth_segment", 64, False),
        typed("deceased_indicator", "boolean", False),
        typed("owns_car", "boolean", False),
        typed("address_id", "int", False),
        typed("property_valuation", "int", False),
    ),
    primary_key=("customer_id",),
    foreign_keys=(ForeignKey(("address_id",), "addresses", ("address_id",)),),
)

TRANSACTIONS = TableSpec(
    "transactions",
    (
        typed("transaction_id", "bigint", False),
        typed("product_id", "int", False),
        typed("customer_id", "bigint", False),
        typed("transaction_date", "date", False),
        typed("online_order", "boolean", False),
        text("order_status", 16, False),
        typed("list_price", "decimal(16,2)", False),
        typed("standard_cost", "decimal(16,2)"),
    ),
    primary_key=("transaction_id",),
    foreign_keys=(
        ForeignKey(("product_id",), "products", ("product_id",)),
        ForeignKey(("customer_id",), "customers", ("customer_id",)),
    ),
)

# Parents first, the order in which the tables are loaded.
TARGETS = {spec.name: spec for spec in (PRODUCTS_ID_CORR, PRODUCTS, ADDRESSES, CUSTOMERS, TRANSACTIONS)}

PRODUCT_ATTRIBUTES = ["brand", "product_line", "product_class", "product_size"]
PRODUCT_VARIANT = ["product_id", *PRODUCT_ATTRIBUTES]
ADDRESS_COLUMNS = ["address", "postcode", "state", "country"]

# Text flags of customer_orig and the exact token that converts to true.
FLAG_TOKENS = {"deceased_indicator": "Y", "owns_car": "Yes"}

# Stand-in tokens that mean "unknown" without being NULL or empty.
PLACEHOLDER_TOKENS = ["n/a"]

# Unknown member of the address dimension.
UNKNOWN_ADDRESS_ID = -1
UNKNOWN_ADDRESS = {"address": "UNKNOWN", "postcode": "UNKNOWN", "state": "UNKNOWN", "country": "UNKNOWN"}

# Values of a placeholder customer added for a customer id seen only in sales.
PLACEHOLDER_CUSTOMER = {
    "first_name": "UNKNOWN",
    "last_name": "",
    "gender": "UNKNOWN",
    "dob": "0001-01-01",
    "job_title": "",
    "job_industry_category": "",
    "wealth_segment": "UNKNOWN",
    "deceased_indicator": False,
    "owns_car": False,
    "address_id": UNKNOWN_ADDRESS_ID,
    "property_valuation": -1,
}

# Suspected dependencies tested against the data.
PRODUCT_DEPENDENCY = Dependency(("product_id",), tuple(PRODUCT_ATTRIBUTES))
ADDRESS_DEPENDENCY = Dependency(("address", "state", "country"), ("postcode",))

# Column sets tested as keys of the staging tables.
CANDIDATE_KEYS = [
    ("customer_orig", ["customer_id"]),
    ("customer_orig", ["first_name", "last_name", "dob", "address"]),
    ("transaction_orig", ["transaction_id"]),
    ("transaction_orig", ["customer_id", "transaction_date"]),
]
