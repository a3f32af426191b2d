"""The staging-to-model load: surrogate keys, dimensions, placeholders, facts, checks.

:class:`RetailLoad` builds the five normalized tables from the two staging tables.
Surrogate numbers are computed once per load (two checkpointed key maps: product
variants and address tuples) and every table that needs them reads the same map, so
the crosswalk, the product dimension and the facts always agree.

Numbering rule, shared by both maps: distinct tuples, NULL equal to NULL, text byte
for byte, numbered 1..N in ascending tuple order with NULL after every value and
strings in code-point order. The same input therefore always gets the same numbers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.operators.constraints import assert_primary_key, assert_valid, validate_tables
from stagecraft.operators.keys import NumberedTuples, attach_keys, broadcast_limit, number_tuples
from stagecraft.operators.normalize import add_unknown_member, conform_dimension, infer_missing_members, load_fact
from stagecraft.operators.profile import reconcile_counts
from stagecraft.operators.relational import add_column_default, update_from
from stagecraft.plans.model import (
    ADDRESS_COLUMNS,
    CUSTOMER_ORIG,
    CUSTOMERS,
    FLAG_TOKENS,
    PLACEHOLDER_CUSTOMER,
    PRODUCT_ATTRIBUTES,
    PRODUCT_VARIANT,
    TARGETS,
    TRANSACTION_ORIG,
    TRANSACTIONS,
    UNKNOWN_ADDRESS,
    UNKNOWN_ADDRESS_ID,
)
from stagecraft.session import new_work_dir
from stagecraft.sources.staging import read_staging
from stagecraft.sources.tables import build_once, write_tables_together

PRODUCT_KEY = "__product_key"


class RetailLoad:
    """Lazily built normalized tables for one pair of staging tables."""

    def __init__(self, transactions: DataFrame, customers: DataFrame) -> None:
        self.staged_transactions = transactions
        self.staged_customers = customers

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> RetailLoad:
        return cls(read_staging(spark, source_dir, TRANSACTION_ORIG), read_staging(spark, source_dir, CUSTOMER_ORIG))

    # -- key maps (each computed once) ------------------------------------------------

    @cached_property
    def variants(self) -> NumberedTuples:
        """Product variant -> new product key."""
        return number_tuples(self.staged_transactions, PRODUCT_VARIANT, PRODUCT_KEY)

    @cached_property
    def address_keys(self) -> NumberedTuples:
        """Address tuple -> address_id."""
        return number_tuples(self.staged_customers, ADDRESS_COLUMNS, "address_id")

    # -- staging rows with keys ----------------------------------------------------------

    def transactions_with_product_keys(self, name: str = "product_id_new") -> DataFrame:
        return attach_keys(self.staged_transactions, self.variants).withColumnRenamed(PRODUCT_KEY, name)

    def customers_with_address_keys(self) -> DataFrame:
        return attach_keys(self.staged_customers, self.address_keys)

    def transactions_with_strict_keys(self) -> DataFrame:
        """The in-place update with plain equality: rows holding a NULL keep key 0."""
        target = add_column_default(self.staged_transactions, "product_id_new", "int", 0)
        source = self.variants.df.withColumnRenamed(PRODUCT_KEY, "__new_key")
        return update_from(target, source, PRODUCT_VARIANT, {"product_id_new": "__new_key"}, null_safe=False)

    # -- the five tables -------------------------------------------------------------

    def products_id_corr(self) -> DataFrame:
        return self.variants.df.select(F.col(PRODUCT_KEY).alias("product_id"), F.col("product_id").alias("product_id_old"))

    def products(self) -> DataFrame:
        return self.variants.df.select(F.col(PRODUCT_KEY).alias("product_id"), *PRODUCT_ATTRIBUTES)

    def addresses(self) -> DataFrame:
        numbered = self.address_keys.df.select("address_id", *ADDRESS_COLUMNS)
        return add_unknown_member(numbered, "address_id", UNKNOWN_ADDRESS_ID, UNKNOWN_ADDRESS)

    def staged_customer_rows(self) -> DataFrame:
        return conform_dimension(self.customers_with_address_keys(), CUSTOMERS, FLAG_TOKENS)

    def placeholder_customers(self) -> DataFrame:
        return infer_missing_members(self.staged_customer_rows(), self.staged_transactions, "customer_id", PLACEHOLDER_CUSTOMER)

    def customers(self) -> DataFrame:
        return self.staged_customer_rows().unionByName(self.placeholder_customers())

    def transactions(self) -> DataFrame:
        return load_fact(self.transactions_with_product_keys(PRODUCT_KEY), TRANSACTIONS, {"product_id": PRODUCT_KEY})

    def tables(self) -> dict[str, DataFrame]:
        """All five tables, parents first."""
        return {
            "products_id_corr": self.products_id_corr(),
            "products": self.products(),
            "addresses": self.addresses(),
            "customers": self.customers(),
            "transactions": self.transactions(),
        }

    def violations(self) -> DataFrame:
        return validate_tables(build_once(self.staged_transactions.sparkSession, self.tables()), TARGETS)

    def write(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Validate, then write all five tables under ``output_dir`` or none of them.

        Returns one row per written table with its row count, read back from the
        written files. The tables are built once, in a scratch folder, for the checks and
        the writers; nothing reaches ``output_dir`` until every check has passed.
        """
        tables = build_once(spark, self.tables())
        assert_valid(validate_tables(tables, TARGETS))
        paths = write_tables_together(spark, tables, output_dir)
        frames = [
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name, path in paths.items()
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


# --- jobs -----------------------------------------------------------------------------------


def load_products_id_corr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crosswalk from each new product key to its old product id."""
    return RetailLoad.from_dir(spark, source_dir).products_id_corr()


def load_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: one row per attribute variant under its new key."""
    return RetailLoad.from_dir(spark, source_dir).products()


def load_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address dimension: one row per distinct address tuple plus the unknown address -1."""
    return RetailLoad.from_dir(spark, source_dir).addresses()


def load_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with boolean flags, address keys and placeholder customers.

    A repeated or NULL staged customer id breaks the primary key and fails the job.
    """
    load = RetailLoad.from_dir(spark, source_dir)
    assert_primary_key(load.staged_customers, ["customer_id"], "customers")
    return load.customers()


def load_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact with the new product key and without product attributes.

    A repeated or NULL staged sale id breaks the primary key and fails the job.
    """
    load = RetailLoad.from_dir(spark, source_dir)
    assert_primary_key(load.staged_transactions, ["transaction_id"], "transactions")
    return load.transactions()


def assign_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged sale with the new key of its product variant (NULL matching NULL)."""
    return RetailLoad.from_dir(spark, source_dir).transactions_with_product_keys()


def assign_address_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged customer with the surrogate key of its address tuple."""
    return RetailLoad.from_dir(spark, source_dir).customers_with_address_keys()


def update_product_keys_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """The original in-place key update: plain equality, so a NULL attribute keeps key 0."""
    return RetailLoad.from_dir(spark, source_dir).transactions_with_strict_keys()


def product_key_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per old product id: new keys created, their range, and the sales they carry."""
    load = RetailLoad.from_dir(spark, source_dir)
    fan = load.products_id_corr().groupBy("product_id_old").agg(
        F.count(F.lit(1)).alias("new_keys"),
        F.min("product_id").alias("smallest_key"),
        F.max("product_id").alias("largest_key"),
    )
    used = load.staged_transactions.groupBy(F.col("product_id").alias("__old")).agg(F.count(F.lit(1)).alias("rows"))
    return fan.join(used, fan["product_id_old"].eqNullSafe(used["__old"])).select(
        "product_id_old", "new_keys", "smallest_key", "largest_key", "rows"
    )


def product_price_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per new product key: how much list price and standard cost vary across its sales.

    The model keeps both prices on the sale, not on the product. This job tests that
    choice: a product variant whose prices never vary could carry them itself, while
    one with several prices shows they belong to the sale. Distinct counts ignore NULL.
    """
    keyed = RetailLoad.from_dir(spark, source_dir).transactions_with_product_keys("__key")
    return keyed.groupBy(F.col("__key").alias("product_id")).agg(
        F.min("product_id").alias("product_id_old"),
        F.count(F.lit(1)).alias("sales"),
        F.count_distinct("list_price").alias("list_prices"),
        F.min("list_price").alias("min_list_price"),
        F.max("list_price").alias("max_list_price"),
        F.count_distinct("standard_cost").alias("standard_costs"),
        F.min("standard_cost").alias("min_standard_cost"),
        F.max("standard_cost").alias("max_standard_cost"),
    )


def infer_missing_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placeholder customers for every customer id that sales use but customers lack."""
    return RetailLoad.from_dir(spark, source_dir).placeholder_customers()


def validate_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys, required columns, references and sizes of the five tables; no rows means valid."""
    return RetailLoad.from_dir(spark, source_dir).violations()


def normalize_model(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole load: build, validate and write the five tables together to a new folder."""
    load = RetailLoad.from_dir(spark, source_dir)
    return load.write(spark, output_dir or new_work_dir(spark, "normalized"))


def reconcile_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each normalized table's row count against the count its rule predicts from staging."""
    load = RetailLoad.from_dir(spark, source_dir)
    tx, cu = load.staged_transactions, load.staged_customers

    def rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n"))

    orphan_keys = tx.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().join(
        cu.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    expected_customers = rows(cu).unionByName(rows(orphan_keys)).agg(F.sum("n").alias("n"))
    variants = rows(tx.select(*PRODUCT_VARIANT).distinct())
    addresses = rows(cu.select(*ADDRESS_COLUMNS).distinct()).select((F.col("n") + 1).alias("n"))
    checks = [
        ("transactions", rows(load.transactions()), rows(tx)),
        ("customers", rows(load.customers()), expected_customers),
        ("products", rows(load.products()), variants),
        ("products_id_corr", rows(load.products_id_corr()), variants),
        ("addresses", rows(load.addresses()), addresses),
        (
            "old_product_ids",
            tx.agg(F.count_distinct("product_id")),
            load.products_id_corr().agg(F.count_distinct("product_id_old")),
        ),
    ]
    return reconcile_counts(checks)


def denormalize_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the staged sales from the fact, product and crosswalk tables."""
    load = RetailLoad.from_dir(spark, source_dir)
    dims = load.products().join(load.products_id_corr(), "product_id").withColumnRenamed("product_id", "__key")
    if 0 < load.variants.estimated_bytes <= broadcast_limit(spark):
        dims = F.broadcast(dims)
    facts = load.transactions()
    joined = facts.join(dims, facts["product_id"] == dims["__key"])
    return joined.select(
        "transaction_id",
        F.col("product_id_old").alias("product_id"),
        "customer_id",
        "transaction_date",
        "online_order",
        "order_status",
        *PRODUCT_ATTRIBUTES,
        "list_price",
        "standard_cost",
    )


def customer_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the staged customers (flags as booleans) from the customer and address tables."""
    load = RetailLoad.from_dir(spark, source_dir)
    staged_ids = load.staged_customers.select(F.col("customer_id").alias("__id")).distinct()
    customers = load.customers()
    real = customers.join(staged_ids, customers["customer_id"] == staged_ids["__id"], "left_semi")
    joined = real.join(load.addresses().withColumnRenamed("address_id", "__aid"), F.col("address_id") == F.col("__aid"))
    return joined.select(*CUSTOMER_ORIG.names)


# --- reference SQL ------------------------------------------------------------------------

VARIANT_KEYS_SQL = """
variant_keys as (
  select pid, b, l, c, s,
         (row_number() over (order by pid asc nulls last, b asc nulls last, l asc nulls last,
                                      c asc nulls last, s asc nulls last))::int as k
  from (select distinct product_id as pid, brand as b, product_line as l, product_class as c, product_size as s
        from transaction_orig))
"""

ADDRESS_KEYS_SQL = """
address_keys as (
  select a, p, st, co,
         (row_number() over (order by a asc nulls last, p asc nulls last, st asc nulls last, co asc nulls last))::int as k
  from (select distinct address as a, postcode as p, state as st, country as co from customer_orig))
"""

VARIANT_MATCH_SQL = (
    "t.product_id is not distinct from v.pid and t.brand is not distinct from v.b and t.product_line is not distinct from v.l "
    "and t.product_class is not distinct from v.c and t.product_size is not distinct from v.s"
)

ADDRESS_MATCH_SQL = (
    "c.address is not distinct from ak.a and c.postcode is not distinct from ak.p "
    "and c.state is not distinct from ak.st and c.country is not distinct from ak.co"
)

PRODUCTS_ID_CORR_SQL = f"with {VARIANT_KEYS_SQL} select k as product_id, pid as product_id_old from variant_keys"

PRODUCTS_SQL = (
    f"with {VARIANT_KEYS_SQL} select k as product_id, b as brand, l as product_line, c as product_class, s as product_size "
    "from variant_keys"
)

ADDRESSES_SQL = f"""
with {ADDRESS_KEYS_SQL}
select k as address_id, a as address, p as postcode, st as state, co as country from address_keys
union all select -1, 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN'
"""

PLACEHOLDER_CUSTOMERS_SQL = """
select distinct t.customer_id, 'UNKNOWN' as first_name, '' as last_name, 'UNKNOWN' as gender, date '0001-01-01' as dob,
       '' as job_title, '' as job_industry_category, 'UNKNOWN' as wealth_segment, false as deceased_indicator,
       false as owns_car, -1 as address_id, -1 as property_valuation
from transaction_orig t
where t.customer_id is not null and not exists (select 1 from customer_orig c where c.customer_id = t.customer_id)
"""

CUSTOMERS_SQL = f"""
with {ADDRESS_KEYS_SQL}
select c.customer_id, c.first_name, c.last_name, c.gender, c.dob, c.job_title, c.job_industry_category, c.wealth_segment,
       c.deceased_indicator = 'Y' as deceased_indicator, c.owns_car = 'Yes' as owns_car, ak.k as address_id, c.property_valuation
from customer_orig c join address_keys ak on {ADDRESS_MATCH_SQL}
union all
{PLACEHOLDER_CUSTOMERS_SQL}
"""

TRANSACTIONS_SQL = f"""
with {VARIANT_KEYS_SQL}
select t.transaction_id, v.k as product_id, t.customer_id, t.transaction_date, t.online_order, t.order_status,
       t.list_price, t.standard_cost
from transaction_orig t join variant_keys v on {VARIANT_MATCH_SQL}
"""

PRODUCT_KEYS_SQL = f"with {VARIANT_KEYS_SQL} select t.*, v.k as product_id_new from transaction_orig t join variant_keys v on {VARIANT_MATCH_SQL}"

ADDRESS_KEYS_ASSIGNED_SQL = f"with {ADDRESS_KEYS_SQL} select c.*, ak.k as address_id from customer_orig c join address_keys ak on {ADDRESS_MATCH_SQL}"

PRODUCT_PRICE_DRIFT_SQL = f"""
with {VARIANT_KEYS_SQL}
select v.k as product_id, min(t.product_id) as product_id_old, count(*) as sales,
  count(distinct t.list_price) as list_prices, min(t.list_price) as min_list_price, max(t.list_price) as max_list_price,
  count(distinct t.standard_cost) as standard_costs, min(t.standard_cost) as min_standard_cost, max(t.standard_cost) as max_standard_cost
from transaction_orig t join variant_keys v on {VARIANT_MATCH_SQL}
group by v.k
"""

STRICT_PRODUCT_KEYS_SQL = f"""
with {VARIANT_KEYS_SQL}
select t.*, coalesce(v.k, 0) as product_id_new from transaction_orig t left join variant_keys v
  on t.product_id = v.pid and t.brand = v.b and t.product_line = v.l and t.product_class = v.c and t.product_size = v.s
"""

PRODUCT_KEY_FANOUT_SQL = f"""
with {VARIANT_KEYS_SQL},
fan as (select pid, count(*) as new_keys, min(k) as smallest_key, max(k) as largest_key from variant_keys group by pid),
used as (select product_id, count(*) as rows from transaction_orig group by product_id)
select f.pid as product_id_old, f.new_keys, f.smallest_key, f.largest_key, u.rows
from fan f join used u on f.pid is not distinct from u.product_id
"""

NORMALIZED_COUNTS_SQL = f"""
select 'products_id_corr' as table_name, count(*) as row_count from ({PRODUCTS_ID_CORR_SQL})
union all select 'products', count(*) from ({PRODUCTS_SQL})
union all select 'addresses', count(*) from ({ADDRESSES_SQL})
union all select 'customers', count(*) from ({CUSTOMERS_SQL})
union all select 'transactions', count(*) from transaction_orig
"""

RECONCILE_LOAD_COUNTS_SQL = f"""
select 'transactions' as label, (select count(*) from ({TRANSACTIONS_SQL})) as actual, (select count(*) from transaction_orig) as expected
union all select 'customers', (select count(*) from ({CUSTOMERS_SQL})),
  (select count(*) from customer_orig) + (select count(*) from ({PLACEHOLDER_CUSTOMERS_SQL}))
union all select 'products', (select count(*) from ({PRODUCTS_SQL})),
  (select count(*) from (select distinct product_id, brand, product_line, product_class, product_size from transaction_orig))
union all select 'products_id_corr', (select count(*) from ({PRODUCTS_ID_CORR_SQL})),
  (select count(*) from (select distinct product_id, brand, product_line, product_class, product_size from transaction_orig))
union all select 'addresses', (select count(*) from ({ADDRESSES_SQL})),
  (select count(*) + 1 from (select distinct address, postcode, state, country from customer_orig))
union all select 'old_product_ids', (select count(distinct product_id) from transaction_orig),
  (select count(distinct product_id_old) from ({PRODUCTS_ID_CORR_SQL}))
"""

RECONCILE_LOAD_COUNTS_ORACLE_SQL = f"select label, actual, expected, actual = expected as ok from ({RECONCILE_LOAD_COUNTS_SQL})"

DENORMALIZED_SALES_SQL = "select * from transaction_orig"

CUSTOMER_ROUND_TRIP_SQL = """
select customer_id, first_name, last_name, gender, dob, job_title, job_industry_category, wealth_segment,
       deceased_indicator = 'Y' as deceased_indicator, owns_car = 'Yes' as owns_car, address, postcode, state, country,
       property_valuation
from customer_orig
"""
