"""Profiling jobs over the two staging tables, run before anything is loaded.

Each job takes ``(spark, source_dir)``, where ``source_dir`` holds
``transaction_orig.parquet`` and ``customer_orig.parquet`` (and, for the whole-import
checks, ``transaction_feed.parquet`` and ``feed_manifest.parquet``). Each ``*_SQL``
constant states the same result in plain SQL over tables of those names; the test
suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.operators import profile
from stagecraft.operators.constraints import check_not_null as not_null_counts
from stagecraft.operators.constraints import check_primary_key, check_type_limits as type_limit_report
from stagecraft.operators.dependencies import dependency_frame, discover_keys
from stagecraft.operators.graph import connected_components
from stagecraft.operators.inclusion import inclusion_dependencies
from stagecraft.operators.relational import conflict_pairs, filter_blank, filter_equals, filter_null
from stagecraft.plans.model import (
    ADDRESS_DEPENDENCY,
    CANDIDATE_KEYS,
    CUSTOMER_ORIG,
    FLAG_TOKENS,
    PLACEHOLDER_TOKENS,
    PRODUCT_DEPENDENCY,
    PRODUCT_VARIANT,
    STAGING,
    TRANSACTION_ORIG,
)
from stagecraft.sources.staging import read_staging, scan, table_path


def staging_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Both staging tables read with their declared types."""
    return {name: read_staging(spark, source_dir, spec) for name, spec in STAGING.items()}


def _sql_union(parts: list[str]) -> str:
    return "\nunion all\n".join(parts)


# --- missing values -----------------------------------------------------------------------


def audit_missing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staging column holding a missing value (NULL, or '' in text), with its count."""
    return profile.missing_value_audit(staging_tables(spark, source_dir))


def _missing_values_sql() -> str:
    parts = []
    for spec in STAGING.values():
        for c in spec.columns:
            cond = f"{c.name} is null" + (f" or {c.name} = ''" if c.is_text else "")
            parts.append(f"select '{spec.name}' as table_name, '{c.name}' as column_name, count(*) filter (where {cond}) as missing from {spec.name}")
    return f"select * from (\n{_sql_union(parts)}\n) where missing > 0"


MISSING_VALUES_SQL = _missing_values_sql()


def placeholder_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stand-in tokens ('n/a') in text columns, which the missing-value audit cannot see."""
    return profile.placeholder_audit(staging_tables(spark, source_dir), PLACEHOLDER_TOKENS)


def _placeholder_sql() -> str:
    parts = []
    for spec in STAGING.values():
        for c in spec.text_columns:
            for t in PLACEHOLDER_TOKENS:
                parts.append(
                    f"select '{spec.name}' as table_name, '{c}' as column_name, '{t}' as token, count(*) filter (where {c} = '{t}') as occurrences from {spec.name}"
                )
    return f"select * from (\n{_sql_union(parts)}\n) where occurrences > 0"


PLACEHOLDER_TOKENS_SQL = _placeholder_sql()


def infer_nullability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each target column must be nullable, from NULLs, '' and stand-in tokens."""
    return profile.infer_nullability(staging_tables(spark, source_dir), PLACEHOLDER_TOKENS)


def _nullability_sql() -> str:
    parts = []
    tokens = ", ".join(f"'{t}'" for t in PLACEHOLDER_TOKENS)
    for spec in STAGING.values():
        for c in spec.columns:
            n = f"count(*) filter (where {c.name} is null)"
            e = f"count(*) filter (where {c.name} = '')" if c.is_text else "cast(null as bigint)"
            t = f"count(*) filter (where {c.name} in ({tokens}))" if c.is_text else "cast(null as bigint)"
            parts.append(
                f"select '{spec.name}' as table_name, '{c.name}' as column_name, {n} as nulls, {e} as empties, {t} as tokens, "
                f"{n} > 0 or coalesce({e}, 0) > 0 or coalesce({t}, 0) > 0 as nullable from {spec.name}"
            )
    return _sql_union(parts)


NULLABILITY_SQL = _nullability_sql()


def blank_kinds_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per text column: NULL, '', white-space-only, 'n/a' and other edge-spaced values."""
    return profile.blank_kinds(staging_tables(spark, source_dir), PLACEHOLDER_TOKENS[0])


def _blank_kinds_sql() -> str:
    parts = []
    ws_only = "regexp_full_match({c}, '[ \\t\\r\\n]+')"
    edge = "(regexp_matches({c}, '^[ \\t\\r\\n]') or regexp_matches({c}, '[ \\t\\r\\n]$'))"
    for spec in STAGING.values():
        for c in spec.text_columns:
            w = ws_only.format(c=c)
            parts.append(
                f"select '{spec.name}' as table_name, '{c}' as column_name, "
                f"count(*) filter (where {c} is null) as nulls, "
                f"count(*) filter (where {c} = '') as empties, "
                f"count(*) filter (where {w}) as whitespace_only, "
                f"count(*) filter (where {c} = 'n/a') as na_tokens, "
                f"count(*) filter (where not {w} and {c} <> '' and {c} <> 'n/a' and {edge.format(c=c)}) as edge_spaces "
                f"from {spec.name}"
            )
    return _sql_union(parts)


BLANK_KINDS_SQL = _blank_kinds_sql()


def blank_brand_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged sales whose brand is NULL or exactly ''."""
    tx = read_staging(spark, source_dir, TRANSACTION_ORIG)
    return filter_blank(tx, "brand").select(
        "transaction_id", "product_id", "brand", "product_line", "product_class", "product_size", "standard_cost"
    )


BLANK_BRAND_ROWS_SQL = """
select transaction_id, product_id, brand, product_line, product_class, product_size, standard_cost
from transaction_orig where brand is null or brand = ''
"""


def missing_dob_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers without a birth date."""
    return filter_null(read_staging(spark, source_dir, CUSTOMER_ORIG), "dob").select("customer_id", "first_name", "last_name")


MISSING_DOB_SQL = "select customer_id, first_name, last_name from customer_orig where dob is null"


def flag_value_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw value of the text flags and the boolean it becomes under exact matching."""
    return profile.flag_values(read_staging(spark, source_dir, CUSTOMER_ORIG), FLAG_TOKENS)


FLAG_VALUES_SQL = _sql_union(
    [
        f"select '{c}' as column_name, {c} as value, count(*) as rows, {c} = '{t}' as converted from customer_orig group by {c}"
        for c, t in FLAG_TOKENS.items()
    ]
)


def text_variant_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values equal after NFC, edge-trim and case folding that the load keeps apart."""
    return profile.text_variants(staging_tables(spark, source_dir))


# --- counts, keys and duplicates -------------------------------------------------------------


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every input table, repeats and NULL rows included."""
    frames = []
    for name in ["transaction_orig", "customer_orig", "transaction_feed", "feed_manifest"]:
        df = spark.read.parquet(table_path(source_dir, name))
        frames.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


ROW_COUNTS_SQL = _sql_union(
    [f"select '{t}' as table_name, count(*) as rows from {t}" for t in ["transaction_orig", "customer_orig", "transaction_feed", "feed_manifest"]]
)


def key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each staging id column identifies its rows."""
    t = staging_tables(spark, source_dir)
    return profile.key_uniqueness(t["transaction_orig"], "transaction_orig", "transaction_id").unionByName(
        profile.key_uniqueness(t["customer_orig"], "customer_orig", "customer_id")
    )


KEY_UNIQUENESS_SQL = _sql_union(
    [
        f"select '{t}' as table_name, '{c}' as column_name, count(*) as row_count, count(distinct {c}) as distinct_count, "
        f"count(*) filter (where {c} is null) as null_count, count(distinct {c}) = count(*) as is_unique from {t}"
        for t, c in [("transaction_orig", "transaction_id"), ("customer_orig", "customer_id")]
    ]
)


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fully repeated rows of each staging table and of the feed manifest."""
    t = staging_tables(spark, source_dir)
    manifest = spark.read.parquet(table_path(source_dir, "feed_manifest"))
    return (
        profile.duplicate_rows(t["transaction_orig"], "transaction_orig")
        .unionByName(profile.duplicate_rows(t["customer_orig"], "customer_orig"))
        .unionByName(profile.duplicate_rows(manifest, "feed_manifest"))
    )


FEED_MANIFEST_COLUMNS = ["file_name", "sender", "delivered_at", "expected_lines"]

DUPLICATE_ROWS_SQL = _sql_union(
    [
        f"select '{t}' as table_name, coalesce(sum(n), 0)::bigint as rows, count(*) as distinct_rows, "
        f"count(*) filter (where n > 1) as repeated_groups, (coalesce(sum(n), 0) - count(*))::bigint as surplus_rows "
        f"from (select count(*) as n from {t} group by {', '.join(cols)})"
        for t, cols in [
            ("transaction_orig", TRANSACTION_ORIG.names),
            ("customer_orig", CUSTOMER_ORIG.names),
            ("feed_manifest", FEED_MANIFEST_COLUMNS),
        ]
    ]
)


def candidate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test the listed column sets as keys: unique and never NULL."""
    return profile.candidate_keys(staging_tables(spark, source_dir), CANDIDATE_KEYS)


CANDIDATE_KEYS_SQL = _sql_union(
    [
        f"select '{t}' as table_name, '{','.join(cols)}' as key_columns, coalesce(sum(n), 0)::bigint as row_count, "
        f"count(*) as distinct_count, coalesce(sum(nulls), 0)::bigint as null_rows, "
        f"count(*) = coalesce(sum(n), 0) and coalesce(sum(nulls), 0) = 0 as is_key from ("
        f"select count(*) as n, count(*) filter (where {' or '.join(c + ' is null' for c in cols)}) as nulls "
        f"from {t} group by {', '.join(cols)})"
        for t, cols in CANDIDATE_KEYS
    ]
)


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged id values that would break the primary keys: NULL or repeated."""
    t = staging_tables(spark, source_dir)
    frames = []
    for name, key in [("transaction_orig", "transaction_id"), ("customer_orig", "customer_id")]:
        frames.append(check_primary_key(t[name], [key]).select(F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "rows"))
    return frames[0].unionByName(frames[1])


CHECK_PRIMARY_KEYS_SQL = _sql_union(
    [
        f"select '{t}' as table_name, {k} as key_value, count(*) as rows from {t} group by {k} having count(*) > 1 or {k} is null"
        for t, k in [("transaction_orig", "transaction_id"), ("customer_orig", "customer_id")]
    ]
)

# Staged columns that feed NOT NULL target columns.
REQUIRED_STAGED = {
    "transaction_orig": ["transaction_id", "product_id", "customer_id", "transaction_date", "online_order", "order_status", "list_price"],
    "customer_orig": [
        "customer_id", "first_name", "gender", "wealth_segment", "deceased_indicator", "owns_car",
        "address", "postcode", "state", "country", "property_valuation",
    ],
}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of staged columns that feed required target columns, zeros included."""
    t = staging_tables(spark, source_dir)
    frames = [not_null_counts(t[name], cols).select(F.lit(name).alias("table_name"), "column_name", "nulls") for name, cols in REQUIRED_STAGED.items()]
    return frames[0].unionByName(frames[1])


CHECK_NOT_NULL_SQL = _sql_union(
    [
        f"select '{t}' as table_name, '{c}' as column_name, count(*) filter (where {c} is null) as nulls from {t}"
        for t, cols in REQUIRED_STAGED.items()
        for c in cols
    ]
)


def check_type_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staged text column against its declared varchar length."""
    t = staging_tables(spark, source_dir)
    frames = [
        type_limit_report(t[name], spec.length_limits).select(F.lit(name).alias("table_name"), "*") for name, spec in STAGING.items()
    ]
    return frames[0].unionByName(frames[1])


CHECK_TYPE_LIMITS_SQL = _sql_union(
    [
        f"select '{spec.name}' as table_name, '{c}' as column_name, max(length({c}))::int as max_length, {n} as declared_limit, "
        f"count(*) filter (where length(rtrim({c}, ' ')) > {n}) as over_limit from {spec.name}"
        for spec in STAGING.values()
        for c, n in spec.length_limits.items()
    ]
)


def column_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact rows, non-NULL values and distinct values of every staging column."""
    return profile.column_profile(staging_tables(spark, source_dir))


COLUMN_DISTINCT_COUNTS_SQL = _sql_union(
    [
        f"select '{spec.name}' as table_name, '{c}' as column_name, count(*) as rows, count({c}) as non_null, count(distinct {c}) as distinct_values from {spec.name}"
        for spec in STAGING.values()
        for c in spec.names
    ]
)


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog distinct estimates for every staging column (about 0.4% standard error)."""
    return profile.approx_cardinality(staging_tables(spark, source_dir))


# --- dependencies and variants -------------------------------------------------------------


def address_postcode_dependency(spark: SparkSession, source_dir: str) -> DataFrame:
    """(address, state, country) groups holding several postcodes; empty when the rule holds."""
    cu = read_staging(spark, source_dir, CUSTOMER_ORIG)
    out = profile.dependency_check(cu, ADDRESS_DEPENDENCY.determinant, ADDRESS_DEPENDENCY.dependents)
    return out.select("address", "state", "country", F.col("variants").alias("postcodes"), F.col("rows").alias("customers"))


ADDRESS_POSTCODE_SQL = """
select address, state, country, count(*) as postcodes, sum(n)::bigint as customers
from (select address, state, country, postcode, count(*) as n from customer_orig group by address, state, country, postcode)
group by address, state, country having count(*) > 1
"""


def product_attribute_dependency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Old product ids carrying several attribute tuples; empty when the rule holds."""
    tx = read_staging(spark, source_dir, TRANSACTION_ORIG)
    return profile.dependency_check(tx, PRODUCT_DEPENDENCY.determinant, PRODUCT_DEPENDENCY.dependents).select("product_id", "variants", "rows")


PRODUCT_ATTRIBUTE_SQL = """
select product_id, count(*) as variants, sum(n)::bigint as rows
from (select product_id, brand, product_line, product_class, product_size, count(*) as n
      from transaction_orig group by product_id, brand, product_line, product_class, product_size)
group by product_id having count(*) > 1
"""


def product_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct (product_id, attributes) tuple with its sort position and row count."""
    tx = read_staging(spark, source_dir, TRANSACTION_ORIG)
    return profile.key_variants(tx, "product_id", PRODUCT_VARIANT[1:])


PRODUCT_VARIANTS_SQL = """
select (row_number() over (order by pid asc nulls last, b asc nulls last, l asc nulls last, c asc nulls last, s asc nulls last))::int as position,
       pid as product_id, b as brand, l as product_line, c as product_class, s as product_size, n as rows
from (select product_id as pid, brand as b, product_line as l, product_class as c, product_size as s, count(*) as n
      from transaction_orig group by product_id, brand, product_line, product_class, product_size)
"""


def product_rows_for_id(spark: SparkSession, source_dir: str, product_id: int = 67) -> DataFrame:
    """All staged sales of one old product id, to see its conflicting attributes."""
    return filter_equals(read_staging(spark, source_dir, TRANSACTION_ORIG), "product_id", product_id)


PRODUCT_ROWS_FOR_ID_SQL = "select * from transaction_orig where product_id = 67"


def postcode_conflict_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered customer pairs at one street, state and country with different postcodes."""
    cu = read_staging(spark, source_dir, CUSTOMER_ORIG)
    pairs = conflict_pairs(cu, ["address", "state", "country"], "postcode", carry=["customer_id"])
    return pairs.select("left_customer_id", "right_customer_id", "address", "state", "country", "left_postcode", "right_postcode")


POSTCODE_CONFLICT_PAIRS_SQL = """
select l.customer_id as left_customer_id, r.customer_id as right_customer_id, l.address, l.state, l.country,
       l.postcode as left_postcode, r.postcode as right_postcode
from customer_orig l join customer_orig r
  on l.address = r.address and l.state = r.state and l.country = r.country and l.postcode <> r.postcode
"""


def orphan_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids used by staged sales but missing from staged customers (NULL matches NULL)."""
    t = staging_tables(spark, source_dir)
    return profile.orphan_keys(t["transaction_orig"], t["customer_orig"], "customer_id").select(
        "customer_id", F.col("rows").alias("transactions")
    )


ORPHAN_CUSTOMER_KEYS_SQL = """
select t.customer_id, count(*) as transactions from transaction_orig t
where not exists (select 1 from customer_orig c where c.customer_id is not distinct from t.customer_id)
group by t.customer_id
"""


def orphan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged sales whose non-NULL customer id has no staged customer."""
    t = staging_tables(spark, source_dir)
    orphans = profile.orphan_keys(t["transaction_orig"], t["customer_orig"], "customer_id").where(F.col("customer_id").isNotNull())
    keys = orphans.select(F.col("customer_id").alias("__orphan"))
    tx = t["transaction_orig"]
    return tx.join(keys, tx["customer_id"] == keys["__orphan"], "left_semi").select("transaction_id", "customer_id", "transaction_date")


ORPHAN_TRANSACTIONS_SQL = """
select transaction_id, customer_id, transaction_date from transaction_orig t
where customer_id is not null and not exists (select 1 from customer_orig c where c.customer_id = t.customer_id)
"""


def same_day_customer_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """(customer, date) groups with several sales, showing why that pair is not a key."""
    tx = read_staging(spark, source_dir, TRANSACTION_ORIG)
    return (
        tx.groupBy("customer_id", "transaction_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("transaction_id").alias("distinct_ids"))
        .where(F.col("rows") >= 2)
    )


SAME_DAY_REPEATS_SQL = """
select customer_id, transaction_date, count(*) as rows, count(distinct transaction_id) as distinct_ids
from transaction_orig group by customer_id, transaction_date having count(*) >= 2
"""


def address_sharing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address tuples used by two or more distinct customers."""
    cu = read_staging(spark, source_dir, CUSTOMER_ORIG)
    per_customer = cu.groupBy("address", "postcode", "state", "country", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_customer.groupBy("address", "postcode", "state", "country")
        .agg(F.count("customer_id").alias("customers"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.col("customers") >= 2)
    )


ADDRESS_SHARING_SQL = """
select address, postcode, state, country, count(distinct customer_id) as customers, count(*) as rows
from customer_orig group by address, postcode, state, country having count(distinct customer_id) >= 2
"""


def customer_duplicate_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Same first name, last name and birth date under several customer ids.

    Rows are first reduced to distinct (name, dob, id) keys with their counts, so the
    id lists are built from one small row per id, not from raw rows.
    """
    cu = read_staging(spark, source_dir, CUSTOMER_ORIG)
    named = cu.where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("dob").isNotNull()
        & (F.col("first_name") != "") & (F.col("last_name") != "")
    )
    per_id = named.groupBy("first_name", "last_name", "dob", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_id.groupBy("first_name", "last_name", "dob").agg(
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        F.count("customer_id").alias("ids"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return grouped.where(F.col("ids") >= 2).select("first_name", "last_name", "dob", "customer_ids", "rows")


CUSTOMER_DUPLICATES_SQL = """
select first_name, last_name, dob, list_sort(list(distinct customer_id)) as customer_ids, count(*) as rows
from customer_orig
where first_name is not null and last_name is not null and dob is not null and first_name <> '' and last_name <> ''
group by first_name, last_name, dob having count(distinct customer_id) >= 2
"""


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids linked, transitively, by shared name and birth date or shared household.

    Each link group becomes a star (every member linked to the group's smallest id),
    never all pairs, and clusters are the connected components of those stars.
    """
    cu = read_staging(spark, source_dir, CUSTOMER_ORIG)
    person = ["first_name", "last_name", "dob"]
    household = ["last_name", "address", "postcode", "state", "country"]
    person_rows = cu.where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("dob").isNotNull()
        & (F.col("first_name") != "") & (F.col("last_name") != "")
    )
    household_rows = cu.where(
        F.col("last_name").isNotNull() & (F.col("last_name") != "") & F.col("address").isNotNull()
        & F.col("postcode").isNotNull() & F.col("state").isNotNull() & F.col("country").isNotNull()
    )
    edges = None
    for rows, key in [(person_rows, person), (household_rows, household)]:
        members = rows.select(*key, "customer_id").distinct()
        hubs = members.groupBy(*key).agg(F.min("customer_id").alias("hub"))
        star = members.join(hubs, key).where(F.col("customer_id") != F.col("hub")).select(
            F.col("customer_id").alias("src"), F.col("hub").alias("dst")
        )
        edges = star if edges is None else edges.unionByName(star)
    labels = connected_components(edges).withColumnRenamed("node", "customer_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


def discover_functional_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every minimal functional dependency among all columns of the staged customers.

    Generalizes the two hand-tested rules (address determines postcode, old product id
    determines its attributes) to a search over every column set; see
    :mod:`stagecraft.operators.dependencies`.
    """
    customers = read_staging(spark, source_dir, STAGING["customer_orig"])
    return dependency_frame(customers)


# --- combined reports ---------------------------------------------------------------------


def normal_form_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """1NF, 2NF and 3NF verdicts per staging table, by rule and as observed in the data."""
    t = staging_tables(spark, source_dir)
    return profile.normal_form_report(t["transaction_orig"], "transaction_orig", ["transaction_id"], PRODUCT_DEPENDENCY).unionByName(
        profile.normal_form_report(t["customer_orig"], "customer_orig", ["customer_id"], ADDRESS_DEPENDENCY)
    )


def import_and_check_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts, key uniqueness, dependency breaks and orphan keys in one report."""
    t = staging_tables(spark, source_dir)
    tx, cu = t["transaction_orig"], t["customer_orig"]

    def one(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("measure"), F.col(df.columns[0]).cast("bigint").alias("value"))

    def count_rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)))

    orphans = profile.orphan_keys(tx, cu, "customer_id")
    orphan_rows = orphans.where(F.col("customer_id").isNotNull()).agg(F.coalesce(F.sum("rows"), F.lit(0)))
    frames = [
        one(count_rows(tx), "transaction_orig.rows"),
        one(count_rows(cu), "customer_orig.rows"),
        one(tx.agg(F.count_distinct("transaction_id")), "transaction_orig.distinct_ids"),
        one(cu.agg(F.count_distinct("customer_id")), "customer_orig.distinct_ids"),
        one(count_rows(profile.dependency_check(tx, PRODUCT_DEPENDENCY.determinant, PRODUCT_DEPENDENCY.dependents)), "transaction_orig.product_ids_with_variants"),
        one(count_rows(profile.dependency_check(cu, ADDRESS_DEPENDENCY.determinant, ADDRESS_DEPENDENCY.dependents)), "customer_orig.address_groups_with_postcodes"),
        one(count_rows(orphans), "transaction_orig.orphan_customer_ids"),
        one(orphan_rows, "transaction_orig.orphan_rows"),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


IMPORT_AND_CHECK_KEYS_SQL = f"""
select 'transaction_orig.rows' as measure, count(*)::bigint as value from transaction_orig
union all select 'customer_orig.rows', count(*) from customer_orig
union all select 'transaction_orig.distinct_ids', count(distinct transaction_id) from transaction_orig
union all select 'customer_orig.distinct_ids', count(distinct customer_id) from customer_orig
union all select 'transaction_orig.product_ids_with_variants', count(*) from ({PRODUCT_ATTRIBUTE_SQL})
union all select 'customer_orig.address_groups_with_postcodes', count(*) from ({ADDRESS_POSTCODE_SQL})
union all select 'transaction_orig.orphan_customer_ids', count(*) from ({ORPHAN_CUSTOMER_KEYS_SQL})
union all select 'transaction_orig.orphan_rows', count(*) from ({ORPHAN_TRANSACTIONS_SQL})
"""


def find_candidate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every minimal key of both staging tables: never NULL, and different for any two different rows."""
    found = [(name, list(key)) for name, df in staging_tables(spark, source_dir).items() for key in discover_keys(df)]
    return spark.createDataFrame(found, "table_name string, key_columns array<string>")


REFERRING_TABLES = ["transaction_orig", "customer_orig", "customer", "supplier", "part", "orders", "lineitem", "nation", "region"]


def find_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which columns refer to a key of another, in all tables of the shop, and the values that break each reference."""
    return inclusion_dependencies({name: scan(spark, table_path(source_dir, name)) for name in REFERRING_TABLES})
