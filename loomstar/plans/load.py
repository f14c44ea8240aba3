"""Loading one batch from the four sources into the star schema.

    stage   unify the four sources, write the staged batch once (it feeds four merges)
    reject  quarantine staged rows with a NULL natural key; no merge could match them
    merge   upsert d_craftsman, d_product and d_customer (type 1) and write them
    resolve swap natural keys for the ids of the *written* dimensions
    merge   upsert f_order on (product, craftsman, customer, creation date): write the rows that
            are new or changed, and the creation months that hold them; other months are shared
            with the snapshot before (`sources/fact_months.py`)
    commit  publish the four tables together by writing the run's marker last

The run folder is named after the batch stamp and a tag of the inputs and code, so a rerun
after a stop recomputes the same deterministic tables into the same folder, and a rerun
after success returns the published snapshot unchanged.
"""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
import json
import os
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar import schemas
from loomstar.operators.keys import assign_surrogate_keys, max_id
from loomstar.operators.skew import hot_keys, split_hot_join
from loomstar.operators.star import hot_ids
from loomstar.operators.upsert import changed_rows, one_per_key, upsert
from loomstar.sources import snapshots
from loomstar.sources import wide as wd
from loomstar.sources.fact_months import FactMonths, creation_month
from loomstar.sources.tables import SOURCE_SCHEMAS, read_sources, read_warehouse, table_path

FACT_MATCH_KEY = ["product_id", "craftsman_id", "customer_id", "order_created_date"]

# (dimension, id column, natural key, type-1 attributes)
DIMENSIONS = [
    ("d_craftsman", "craftsman_id", wd.CRAFTSMAN_KEY, ["craftsman_address", "craftsman_birthday"]),
    ("d_product", "product_id", wd.PRODUCT_KEY, ["product_type"]),
    ("d_customer", "customer_id", wd.CUSTOMER_KEY, ["customer_address", "customer_birthday"]),
]


def code_tag() -> str:
    """Digest of the library's source, so published runs of older code are never reused."""
    h = hashlib.sha1()
    pkg = os.path.dirname(os.path.dirname(__file__))
    for path in sorted(glob.glob(os.path.join(pkg, "**", "*.py"), recursive=True)):
        with open(path, "rb") as fh:
            h.update(fh.read())
    return h.hexdigest()[:8]


def stamp_name(stamp: dt.datetime) -> str:
    return stamp.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def now_stamp() -> dt.datetime:
    """One stamp per batch, taken once (so every row the load touches shares it)."""
    return dt.datetime.now(dt.timezone.utc)


def stage_batch(spark: SparkSession, batch_root: str) -> DataFrame:
    """The unified, distinct 19-column rows of one batch.

    They are written once for each state of the source files; every merge and audit of the
    batch reads them from there.
    """
    return spark.read.parquet(f"{_staging(spark, batch_root)}/staged.parquet")


def _staging(spark: SparkSession, batch_root: str) -> str:
    tag = snapshots.input_tag(snapshots.content_tag(spark, *(table_path(batch_root, t) for t in SOURCE_SCHEMAS)), code_tag())
    folder = f"{snapshots.work_root(spark)}/loomstar/staging-{tag}"  # also sets the folder of checkpoints
    if not snapshots.is_committed(spark, folder):
        snapshots.write_table(wd.unify_sources(read_sources(spark, batch_root)), folder, "staged")
        snapshots.commit(spark, folder, {"batch": batch_root})
    return folder


def dimension_members(rows: DataFrame, key: list[str], attrs: list[str]) -> DataFrame:
    """One member per natural key; among several attribute sets the smallest is taken."""
    return one_per_key(rows.select(*key, *attrs), key)


def _key_codes(id_col: str, key: list[str]) -> list[Column]:
    """Two independent hashes of a natural key, 96 bits together; NULL if one of its columns is."""
    known = ~reduce(Column.__or__, [F.col(k).isNull() for k in key])
    return [F.when(known, code).alias(f"_{id_col}_{n}") for n, code in enumerate((F.xxhash64(*key), F.hash(*key)))]


def _value_codes(attrs: list[str]) -> list[Column]:
    """Two independent hashes of attribute values, 96 bits together, that tell NULLs by their column."""
    values = [v for a in attrs for v in (F.col(a), F.col(a).isNull())]
    return [code.alias(f"_v{n}") for n, code in enumerate((F.xxhash64(*values), F.hash(*values)))]


def with_member_ids(rows: DataFrame, dims: dict[str, DataFrame], keep: list[str], how: str = "inner") -> DataFrame:
    """The columns `keep` of `rows`, and the warehouse ids of the members that their natural keys name.

    The joins move short codes of the keys instead of names, emails and descriptions.
    """
    found = coded = rows.select(*keep, *[code for _, id_col, key, _ in DIMENSIONS for code in _key_codes(id_col, key)])
    codes = {id_col: [f"_{id_col}_0", f"_{id_col}_1"] for _, id_col, _, _ in DIMENSIONS}
    for name, id_col, key, _ in DIMENSIONS:
        hot = hot_keys(coded, codes[id_col], among=list(codes.values()))
        found = split_hot_join(found, dims[name].select(id_col, *_key_codes(id_col, key)), codes[id_col], how, hot=hot).drop(*codes[id_col])
    return found


def resolve_dimension_keys(staged: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Staged rows with natural keys replaced by warehouse ids; rows missing a member drop."""
    state = ["order_created_date", "order_completion_date", "order_status"]
    return with_member_ids(staged, dims, state).select("product_id", "craftsman_id", "customer_id", *state)


def one_fact_per_key(keyed: DataFrame) -> DataFrame:
    """Where the batch repeats a fact key: latest completion date first, then smallest status."""
    return one_per_key(keyed, FACT_MATCH_KEY,
                       order=[F.desc_nulls_last("order_completion_date"), F.asc_nulls_last("order_status")])


def warehouse_tag(spark: SparkSession, root: str) -> str:
    """Tag of the warehouse under `root`, new whenever one of its files is. A published snapshot
    names the files of its fact in its marker."""
    published = snapshots.read_commit(spark, root) if snapshots.is_committed(spark, root) else {}
    tables = [t for t in schemas.WAREHOUSE if t not in published]
    return snapshots.input_tag(snapshots.content_tag(spark, *(table_path(root, t) for t in tables)), json.dumps(published, sort_keys=True))


def run_folder(spark: SparkSession, batch_root: str, warehouse_root: str, stamp: dt.datetime) -> str:
    batch = snapshots.content_tag(spark, *(table_path(batch_root, t) for t in SOURCE_SCHEMAS))
    tag = snapshots.input_tag(batch, warehouse_tag(spark, warehouse_root), code_tag())
    return f"{snapshots.work_root(spark)}/loomstar/warehouse-{tag}/{stamp_name(stamp)}"


def run_load(spark: SparkSession, batch_root: str, warehouse_root: str, stamp: dt.datetime,
             touch_unchanged: bool = False) -> str:
    """Load one batch into the warehouse and publish the four tables; returns the run folder."""
    run = run_folder(spark, batch_root, warehouse_root, stamp)
    if snapshots.is_committed(spark, run):
        return run
    load_staged(spark, stage_batch(spark, batch_root), warehouse_root, run, stamp, touch_unchanged=touch_unchanged,
                meta={"batch": batch_root, "warehouse": warehouse_root})
    return run


def load_staged(spark: SparkSession, staged: DataFrame, warehouse_root: str, run: str,
                stamp: dt.datetime, touch_unchanged: bool = False, meta: dict | None = None) -> str:
    """Merge staged 19-column rows into the warehouse under `warehouse_root` and publish it under `run`.

    Every merge reads the staged rows, so they should come from a stored table.
    """
    snapshots.work_root(spark)
    stored = read_warehouse(spark, warehouse_root)
    snapshots.write_table(wd.reject_null_key_rows(staged), f"{run}/_quarantine", "rejected_rows")
    accepted = wd.accepted_rows(staged)

    merged: dict[str, DataFrame] = {}
    for name, id_col, key, attrs in DIMENSIONS:
        members = dimension_members(wd.with_key(staged, key), key, attrs)
        nxt = upsert(stored[name], members, key, attrs, stamp, id_col, touch_unchanged=touch_unchanged)
        merged[name] = spark.read.parquet(snapshots.write_table(nxt, run, name))

    keyed = one_fact_per_key(resolve_dimension_keys(accepted, merged))
    keyed = spark.read.parquet(snapshots.write_table(keyed, f"{run}/_staging", "keyed_orders"))
    months = FactMonths.of(spark, warehouse_root)
    batch_months = [r[0] for r in keyed.select(creation_month()).distinct().collect()]
    last_id = max_id(stored["f_order"], "order_id")
    changes = changed_rows(months.read(spark, batch_months), keyed, FACT_MATCH_KEY, ["order_completion_date", "order_status"],
                           stamp, "order_id", last_id, touch_unchanged=touch_unchanged)
    changes = spark.read.parquet(snapshots.write_table(changes, f"{run}/_changes", "f_order"))
    snapshots.commit(spark, run, {"stamp": stamp.isoformat(), **(meta or {}), "f_order": asdict(months.replace(spark, changes, run, last_id))})
    return run


def fact_with_natural_keys(wh: dict[str, DataFrame]) -> DataFrame:
    """f_order with its ids shown as the members' natural keys (NULL for dangling ids)."""
    rows = fact = wh["f_order"]
    for name, id_col, key, _ in sorted(DIMENSIONS, key=lambda d: ["d_customer", "d_craftsman", "d_product"].index(d[0])):
        # The long product descriptions come last, so no other join carries them.
        rows = split_hot_join(rows, wh[name].select(id_col, *key), id_col, "left", hot=hot_ids(fact, id_col), salt_cols=["order_id"])
    return rows.select(*wd.CUSTOMER_KEY, *wd.CRAFTSMAN_KEY, *wd.PRODUCT_KEY, "order_created_date",
                       "order_completion_date", "order_status", "load_dttm")


def _loaded(spark: SparkSession, root: str, stamp: dt.datetime | None) -> dict[str, DataFrame]:
    run = run_load(spark, root, root, stamp or now_stamp())
    return read_warehouse(spark, run)


# --- jobs over a folder that holds both a batch and the warehouse before it ------------------

def load_warehouse(spark: SparkSession, root: str, stamp: dt.datetime | None = None) -> DataFrame:
    """Load the batch under `root` into the warehouse under `root`; returns the merged fact
    with natural keys."""
    return fact_with_natural_keys(_loaded(spark, root, stamp))


def merge_craftsmen(spark: SparkSession, root: str, stamp: dt.datetime | None = None) -> DataFrame:
    """d_craftsman after the batch's upsert."""
    return _loaded(spark, root, stamp)["d_craftsman"]


def merge_products(spark: SparkSession, root: str, stamp: dt.datetime | None = None) -> DataFrame:
    """d_product after the batch's upsert."""
    return _loaded(spark, root, stamp)["d_product"]


def merge_customers(spark: SparkSession, root: str, stamp: dt.datetime | None = None) -> DataFrame:
    """d_customer after the batch's upsert."""
    return _loaded(spark, root, stamp)["d_customer"]


def merge_orders(spark: SparkSession, root: str, stamp: dt.datetime | None = None) -> DataFrame:
    """f_order after the batch's upsert (facts resolved against the upserted dimensions)."""
    return _loaded(spark, root, stamp)["f_order"]


def read_source_wide(spark: SparkSession, root: str) -> DataFrame:
    """Source one as the schema-checked 19-column row."""
    return wd.read_source_wide(spark.read.parquet(f"{root}/source1_craft_market_wide.parquet"))


def join_source_two(spark: SparkSession, root: str) -> DataFrame:
    """Source two's catalogue joined to its orders with customers."""
    s = read_sources(spark, root)
    return wd.join_source_two(s["source2_masters_products"], s["source2_orders_customers"])


def join_source_three(spark: SparkSession, root: str) -> DataFrame:
    """Source three's orders joined to its craftsmen and customers."""
    s = read_sources(spark, root)
    return wd.join_source_three(s["source3_orders"], s["source3_craftsmans"], s["source3_customers"])


def join_source_external(spark: SparkSession, root: str) -> DataFrame:
    """External product orders joined to external customers."""
    s = read_sources(spark, root)
    return wd.join_source_external(s["external_products_orders"], s["external_customers"])


def unify_sources(spark: SparkSession, root: str) -> DataFrame:
    """The staged batch as written: distinct 19-column rows of all four sources."""
    return stage_batch(spark, root)


def reject_null_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows that no merge can match because a natural-key column is NULL, as written to
    the quarantine folder beside the staged batch."""
    folder = f"{_staging(spark, root)}/_quarantine"
    return spark.read.parquet(snapshots.write_table(wd.reject_null_key_rows(stage_batch(spark, root)), folder, "rejected_rows"))


def distinct_dimension_members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct craftsman, customer and product members of the staged batch."""
    return wd.distinct_dimension_members(stage_batch(spark, root))


def source_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys the batch delivers with several attribute sets."""
    return wd.source_key_conflicts(stage_batch(spark, root))


def source_orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Source order rows dropped by the source joins."""
    return wd.source_orphan_orders(read_sources(spark, root))


def rejected_rows_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Rows each source delivers with a NULL natural key, counted per source and reason."""
    return wd.rejected_rows_by_source(read_sources(spark, root))


def cross_source_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order match keys present in two or more sources."""
    return wd.cross_source_orders(read_sources(spark, root))


def resolve_keys_against_stored(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows resolved to the ids of the dimensions as stored before the batch."""
    staged = stage_batch(spark, root)
    return resolve_dimension_keys(staged, read_warehouse(spark, root))


def new_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ids the next load gives to the batch's new customer members: above the largest stored
    id, unique, and the same on every rerun."""
    stored = read_warehouse(spark, root)["d_customer"]
    pairs = wd.with_key(stage_batch(spark, root), wd.CUSTOMER_KEY).select(*wd.CUSTOMER_KEY).distinct()
    new = pairs.join(stored.select(*wd.CUSTOMER_KEY), wd.CUSTOMER_KEY, "left_anti")
    return assign_surrogate_keys(new, wd.CUSTOMER_KEY, "customer_id", max_id(stored, "customer_id")) \
        .select(*wd.CUSTOMER_KEY, "customer_id")


def dimension_change_preview(spark: SparkSession, root: str) -> DataFrame:
    """Per dimension: batch members that are new, changed, unchanged, conflicting or rejected."""
    staged = stage_batch(spark, root)
    stored = read_warehouse(spark, root)
    parts = []
    for name, id_col, key, attrs in DIMENSIONS:
        code = [f"_{id_col}_0", f"_{id_col}_1"]
        # Members are compared by short codes of their keys and attributes, so no texts are moved.
        members = [rows.select(*_key_codes(id_col, key), *_value_codes(attrs), F.lit(in_batch).alias("_in_batch"))
                   for rows, in_batch in ((staged, True), (stored[name], False))]
        batch, known = F.col("_in_batch"), ~F.col("_in_batch")
        per_key = members[0].unionByName(members[1]).where(F.col(code[0]).isNotNull()).groupBy(*code).agg(
            F.count_if(batch).alias("_delivered"), F.count_if(known).alias("_stored"),
            *[f(F.when(side, F.col(v))).alias(f"{v}_{of}_{end}") for v in ("_v0", "_v1") for of, side in (("batch", batch), ("stored", known))
              for end, f in (("min", F.min), ("max", F.max))]).where("_delivered > 0")
        single = reduce(Column.__and__, [F.col(f"{v}_batch_min") == F.col(f"{v}_batch_max") for v in ("_v0", "_v1")])
        same = reduce(Column.__and__, [F.col(f"{v}_stored_{end}") == F.col(f"{v}_batch_min") for v in ("_v0", "_v1") for end in ("min", "max")])
        new = F.col("_stored") == 0
        counts = per_key.agg(F.count_if(single & new).alias("n_new"), F.count_if(single & ~new & ~same).alias("n_changed"),
                             F.count_if(single & ~new & same).alias("n_unchanged"), F.count_if(~single).alias("n_conflicting"))
        no_key = reduce(Column.__or__, [F.col(k).isNull() for k in key])
        rejected = staged.where(no_key).select(*key, *attrs).distinct().agg(F.count(F.lit(1)).alias("n_rejected"))
        parts.append(counts.crossJoin(rejected).select(F.lit(name[2:]).alias("entity"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- reference SQL over the same tables -----------------------------------------------------

_WIDE = ", ".join(schemas.WIDE_COLUMNS)
_SOURCE_ROWS_SQL = {
    "source1": f"""
SELECT {_WIDE} FROM source1_craft_market_wide""",
    "source2": """
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
       m.craftsman_id, m.craftsman_name, m.craftsman_address, m.craftsman_birthday, m.craftsman_email,
       m.product_id, m.product_name, m.product_description, m.product_type, m.product_price,
       o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
FROM source2_masters_products m JOIN source2_orders_customers o
  ON o.product_id = m.product_id AND o.craftsman_id = m.craftsman_id""",
    "source3": """
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
       c.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email,
       o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
       u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
FROM source3_orders o JOIN source3_craftsmans c ON c.craftsman_id = o.craftsman_id
JOIN source3_customers u ON u.customer_id = o.customer_id""",
    "external": """
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
       o.craftsman_id, o.craftsman_name, o.craftsman_address, o.craftsman_birthday, o.craftsman_email,
       o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
       o.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
FROM external_products_orders o JOIN external_customers u ON u.customer_id = o.customer_id""",
}
UNIFY_SOURCES_SQL = "\nUNION".join(_SOURCE_ROWS_SQL.values())

DISTINCT_DIMENSION_MEMBERS_SQL = f"""
WITH staged AS ({UNIFY_SOURCES_SQL})
SELECT 'craftsman', craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, NULL FROM staged
UNION
SELECT 'customer', customer_name, customer_address, customer_birthday, customer_email, NULL FROM staged
UNION
SELECT 'product', product_name, product_description, NULL, product_type, product_price FROM staged
"""

SOURCE_ORPHAN_ORDERS_SQL = """
SELECT 'source2', order_id, customer_id, craftsman_id, product_id, 'item' FROM source2_orders_customers o
WHERE NOT EXISTS (SELECT 1 FROM source2_masters_products m
                  WHERE m.product_id = o.product_id AND m.craftsman_id = o.craftsman_id)
UNION ALL
SELECT 'source3', order_id, customer_id, craftsman_id, product_id,
       concat_ws(',', CASE WHEN no_craftsman THEN 'craftsman' END, CASE WHEN no_customer THEN 'customer' END)
FROM (SELECT *, NOT EXISTS (SELECT 1 FROM source3_craftsmans c WHERE c.craftsman_id = o.craftsman_id) AS no_craftsman,
             NOT EXISTS (SELECT 1 FROM source3_customers u WHERE u.customer_id = o.customer_id) AS no_customer
      FROM source3_orders o)
WHERE no_craftsman OR no_customer
UNION ALL
SELECT 'external', order_id, customer_id, craftsman_id, product_id, 'customer' FROM external_products_orders o
WHERE NOT EXISTS (SELECT 1 FROM external_customers u WHERE u.customer_id = o.customer_id)
"""


def _conflicts_sql(entity: str, key: list[str], attrs: list[str]) -> str:
    columns = ", ".join(key + attrs)
    return f"""
SELECT '{entity}', {" || ' | ' || ".join(f"CAST({k} AS VARCHAR)" for k in key)}, count(*)
FROM (SELECT DISTINCT {columns} FROM staged WHERE {" AND ".join(k + " IS NOT NULL" for k in key)})
GROUP BY {", ".join(key)} HAVING count(*) > 1"""


SOURCE_KEY_CONFLICTS_SQL = f"WITH staged AS ({UNIFY_SOURCES_SQL})" + " UNION ALL ".join(
    [_conflicts_sql(*entity) for entity in wd.ENTITIES]
    + [_conflicts_sql("order", wd.ORDER_MATCH_KEY, ["order_completion_date", "order_status"])])

CROSS_SOURCE_ORDERS_SQL = f"""
WITH tagged AS ({" UNION ALL ".join(f"SELECT '{tag}' AS source, * FROM ({rows})" for tag, rows in _SOURCE_ROWS_SQL.items())})
SELECT {" || ' | ' || ".join(f"CAST({k} AS VARCHAR)" for k in wd.ORDER_MATCH_KEY)},
       string_agg(DISTINCT source, ',' ORDER BY source), count(*), count(DISTINCT (order_completion_date, order_status))
FROM tagged WHERE {" AND ".join(k + " IS NOT NULL" for k in wd.ORDER_MATCH_KEY)}
GROUP BY {", ".join(wd.ORDER_MATCH_KEY)} HAVING count(DISTINCT source) > 1
"""

RESOLVE_KEYS_AGAINST_STORED_SQL = f"""
WITH staged AS ({UNIFY_SOURCES_SQL})
SELECT p.product_id, c.craftsman_id, u.customer_id, order_created_date, order_completion_date, order_status
FROM staged s
JOIN d_product p ON p.product_name = s.product_name AND p.product_description = s.product_description
                AND p.product_price = s.product_price
JOIN d_craftsman c ON c.craftsman_name = s.craftsman_name AND c.craftsman_email = s.craftsman_email
JOIN d_customer u ON u.customer_name = s.customer_name AND u.customer_email = s.customer_email
"""
