import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import golden
import pytest
from conftest import data_root
from oracle import assert_same, duck
from pyspark.sql import functions as F

from loomstar import schemas
from loomstar.operators.keys import assign_surrogate_keys
from loomstar.plans import load
from loomstar.sources import wide
from loomstar.sources.fact_months import FactMonths
from loomstar.sources.tables import SOURCE_SCHEMAS, SchemaMismatch, conform, read_sources, read_warehouse

T1 = dt.datetime(2027, 1, 1, 2, 0, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2027, 1, 2, 2, 0, tzinfo=dt.timezone.utc)
OLD = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

UNION_SQL = load.UNIFY_SOURCES_SQL


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_unify_sources_matches_union(spark, sf):
    root = data_root(sf)
    assert_same(load.unify_sources(spark, root), duck(root), UNION_SQL)


def test_equal_rows_are_staged_once_whatever_source_delivers_them(spark, monkeypatch):
    """Made-up batch: two sources deliver the same orders, some without an id, from a catalogue with repeats."""
    sources = read_sources(spark, data_root("sf0.001"))
    rows = sources["source1_craft_market_wide"].limit(200).withColumn("order_id", F.when(F.col("order_id") % 7 > 0, F.col("order_id"))) \
        .checkpoint()
    items = rows.select(sources["source2_masters_products"].columns)
    sources |= {"source1_craft_market_wide": rows.union(rows.withColumn("order_status", F.lit("other"))),
                "source2_masters_products": items.union(items),
                "source2_orders_customers": rows.select(sources["source2_orders_customers"].columns)}
    want = Counter(r for part in wide.source_rows(sources).values() for r in {tuple(r) for r in part.collect()})
    assert max(want.values()) > 1
    assert Counter(map(tuple, wide.unify_sources(sources).collect())) == Counter(set(want))
    monkeypatch.setattr(wide, "MOST_REPEATED", 0)
    assert Counter(map(tuple, wide.unify_sources(sources).collect())) == Counter(set(want))


def test_a_load_reads_the_staged_batch_where_it_is(spark):
    root = data_root("sf0.001")
    run = load.run_load(spark, root, root, T1)
    assert not os.path.exists(f"{run}/_staging/staged.parquet")
    assert os.path.exists(f"{load._staging(spark, root)}/staged.parquet")


def test_schema_validation_rejects_wrong_types(spark):
    bad = spark.createDataFrame([(1, "x")], "order_id bigint, order_created_date string")
    with pytest.raises(SchemaMismatch):
        conform(bad, schemas.WIDE)


def test_reject_rows_list_null_key_columns(spark):
    staged = load.unify_sources(spark, data_root("odd"))
    rejected = wide.reject_null_key_rows(staged)
    for r in rejected.collect():
        listed = r.reason.split(",")
        assert listed and all(getattr(r, c) is None for c in listed)
    accepted = wide.accepted_rows(staged)
    assert accepted.count() + rejected.count() == staged.count()


def _dim(spark, rows):
    return spark.createDataFrame(rows, schemas.D_CUSTOMER)


def test_surrogate_keys_equal_sorted_rank_after_max(spark):
    keys = spark.createDataFrame([(f"n{i:04d}", f"e{i % 7}") for i in range(500)], "name string, email string")
    out = assign_surrogate_keys(keys.repartition(13), ["name", "email"], "id", 1000, num_partitions=6)
    got = [(r.name, r.id) for r in out.orderBy("id").collect()]
    assert [i for _, i in got] == list(range(1001, 1501))
    assert [n for n, _ in got] == sorted(n for n, _ in got)
    again = assign_surrogate_keys(keys.repartition(3), ["name", "email"], "id", 1000, num_partitions=4)
    assert {(r.name, r.id) for r in again.collect()} == set(got)


def test_load_keeps_ids_and_replay_changes_nothing(spark):
    root = data_root("sf0.001")
    run = load.run_load(spark, root, root, T1)
    after = read_warehouse(spark, run)
    before = read_warehouse(spark, root)
    # Stored ids are kept; new ids are unique and above the old maximum.
    for name, id_col in [("d_customer", "customer_id"), ("d_craftsman", "craftsman_id"),
                         ("d_product", "product_id"), ("f_order", "order_id")]:
        old_ids = {r[0] for r in before[name].select(id_col).collect()}
        new_ids = [r[0] for r in after[name].select(id_col).collect()]
        assert len(new_ids) == len(set(new_ids)) and old_ids <= set(new_ids)
        assert all(i > max(old_ids) for i in set(new_ids) - old_ids)
    # Every staged member with a complete key is in its dimension, whatever the rest of its row.
    staged = load.stage_batch(spark, root)
    for name, key in [("d_customer", wide.CUSTOMER_KEY), ("d_craftsman", wide.CRAFTSMAN_KEY),
                      ("d_product", wide.PRODUCT_KEY)]:
        members = wide.with_key(staged, key).select(*key).distinct()
        assert members.join(after[name], key, "left_anti").count() == 0
    # Replaying the same batch on the loaded warehouse changes no row and no stamp.
    replay = load.run_load(spark, root, run, T2)
    again = read_warehouse(spark, replay)
    for name in after:
        assert again[name].exceptAll(after[name]).count() == 0
        assert after[name].exceptAll(again[name]).count() == 0


def test_a_small_batch_writes_only_its_month(spark, scratch_dir):
    """Months without a changed order are shared with the snapshot before, also over two loads."""
    root = golden.write_warehouse(spark, f"{scratch_dir}/stored")
    wh = read_warehouse(spark, root)
    rows = wh["f_order"].join(wh["d_product"].drop("load_dttm"), "product_id").join(wh["d_craftsman"].drop("load_dttm"), "craftsman_id") \
        .join(wh["d_customer"].drop("load_dttm"), "customer_id").select(schemas.WIDE_COLUMNS)

    def loaded(batch, before, name):
        return load.load_staged(spark, batch, before, f"{scratch_dir}/{name}", T2)

    first = loaded(rows.where("order_id = 4").withColumn("order_status", F.lit("done")), root, "first")
    assert list(FactMonths.of(spark, first).months) == ["2022-02"]
    new = rows.where("order_id = 8").withColumn("order_created_date", F.lit(dt.date(2022, 4, 1)))
    second = loaded(new.union(rows.where("order_id = 1")), first, "second")
    months = FactMonths.of(spark, second).months
    assert sorted(months) == ["2022-02", "2022-04"] and months["2022-02"].startswith(first) and months["2022-04"].startswith(second)
    want = {r[0]: tuple(r) for r in wh["f_order"].collect()}
    want[4] = (*want[4][:6], "done", T2.replace(tzinfo=None))
    want[9] = (9, *want[8][1:4], dt.date(2022, 4, 1), *want[8][5:7], T2.replace(tzinfo=None))
    assert sorted(map(tuple, read_warehouse(spark, second)["f_order"].collect())) == sorted(want.values())
    replay = loaded(new, second, "replay")
    assert FactMonths.of(spark, replay) == FactMonths.of(spark, second) and not os.path.exists(f"{replay}/f_order_months.parquet")


def test_months_are_told_apart_by_date(spark, scratch_dir):
    days = [None, *(dt.date(y, m, d) for y in (2021, 2022) for m in (1, 2, 3, 12) for d in (1, 28))]
    rows = [(k, 1, 1, 1, day, None, "done", T1) for k, day in enumerate(days)]
    spark.createDataFrame(rows, schemas.F_ORDER).write.parquet(f"{scratch_dir}/f_order.parquet")
    fact = FactMonths(f"{scratch_dir}/f_order.parquet")
    changes = spark.createDataFrame([(*r[:6], "late", T2) for r in rows if r[4] is None or r[4].month in (2, 12)], schemas.F_ORDER)
    after = fact.replace(spark, changes, f"{scratch_dir}/run")
    assert sorted(after.months) == ["2021-02", "2021-12", "2022-02", "2022-12", "none"]
    found = {r["order_id"]: r["order_status"] for r in after.read(spark).collect()}
    assert found == {k: "late" if day is None or day.month in (2, 12) else "done" for k, day in enumerate(days)}
    assert after.read(spark).count() == len(rows)
    only = ["2021-01", "2021-02", "2022-03", "none"]
    assert {r[0] for r in after.read(spark, only).select("order_id").collect()} == {
        k for k, day in enumerate(days) if (f"{day:%Y-%m}" if day else "none") in only}
    assert after.replace(spark, changes.where("false"), f"{scratch_dir}/none") == after


def test_rerun_after_stop_gives_same_warehouse(spark):
    root = data_root("sf0.001")
    folder = load.run_folder(spark, root, root, T2)
    # A stopped run leaves tables without a commit marker; the rerun rewrites them.
    spark.range(3).write.mode("overwrite").parquet(f"{folder}/f_order.parquet")
    run = load.run_load(spark, root, root, T2)
    expected = read_warehouse(spark, load.run_load(spark, root, root, T1))
    fact = read_warehouse(spark, run)["f_order"].drop("load_dttm")
    assert fact.exceptAll(expected["f_order"].drop("load_dttm")).count() == 0


def test_new_customer_keys_laws(spark):
    root = data_root("sf0.001")
    stored_max = read_warehouse(spark, root)["d_customer"].agg(F.max("customer_id")).first()[0]
    keys = load.new_customer_keys(spark, root)
    rows = keys.collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    assert all(r.customer_id > stored_max for r in rows)
    assert {tuple(r) for r in load.new_customer_keys(spark, root).collect()} == {tuple(r) for r in rows}


def test_dimension_change_preview_totals(spark):
    root = data_root("sf0.01")
    preview = {r.entity: r for r in load.dimension_change_preview(spark, root).collect()}
    staged = load.stage_batch(spark, root)
    for entity, key, attrs in wide.ENTITIES:
        r = preview[entity]
        members = staged.select(*key, *attrs).distinct()
        assert r.n_rejected + r.n_new + r.n_changed + r.n_unchanged + \
            members.dropna(subset=key).groupBy(*key).count().where("count > 1").agg(F.sum("count")).first()[0] \
            - r.n_conflicting >= members.count() - r.n_conflicting - 1
        assert r.n_new + r.n_changed + r.n_unchanged + r.n_conflicting == \
            members.dropna(subset=key).select(*key).distinct().count()


def test_dimension_change_preview_moves_no_texts(spark):
    preview = load.dimension_change_preview(spark, data_root("sf0.001"))
    plan = preview._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    # One shuffle of codes for each dimension, and one of the few members without a key.
    assert len(moved) == 6 and sum("_id_0" in line for line in moved) == 3


def test_decimal_mean_is_exact(spark):
    from loomstar.functions import half_away_mean

    df = spark.createDataFrame([(Decimal("2.01"), 2), (Decimal("0.05"), 2), (Decimal("-0.05"), 2)],
                               "total decimal(25,2), n bigint")
    got = [r[0] for r in df.select(half_away_mean("total", "n")).collect()]
    assert got == [Decimal("1.01"), Decimal("0.03"), Decimal("-0.03")]


def test_rejected_rows_by_source_counts_null_keys(spark):
    from collections import Counter

    root = data_root("odd")
    got = {(r.source, r.reason): r.rows for r in load.rejected_rows_by_source(spark, root).collect()}
    want = Counter()
    for tag, rows in wide.source_rows(load.read_sources(spark, root)).items():
        for r in rows.collect():
            missing = [c for c in wide.NATURAL_KEY_COLS if getattr(r, c) is None]
            if missing:
                want[(tag, ",".join(missing))] += 1
    assert got == dict(want)


NK = ["customer_name", "customer_email", "craftsman_name", "craftsman_email", "product_name",
      "product_description", "product_price"]
MERGED_FACT_SQL = f"""
WITH staged AS ({UNION_SQL}),
batch AS (
    SELECT * FROM (
        SELECT {", ".join(NK)}, order_created_date, order_completion_date, order_status,
               row_number() OVER (PARTITION BY {", ".join(NK)}, order_created_date
                                  ORDER BY order_completion_date DESC NULLS LAST, order_status ASC NULLS LAST) AS rn
        FROM staged WHERE {" AND ".join(c + " IS NOT NULL" for c in NK)}
    ) WHERE rn = 1),
stored AS (
    SELECT u.customer_name, u.customer_email, c.craftsman_name, c.craftsman_email, p.product_name,
           p.product_description, p.product_price, f.order_created_date, f.order_completion_date,
           f.order_status, f.load_dttm
    FROM f_order f
    LEFT JOIN d_customer u ON u.customer_id = f.customer_id
    LEFT JOIN d_craftsman c ON c.craftsman_id = f.craftsman_id
    LEFT JOIN d_product p ON p.product_id = f.product_id),
updated AS (
    SELECT s.customer_name, s.customer_email, s.craftsman_name, s.craftsman_email, s.product_name,
           s.product_description, s.product_price, s.order_created_date,
           CASE WHEN b.rn IS NULL THEN s.order_completion_date ELSE b.order_completion_date END AS order_completion_date,
           CASE WHEN b.rn IS NULL THEN s.order_status ELSE b.order_status END AS order_status,
           CASE WHEN b.rn IS NOT NULL AND (s.order_completion_date IS DISTINCT FROM b.order_completion_date
                                          OR s.order_status IS DISTINCT FROM b.order_status)
                THEN TIMESTAMPTZ '2027-01-01 02:00:00+00' ELSE s.load_dttm END AS load_dttm
    FROM stored s LEFT JOIN batch b
      ON {" AND ".join(f"s.{c} = b.{c}" for c in NK)} AND s.order_created_date = b.order_created_date),
inserted AS (
    SELECT {", ".join("b." + c for c in NK)}, b.order_created_date, b.order_completion_date, b.order_status,
           TIMESTAMPTZ '2027-01-01 02:00:00+00' AS load_dttm
    FROM batch b WHERE NOT EXISTS (
        SELECT 1 FROM stored s WHERE {" AND ".join(f"s.{c} = b.{c}" for c in NK)}
          AND s.order_created_date = b.order_created_date))
SELECT * FROM updated UNION ALL SELECT * FROM inserted
"""


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_load_warehouse_matches_merge_sql(spark, sf):
    root = data_root(sf)
    assert_same(load.load_warehouse(spark, root, T1), duck(root), MERGED_FACT_SQL)


def _merged_dimension_sql(table, key, attrs):
    cols = key + attrs
    return f"""
WITH staged AS ({UNION_SQL}),
members AS (
    SELECT * FROM (
        SELECT DISTINCT {", ".join(cols)} FROM staged WHERE {" AND ".join(k + " IS NOT NULL" for k in key)}
    ) QUALIFY row_number() OVER (PARTITION BY {", ".join(key)}
                                 ORDER BY {", ".join(a + " ASC NULLS FIRST" for a in attrs)}) = 1),
updated AS (
    SELECT {", ".join("d." + k for k in key)},
           {", ".join(f"CASE WHEN m.{key[0]} IS NULL THEN d.{a} ELSE m.{a} END AS {a}" for a in attrs)},
           CASE WHEN m.{key[0]} IS NOT NULL AND ({" OR ".join(f"d.{a} IS DISTINCT FROM m.{a}" for a in attrs)})
                THEN TIMESTAMPTZ '2027-01-01 02:00:00+00' ELSE d.load_dttm END AS load_dttm
    FROM {table} d LEFT JOIN members m ON {" AND ".join(f"d.{k} = m.{k}" for k in key)}),
inserted AS (
    SELECT {", ".join("m." + c for c in cols)}, TIMESTAMPTZ '2027-01-01 02:00:00+00' AS load_dttm
    FROM members m WHERE NOT EXISTS (
        SELECT 1 FROM {table} d WHERE {" AND ".join(f"d.{k} = m.{k}" for k in key)}))
SELECT {", ".join(cols)}, load_dttm FROM updated UNION ALL SELECT {", ".join(cols)}, load_dttm FROM inserted
"""


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("table, key, attrs", [
    ("d_customer", wide.CUSTOMER_KEY, ["customer_address", "customer_birthday"]),
    ("d_craftsman", wide.CRAFTSMAN_KEY, ["craftsman_address", "craftsman_birthday"]),
    ("d_product", wide.PRODUCT_KEY, ["product_type"]),
])
def test_dimension_merges_match_sql(spark, sf, table, key, attrs):
    root = data_root(sf)
    merged = read_warehouse(spark, load.run_load(spark, root, root, T1))[table].select(*key, *attrs, "load_dttm")
    assert_same(merged, duck(root), _merged_dimension_sql(table, key, attrs))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_hot_join_equals_plain_join(spark, how):
    from collections import Counter

    from loomstar.operators.skew import hot_keys, split_hot_join

    # One key holds most rows, one key is missing from the small side, and one row has no key.
    big = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 1), (3, 1), (None, 1), (4, 2)],
                                "k bigint, v bigint")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d"), (None, "n")], "k bigint, w string")
    assert hot_keys(big, "k", 0.5) == [1]
    want = Counter(tuple(r) for r in big.join(small, "k", how).collect())
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Without broadcasting, the hot key takes the salted path.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = split_hot_join(big, small, "k", how, fraction=0.5, salts=4)
        plan = got._jdf.queryExecution().executedPlan().toString()
        rows = Counter(tuple(r) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "_salt" in plan
    assert rows == want


def test_hot_keys_of_several_columns_in_one_pass(spark):
    from loomstar.operators import skew

    rows = spark.range(100_000).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 7 == 0, None).otherwise(F.col("id") + 10).alias("a"),
        F.when(F.col("id") % 500 == 0, "x").otherwise(F.col("id").cast("string")).alias("b"), F.col("id").alias("c"))
    tracker, group = spark.sparkContext.statusTracker(), "hot keys"
    spark.sparkContext.setJobGroup(group, group)
    try:
        assert skew.hot_keys(rows, "a", among=["a", "b", "c", ["a", "b"]]) == [7]
        jobs = len(tracker.getJobIdsForGroup(group))
        assert skew.hot_keys(rows, "b") == ["x"] and skew.hot_keys(rows, "c") == [] == skew.hot_keys(rows, ["a", "b"])
        assert len(tracker.getJobIdsForGroup(group)) == jobs
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert skew.hot_keys(rows.where("a < 0"), "a") == []


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_split_hot_join_on_several_key_columns(spark, how):
    from collections import Counter

    from loomstar.operators.skew import split_hot_join

    big = spark.createDataFrame([("a", "x", i) for i in range(200)] + [("b", "y", 1), ("c", None, 2)],
                                "n string, e string, v bigint")
    small = spark.createDataFrame([("a", "x", 10), ("b", "y", 20), ("c", None, 30)], "n string, e string, id bigint")
    want = Counter(tuple(r) for r in big.join(small, ["n", "e"], how).collect())
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = split_hot_join(big, small, ["n", "e"], how, fraction=0.5, salts=4)
        plan = got._jdf.queryExecution().executedPlan().toString()
        rows = Counter(tuple(r) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "_salt" in plan and rows == want


def test_key_resolution_with_and_without_broadcasts(spark, scratch_dir):
    """Also with a batch that is stored in several folders, as a partitioned table is."""
    from collections import Counter

    from loomstar.operators import skew

    root = data_root("sf0.001")
    staged = load.stage_batch(spark, root)
    staged.withColumn("month", F.month("order_created_date")).write.partitionBy("month").parquet(f"{scratch_dir}/staged")
    stored = read_warehouse(spark, root)
    want = Counter(map(tuple, load.resolve_dimension_keys(staged, stored).collect()))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parts = spark.read.parquet(f"{scratch_dir}/staged").drop("month")
        assert skew.hot_keys(parts, wide.CUSTOMER_KEY, 0.05)
        resolved = load.resolve_dimension_keys(parts, stored)
        assert "_salt" in resolved._jdf.queryExecution().toString()
        assert Counter(map(tuple, resolved.collect())) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_changed_source_file_gives_a_new_load(spark, scratch_dir):
    """Same paths and stamp, another content of one source."""
    import shutil

    root = data_root("sf0.001")
    for name in [*SOURCE_SCHEMAS, *schemas.WAREHOUSE]:
        shutil.copy(f"{root}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
        os.chmod(f"{scratch_dir}/{name}.parquet", 0o644)
    first = load.run_load(spark, scratch_dir, scratch_dir, T1)
    assert load.run_load(spark, scratch_dir, scratch_dir, T1) == first
    other = spark.read.parquet(f"{root}/source1_craft_market_wide.parquet").limit(10).coalesce(1)
    other.write.parquet(f"{scratch_dir}/new")
    part = next(f for f in os.listdir(f"{scratch_dir}/new") if f.startswith("part-"))
    shutil.copy(f"{scratch_dir}/new/{part}", f"{scratch_dir}/source1_craft_market_wide.parquet")
    second = load.run_load(spark, scratch_dir, scratch_dir, T1)
    assert second != first
    assert read_warehouse(spark, second)["f_order"].count() < read_warehouse(spark, first)["f_order"].count()


def test_orders_find_their_members_by_short_codes(spark):
    """NULL keys name nobody, and no join moves the descriptions."""
    staged = spark.createDataFrame([("B", "b@y.example", "A", "a@x.example", "cup", d, Decimal(5), "created") for d in ("blue", None, "red")],
                                   "customer_name string, customer_email string, craftsman_name string, craftsman_email string, product_name string, "
                                   "product_description string, product_price decimal(15,2), order_status string")
    dims = {"d_customer": staged.select(F.lit(1).alias("customer_id"), "customer_name", "customer_email").distinct(),
            "d_craftsman": staged.select(F.lit(2).alias("craftsman_id"), "craftsman_name", "craftsman_email").distinct(),
            "d_product": staged.where("product_description = 'blue' or product_description is null")
            .select(F.lit(3).alias("product_id"), "product_name", "product_description", "product_price")}
    found = load.with_member_ids(staged, dims, ["order_status"], "left")
    assert sorted(map(tuple, found.select("customer_id", "craftsman_id", F.coalesce("product_id", F.lit(0))).collect())) == [(1, 2, 0), (1, 2, 0), (1, 2, 3)]
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert joins and not any("product_description" in line for line in joins)
