"""Jobs that correct loaded data: late extracts and lines, unknown members, erasure, restated history."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans import dimensions as dims
from starloom.plans.calendar import extend_calendar
from starloom.plans.fulfilment import FACT, load_fulfilment
from starloom.plans.inventory import refresh_on_order
from starloom.plans import members
from starloom.plans.members import erase_customers, former_customers, load_sales_of_unknown_members, merge_late_extract
from starloom.plans.pipelines import QUARANTINE_TABLE, append_sales_facts, load_dimensions, run_full_load
from starloom.plans.reports import publish_views
from starloom.plans.restatement import reload_changed_orders
from starloom.plans.sales import LINE_COLUMNS, classify_order_lines
from starloom.plans.star import STAR_TABLES
from starloom.plans.upkeep import reclaimable_space, write_partitioned_facts
from starloom.sources.tables import Sources
from starloom.sources.warehouse import Warehouse


def rows(df, skip=0):
    return sorted((tuple(r)[skip:] for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def src(spark, tiny_dir):
    return Sources(spark, tiny_dir)


@pytest.fixture(scope="module")
def regular(spark, tiny_dir):
    """The sales facts of the regular load."""
    return jobs.sales_fact_load(spark, tiny_dir).collect()


def test_extending_the_calendar_moves_no_key(spark, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    first = rows(extend_calendar(wh, dt.date(2021, 1, 1), dt.date(2021, 1, 10)))
    more = extend_calendar(wh, dt.date(2020, 12, 30), dt.date(2021, 1, 12)).collect()
    assert set(first) <= {tuple(r) for r in more}
    added = sorted((r.date_key, r.full_date) for r in more if r.date_key > 10)
    assert [d for _, d in added] == [dt.date(2020, 12, 30), dt.date(2020, 12, 31), dt.date(2021, 1, 11), dt.date(2021, 1, 12)]
    assert [k for k, _ in added] == [11, 12, 13, 14]
    extend_calendar(wh, dt.date(2022, 1, 2), dt.date(2022, 1, 1))
    assert rows(extend_calendar(wh, dt.date(2020, 12, 30), dt.date(2021, 1, 12))) == rows(spark.createDataFrame(more))


@pytest.mark.parametrize("day", [dt.date(2020, 1, 1), dt.date(2022, 1, 1), dt.date(2026, 1, 1)])
def test_late_extract_ends_like_one_in_time(spark, src, fresh_dir, day):
    wh = Warehouse(spark, fresh_dir)
    others = src.with_tables(products=src.products.where(F.col("extract_date") != F.lit(day)))
    before = {r.product_key: r.product_id for r in wh.write("dim_product", dims.product_dimension(others)).collect()}
    after = merge_late_extract(src, wh, day)
    assert rows(after, 1) == rows(dims.product_dimension(src), 1)
    keys = {r.product_key: r.product_id for r in after.collect()}
    assert len(keys) == after.count() and before.items() <= keys.items()
    assert rows(merge_late_extract(src, wh, day)) == rows(after)


def test_late_lines_rebuild_their_orders_only(spark, src, regular, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    load_dimensions(spark, src, wh)
    write_partitioned_facts(wh, "fact_sales", append_sales_facts(src, wh), wh.read("dim_date"))
    late = src.late_order_lines.select(*LINE_COLUMNS)
    changed = {r.order_id for r in late.collect()}
    got = reload_changed_orders(src, wh, late).collect()
    assert {tuple(r) for r in regular if r.order_id not in changed} == {tuple(r) for r in got if r.order_id not in changed}
    assert len({r.sales_key for r in got}) == len(got) > len(regular)
    both = src.with_tables(order_details=src.order_details.select(*LINE_COLUMNS).unionByName(late))
    whole = Warehouse(spark, f"{fresh_dir}/whole")
    load_dimensions(spark, both, whole)
    assert sorted(tuple(r)[1:] for r in got) == rows_sorted(append_sales_facts(both, whole))
    held = wh.read(QUARANTINE_TABLE).count()
    again = reload_changed_orders(src, wh, late).collect()
    assert sorted(tuple(r)[1:] for r in again) == sorted(tuple(r)[1:] for r in got)
    assert wh.read(QUARANTINE_TABLE).count() == held


def test_facts_loaded_by_month_are_those_laid_out_later(spark, src, regular, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    load_dimensions(spark, src, wh)
    by_month = append_sales_facts(src, wh, by_month=True)
    assert {(*r[:-1],) for r in by_month.collect()} == {tuple(r) for r in regular}
    assert by_month.where(F.date_format("transaction_time", "yyyy-MM") != F.col("year_month")).isEmpty()
    assert [c.partition_by for c in wh.live_commits("fact_sales")] == ["year_month"]


def test_missed_late_lines_are_those_without_a_fact(spark, src, tiny_dir):
    star = jobs._star(spark, tiny_dir)
    products = {r.product_id: r.product_key for r in star.dim_product.where("is_current").collect()}
    loaded = Counter((r.order_id, r.product_key, r.unit_price, r.quantity) for r in star.fact_sales.collect())
    orders = {key[0] for key in loaded}
    lines = {tuple(r) for df in (src.order_details, src.late_order_lines) for r in df.select(*LINE_COLUMNS).collect()}
    late = {r.order_id for r in src.late_order_lines.select("order_id").collect()}
    due = Counter((o, products[p], price, n) for o, p, price, n, discount in lines
                  if o in orders & late and p in products and None not in (price, n, discount) and abs(price * n) < 10 ** 8)
    missed = Counter((r.order_id, products[r.product_id], r.unit_price, r.quantity)
                     for r in jobs.missed_late_lines(spark, tiny_dir).collect())
    assert missed == due - loaded and missed


def rows_sorted(facts):
    return sorted(tuple(r)[1:] for r in facts.collect())


def test_a_month_that_loses_its_last_order_is_emptied(spark, src, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    load_dimensions(spark, src, wh)
    write_partitioned_facts(wh, "fact_sales", append_sales_facts(src, wh), wh.read("dim_date"))
    facts = wh.read("fact_sales")
    one = facts.orderBy("sales_key").first()
    month = facts.where(F.col("year_month") == one.year_month)
    # The month holds one order, whose date the source has corrected since.
    wh.write("fact_sales", month.where(F.col("order_id") == one.order_id), action="replace_partitions", partition_by=["year_month"])
    moved = F.when(F.col("order_id") == one.order_id, F.lit(dt.datetime(2023, 5, 5)).cast("timestamp_ntz"))
    later = src.with_tables(order_headers=src.order_headers.withColumn("order_date", F.coalesce(moved, "order_date")))
    late = src.order_details.where(F.col("order_id") == one.order_id)
    after = reload_changed_orders(later, wh, late)
    mine = after.where(F.col("order_id") == one.order_id)
    assert {r.transaction_time.date() for r in mine.collect()} == {dt.date(2023, 5, 5)}
    assert wh.read("fact_sales").where(F.col("year_month") == one.year_month).count() == 0


def test_every_sale_finds_a_member(spark, src, regular, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    load_dimensions(spark, src, wh)
    known = {t: {tuple(r) for r in wh.read(t).collect()} for t in STAR_TABLES if t.startswith("dim_")}
    facts = load_sales_of_unknown_members(src, wh)
    got = {tuple(r)[1:] for r in facts.collect()}
    assert {tuple(r)[1:] for r in regular} < got
    for table, key in (("dim_product", "product_key"), ("dim_customer", "customer_key"), ("dim_employee", "employee_key"),
                       ("dim_store", "store_key")):
        now = wh.read(table)
        assert known[table] <= {tuple(r) for r in now.collect()}
        added = now.join(spark.createDataFrame([(r[0],) for r in known[table]], f"{key} long"), key, "left_anti")
        added = added.orderBy(key).collect()
        first = max(r[0] for r in known[table]) + 1
        assert [r[key] for r in added] == list(range(first, first + len(added)))
        assert [r[1] for r in added] == sorted({r[1] for r in added}) and added
        assert facts.join(now, key, "left_anti").count() == 0
    counts = {t: wh.read(t).count() for t in known}
    again = load_sales_of_unknown_members(src, wh)
    assert rows(again) == rows(facts) and {t: wh.read(t).count() for t in known} == counts


def test_only_lines_that_lacked_a_member_are_looked_up_again(spark, src, fresh_dir, monkeypatch):
    counts = []

    def counted(headers, lines, *args, **kwargs):
        counts.append(lines.distinct().count())
        return classify_order_lines(headers, lines, *args, **kwargs)

    monkeypatch.setattr(members, "classify_order_lines", counted)
    wh = Warehouse(spark, fresh_dir)
    load_dimensions(spark, src, wh)
    load_sales_of_unknown_members(src, wh)
    assert len(counts) == 2 and 0 < counts[1] < counts[0] / 2


def test_erasure_leaves_no_copy_behind(spark, src, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    before = {r.customer_key: r for r in wh.write("dim_customer", dims.customer_dimension(src)).collect()}
    gone = {r.customer_id for r in former_customers(wh.read("dim_customer"), src.customers).collect()}
    ids = spark.createDataFrame([(i,) for i in gone], "customer_id long")
    after = erase_customers(wh, ids).collect()
    assert gone and len(after) == len(before)
    for r in after:
        was = before[r.customer_key]
        if r.customer_id in gone:
            assert (r.first_name, r.last_name, r.email, r.phone, r.city) == ("erased", "erased", None, None, None)
            assert (r.country, r.version, r.effective_date, r.expiry_date) == (
                was.country, was.version, was.effective_date, was.expiry_date)
        else:
            assert r == was
    files = spark.read.option("recursiveFileLookup", "true").parquet(f"{fresh_dir}/dim_customer")
    assert files.count() == len(before)
    commits = len(wh.commits())
    assert erase_customers(wh, ids).count() == len(before) and len(wh.commits()) == commits
    # Copies that another run wrote stay, with a warning that names them.
    other = Warehouse(spark, fresh_dir)
    with pytest.warns(UserWarning, match="older copies"):
        erase_customers(other, other.read("dim_customer").select("customer_id"))


def test_sales_bind_to_the_version_of_their_day(spark, tiny_dir, regular):
    restated = {r.sales_key: r for r in jobs.sales_fact_point_in_time(spark, tiny_dir).collect()}
    star = jobs._star(spark, tiny_dir)
    for table, id_column, key in (("dim_product", "product_id", "product_key"), ("dim_customer", "customer_id", "customer_key")):
        versions, by_key = defaultdict(list), {}
        for v in star.table(table).collect():
            versions[v[id_column]].append(v)
            by_key[v[key]] = v
        for fact in regular:
            day, bound = fact.transaction_time.date(), by_key[restated[fact.sales_key][key]]
            assert bound[id_column] == by_key[fact[key]][id_column]
            first = min(versions[bound[id_column]], key=lambda v: v.version)
            assert bound.effective_date <= day <= bound.expiry_date or (bound == first and day < first.effective_date)


def test_a_changed_order_replaces_its_row(spark, src, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    load_dimensions(spark, src, wh)
    whole = load_fulfilment(src, wh)
    commits = len(wh.commits())
    assert rows(load_fulfilment(src, wh)) == rows(whole) and len(wh.commits()) == commits
    # Made up for the test: a status entered carelessly, and new dates.
    some = whole.orderBy("order_id").first().order_id
    changed = F.col("order_id") == some
    day = F.lit(dt.datetime(2024, 6, 1)).cast("timestamp_ntz")
    later = src.order_headers.withColumns({
        "status": F.when(changed, F.lit("  sHIPPED ")).otherwise(F.col("status")),
        "order_date": F.when(changed, day).otherwise(F.col("order_date")),
        "shipped_date": F.when(changed, day + F.expr("INTERVAL 3 DAYS")).otherwise(F.col("shipped_date"))})
    after = load_fulfilment(src.with_tables(order_headers=later), wh)
    row = after.where(changed).collect()
    assert len(row) == 1 and (row[0].status, row[0].days_to_ship) == ("Shipped", 3)
    assert rows(after.where(~changed)) == rows(whole.where(~changed)) and after.count() == whole.count()
    assert wh.read(FACT).where(changed).first().year_month == "2024-06"


def test_quantities_on_order_are_set_in_place(spark, src, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    run_full_load(spark, src, wh)
    before = wh.read("fact_inventory")
    after = refresh_on_order(wh, src.purchase_orders)
    assert rows(after.drop("quantity_on_order")) == rows(before.select(*after.columns).drop("quantity_on_order"))
    assert after.where("quantity_on_order > 0").count() > 0
    commits = len(wh.commits())
    refresh_on_order(wh, src.purchase_orders)
    assert len(wh.commits()) == commits


def test_published_views_show_later_facts(spark, src, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    run_full_load(spark, src, wh)
    publish_views(wh)
    count = "SELECT count(*) FROM vw_daily_sales"
    before = spark.sql(count).first()[0]
    wh.write("fact_sales", wh.read("fact_sales").limit(5), action="append")
    assert spark.sql(count).first()[0] == before + 5


def test_reclaimable_space_counts_rewritten_partitions(spark, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    numbers = spark.range(30).withColumn("part", F.col("id") % 3)
    wh.write("plain", numbers)
    wh.write("parts", numbers, partition_by=["part"])
    assert reclaimable_space(wh).count() == 0
    wh.write("parts", numbers.where("part = 1 AND id < 9"), action="replace_partitions", partition_by=["part"])
    (row,) = reclaimable_space(wh).collect()
    assert (row.table_name, row.superseded_rows) == ("parts", 10) and row.file_count > 0 and row.total_bytes > 0
    wh.write("plain", numbers.limit(1))
    assert {r.table_name: r.superseded_rows for r in reclaimable_space(wh).collect()} == {"parts": 10, "plain": 30}
