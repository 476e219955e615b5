"""Warehouse loads: reruns change nothing, restarts finish the job, checks guard commits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans import dimensions as dims
from starloom.plans.audits import star_referential_integrity
from starloom.plans.calendar import calendar_dimension
from starloom.plans.pipelines import append_sales_facts, run_full_load, table_check
from starloom.plans.star import STAR_TABLES, Star, build_dimensions
from starloom.plans.upkeep import archive_before, superseded_sizes, write_partitioned_facts
from starloom.sources.tables import Sources
from starloom.sources.warehouse import CheckFailed, Warehouse


def _contents(wh, name):
    return sorted(tuple(r) for r in wh.read(name).collect())


def test_full_load_rerun_changes_nothing(spark, tiny_dir, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    first = sorted(tuple(r) for r in run_full_load(spark, Sources(spark, tiny_dir), wh).collect())
    commits = Warehouse(spark, fresh_dir).commits()
    again = sorted(tuple(r) for r in run_full_load(spark, Sources(spark, tiny_dir), Warehouse(spark, fresh_dir)).collect())
    assert first == again
    assert Warehouse(spark, fresh_dir).commits() == commits
    assert [n for n, _ in first] == sorted(STAR_TABLES)


def test_restart_after_a_stop_ends_like_one_run(spark, tiny_dir, fresh_dir, scratch_root):
    import tempfile
    src = Sources(spark, tiny_dir)
    whole = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir=scratch_root))
    run_full_load(spark, src, whole)
    stopped = Warehouse(spark, fresh_dir)
    for name in ("dim_date", "dim_product", "dim_customer"):
        stopped.write(name, whole.read(name), fingerprint=whole.fingerprint(name))
    # An uncommitted, half-written table folder left by the stopped run.
    whole.read("dim_employee").limit(2).write.parquet(f"{fresh_dir}/dim_employee/partial")
    run_full_load(spark, src, Warehouse(spark, fresh_dir))
    restarted = Warehouse(spark, fresh_dir)
    for name in STAR_TABLES:
        assert _contents(restarted, name) == _contents(whole, name), name


def test_failed_check_commits_nothing(spark, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    bad = calendar_dimension(spark, dt.date(2020, 1, 1), dt.date(2020, 1, 3))
    bad = bad.unionByName(bad.limit(1))
    with pytest.raises(CheckFailed):
        wh.write("dim_date", bad, check=table_check(wh, "dim_date"))
    assert not Warehouse(spark, fresh_dir).has("dim_date")


def test_check_names_references_without_a_parent(spark, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    columns = ("store_key long, store_id int, store_name string, effective_date date, expiry_date date, "
               "is_current boolean, version int, manager_key long")
    day = dt.date(2024, 1, 1)
    wh.write("dim_employee", spark.createDataFrame([(7,)], "employee_key int"))
    stores = [(1, 1, "a", day, day, True, 1, 7), (2, 2, "b", day, day, True, 1, None)]
    assert table_check(wh, "dim_store")(spark.createDataFrame(stores, columns)) == 2
    with pytest.raises(CheckFailed, match="manager_key->dim_employee"):
        table_check(wh, "dim_store")(spark.createDataFrame([*stores, (3, 3, "c", day, day, True, 1, 8)], columns))


def test_incremental_sales_keep_prior_keys_and_equal_a_full_load(spark, tiny_dir, fresh_dir):
    src = Sources(spark, tiny_dir)
    wh = Warehouse(spark, fresh_dir)
    for name, frame in build_dimensions(spark, src).items():
        wh.write(name, frame)
    early = src.with_tables(order_headers=src.order_headers.where(F.col("created_at") < F.lit(dt.datetime(2024, 1, 1))))
    prior = {tuple(r) for r in append_sales_facts(early, wh).collect()}
    after = append_sales_facts(src, wh).collect()
    assert prior <= {tuple(r) for r in after}
    top = max(r[0] for r in prior)
    assert all(r.sales_key > top for r in after if tuple(r) not in prior)
    full = jobs.sales_fact_load(spark, tiny_dir)
    assert sorted(tuple(r)[1:] for r in after) == sorted(tuple(r)[1:] for r in full.collect())
    again = append_sales_facts(src, wh)
    assert again.count() == len(after)


def test_archive_moves_old_facts_once(spark, tiny_dir, fresh_dir):
    star_facts = jobs._star(spark, tiny_dir)
    wh = Warehouse(spark, fresh_dir)
    wh.write("fact_sales", star_facts.fact_sales)
    total = wh.row_count("fact_sales")
    cutoff = dt.date(2022, 1, 1)
    archived = archive_before(wh, "fact_sales", "fact_sales_archive", star_facts.dim_date, cutoff).count()
    remaining = wh.read("fact_sales").count()
    assert archived + remaining == total and archived > 0
    archive_before(wh, "fact_sales", "fact_sales_archive", star_facts.dim_date, cutoff)
    assert wh.read("fact_sales_archive").count() == archived and wh.read("fact_sales").count() == remaining


def test_partitioned_layout_keeps_rows_and_prunes(spark, tiny_dir, fresh_dir):
    star = jobs._star(spark, tiny_dir)
    wh = Warehouse(spark, fresh_dir)
    laid_out = write_partitioned_facts(wh, "fact_sales", star.fact_sales, star.dim_date)
    assert sorted(tuple(r)[:-1] for r in laid_out.collect()) == sorted(tuple(r) for r in star.fact_sales.collect())
    plan = laid_out.where(F.col("year_month") == "2021-03")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_month" in plan


def test_typed_load_accounts_for_every_row(spark, tiny_dir):
    for r in jobs.source_typed_load(spark, tiny_dir).collect():
        assert r.rows_kept + r.rows_rejected == r.rows_read
        assert r.rows_read == Sources(spark, tiny_dir).table(r.table_name).count()


def test_compaction_keeps_the_multiset(spark, tiny_dir):
    out = jobs.compact_table(spark, tiny_dir)
    src = Sources(spark, tiny_dir).order_details
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)
    assert out.inputFiles() and len(out.inputFiles()) == 1


def test_store_versions_point_at_the_manager_version_of_their_start(spark, tiny_dir):
    src = Sources(spark, tiny_dir)
    employees = dims.employee_dimension(src).collect()
    stores = dims.store_dimension(src).collect()
    by_key = {e.employee_key: e for e in employees}
    for s in stores:
        if s.manager_key is not None:
            e = by_key[s.manager_key]
            assert e.effective_date <= s.effective_date <= e.expiry_date


def test_star_views_answer_sql(spark, tiny_dir):
    jobs.register_views(spark, tiny_dir)
    for view, report in (("vw_daily_sales", jobs.daily_sales_view), ("vw_inventory_status", jobs.inventory_status_view),
                         ("vw_sales_analysis", jobs.sales_analysis_view)):
        named, direct = spark.sql(f"SELECT * FROM {view}"), report(spark, tiny_dir)
        assert sorted(map(tuple, named.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)
    by_sql = spark.sql(
        "SELECT d.month_name, p.category_name, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_sales "
        "FROM fact_sales f JOIN dim_date d USING (date_key) JOIN dim_product p USING (product_key) "
        "GROUP BY d.month_name, p.category_name")
    assert sorted(map(tuple, by_sql.collect())) == sorted(map(tuple, jobs.sales_by_category_month(spark, tiny_dir).collect()))


def test_compacting_a_table_keeps_rows_in_fewer_files(spark, tiny_dir, fresh_dir):
    from starloom.plans.upkeep import compact

    wh = Warehouse(spark, fresh_dir)
    lines = Sources(spark, tiny_dir).order_details
    wh.write("order_details", lines.repartition(6))
    before = sorted(map(tuple, wh.read("order_details").collect()), key=repr)
    assert len(wh.read("order_details").inputFiles()) == 6
    compacted = compact(wh, "order_details")
    assert len(compacted.inputFiles()) == 1
    assert sorted(map(tuple, compacted.collect()), key=repr) == before


def test_archive_drops_whole_months_of_a_partitioned_table(spark, tiny_dir, fresh_dir):
    star = jobs._star(spark, tiny_dir)
    wh = Warehouse(spark, fresh_dir)
    write_partitioned_facts(wh, "fact_sales", star.fact_sales, star.dim_date)
    everything = sorted(tuple(r) for r in star.fact_sales.collect())
    cutoff = dt.date(2021, 3, 15)
    archived = archive_before(wh, "fact_sales", "fact_sales_archive", star.dim_date, cutoff)
    remaining = wh.read("fact_sales")
    dates = {r.date_key: r.full_date for r in star.dim_date.collect()}
    assert all(dates[r.date_key] < cutoff for r in archived.collect())
    assert all(dates[r.date_key] >= cutoff for r in remaining.collect())
    combined = sorted(tuple(r) for r in archived.collect()) + sorted(tuple(r) for r in remaining.drop("year_month").collect())
    assert sorted(combined) == everything
    assert any(c.action == "drop_partitions" for c in Warehouse(spark, fresh_dir).commits())
    again = archive_before(wh, "fact_sales", "fact_sales_archive", star.dim_date, cutoff)
    assert again.count() == archived.count() and wh.read("fact_sales").count() == remaining.count()


def test_superseded_versions_are_listed_with_their_bytes(spark, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    wh.write("numbers", spark.range(10))
    assert superseded_sizes(wh).count() == 0
    first = wh.paths("numbers")[0]
    wh.write("numbers", spark.range(20))
    wh.write("numbers", spark.range(5), action="append")
    (old,) = superseded_sizes(wh).collect()
    assert (old.table_name, old.path) == ("numbers", first) and old.file_count > 0 and old.total_bytes > 0


def test_table_sizes_and_references_of_the_loaded_star(spark, tiny_dir):
    star = jobs._star(spark, tiny_dir)
    sizes = {r.table_name: r for r in jobs.table_size_report(spark, tiny_dir).collect()}
    assert {n: r.row_count for n, r in sizes.items()} == {n: star.table(n).count() for n in STAR_TABLES}
    assert all(r.total_bytes > 0 and r.file_count > 0 for r in sizes.values())
    assert jobs.star_referential_integrity(spark, tiny_dir).count() == 0
    broken = Star(**{n: star.table(n) for n in STAR_TABLES if n != "dim_store"}, dim_store=star.dim_store.limit(0))
    orphans = star_referential_integrity(broken).groupBy("table_name", "column_name").agg(F.sum("row_count")).collect()
    assert {tuple(r) for r in orphans} == {(n, "store_key", sizes[n].row_count) for n in ("fact_sales", "fact_inventory")}


def test_merge_steps_agree_with_the_replayed_history(spark, tiny_dir):
    history = jobs.product_dimension_history(spark, tiny_dir).collect()
    latest = max(r.effective_date for r in history)
    opened = {(r.product_id, r.version): r.unit_price for r in history if r.effective_date == latest}
    closed = {r.product_key: r for r in history if r.expiry_date == latest - dt.timedelta(days=1)}
    new = {(r.product_id, r.version): r.unit_price for r in jobs.scd2_new_members(spark, tiny_dir).collect()}
    successors = {(r.product_id, r.version): r.unit_price for r in jobs.scd2_new_versions(spark, tiny_dir).collect()}
    assert {v for _, v in new} <= {1} and not new.keys() & successors.keys() and new | successors == opened
    assert {r.product_key: r for r in jobs.scd2_expire(spark, tiny_dir).collect()} == closed
    changes = jobs.scd2_detect_changes(spark, tiny_dir).collect()
    assert {r.product_key for r in changes} == closed.keys() and successors
    for r in changes:
        assert (r.old_product_name, r.old_category_name, r.old_unit_price) != (r.new_product_name, r.new_category_name, r.new_unit_price)
        assert r.old_unit_price == closed[r.product_key].unit_price and r.new_unit_price == opened[r.product_id, r.old_version + 1]
