"""Physical plans of the jobs have the shape that keeps them cheap on large inputs."""

import pytest

from tessera.plans import courses, flash, forum, orders, profiles, social, traffic


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_per_group_is_cut_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in physical(orders.top_lines_per_order(spark, small_dir))
    assert "WindowGroupLimit" in physical(courses.top_teacher_per_subject(spark, small_dir))
    assert "WindowGroupLimit" in physical(flash.allocate_stock(spark, small_dir))


@pytest.mark.parametrize("job", [forum.hits_by_region, forum.locate_ips, forum.range_join_ips, forum.region_daily_hits,
                                 ])
def test_range_and_radius_joins_avoid_nested_loops(spark, small_dir, job):
    plan = physical(job(spark, small_dir))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = orders.lookup_orders(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(o_orderkey" in plan or "PushedFilters: [IsNotNull(o_orderkey), In(o_orderkey" in plan
    cleaned = physical(forum.clean_access_log(spark, small_dir))
    assert "ReadSchema: struct<line:string>" in cleaned


@pytest.mark.parametrize("job", [orders.top_lines_per_order, orders.user_order_details, orders.zip_customers_parts,
                                 forum.clean_access_log, forum.hits_by_region, traffic.traffic_totals,
                                 traffic.traffic_running_totals, social.common_friends,
                                 flash.purchase_outcomes, profiles.delete_cells,
                                 ])
def test_relational_jobs_stay_in_the_jvm(spark, small_dir, job):
    plan = physical(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_hot_keys_are_reduced_before_the_shuffle(spark, small_dir):
    # Partial aggregation before the exchange for per-key counts and latest values.
    for df in (forum.top_client_ips(spark, small_dir), orders.latest_event_per_user(spark, small_dir)):
        plan = physical(df)
        assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2
