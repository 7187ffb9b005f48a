"""Physical plans have the shape the reports rely on at scale."""

from __future__ import annotations

import contextlib
import io

from caudal import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_currency_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.negative_flow_days(spark, sf0001))
    assert "PushedFilters: [IsNotNull(moneda), EqualTo(moneda,PEN)]" in plan


def test_only_needed_columns_are_read(spark, sf0001):
    plan = _plan(jobs.kpi_totals(spark, sf0001))
    assert "ReadSchema: struct<tipo_operacion:string,monto:decimal(15,2),moneda:string>" in plan


def test_catalogue_join_is_broadcast(spark, sf0001):
    plan = _plan(jobs.product_analysis(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_aggregation_is_partial_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.daily_net_flow(spark, sf0001))
    outline = plan.split("\n\n")[0].splitlines()
    exchange = next(i for i, line in enumerate(outline) if "Exchange" in line)
    assert any("HashAggregate" in line for line in outline[exchange + 1:])
    assert "partial_sum" in plan


def test_report_plans_have_no_python_udf(spark, sf0001):
    for job in (jobs.daily_report, jobs.product_summary, jobs.counterparty_ranking, jobs.executive_summary,
                jobs.liquidity_position, jobs.top_counterparties_by_month, jobs.validate_ledger):
        plan = _plan(job(spark, sf0001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_monthly_top_k_is_cut_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.top_counterparties_by_month(spark, sf0001))
    assert "WindowGroupLimit" in plan
