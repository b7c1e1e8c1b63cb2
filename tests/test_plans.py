"""Physical-plan properties and partitioning independence of the reports."""

import contextlib
import io
import re

import pytest

from pasarlytics.operators import b2b, metrics, rfm
from pasarlytics.plans import campaign, reports
from pasarlytics.sources.tables import load_orders, table_path


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_range_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(reports.sales_kpis(spark, sf001))
    assert "GreaterThanOrEqual(order_ts,2024-01-01T00:00)" in text
    assert "LessThan(order_ts,2024-07-01T00:00)" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("username" not in r and "channel" not in r for r in read)


@pytest.mark.parametrize("job", [reports.b2b_active_accounts, reports.b2b_type_summary, campaign.excluded_b2b_repeat])
def test_end_of_the_period_reaches_the_scan(spark, sf001, job):
    assert "LessThan(order_ts," in plan_text(job(spark, sf001))


def test_job_arguments_reach_the_reports(spark, sf001):
    few = reports.b2b_acquisition(spark, sf001, threshold=3_000_000).groupBy().sum("accounts").first()[0]
    assert few < reports.b2b_acquisition(spark, sf001).groupBy().sum("accounts").first()[0]
    at_risk = reports.explore_customers(spark, sf001, pattern=None, kind="b2c", segment="At Risk")
    assert 0 < at_risk.count() == reports.quintile_scores(spark, sf001).where("segment = 'At Risk'").count()
    same_day = campaign.migration_counts(spark, sf001, base_day="2024-03-31", current_day="2024-03-31").where("customers > 0")
    assert [r.status for r in same_day.collect()] == ["Same"]


def single_partition_inputs(text: str) -> list[str]:
    """Operator names feeding each single-partition exchange of a formatted plan."""
    blocks = {}
    for block in re.split(r"\n(?=\(\d+\) )", text):
        m = re.match(r"\((\d+)\) (\w+)", block)
        if m:
            blocks[int(m.group(1))] = (m.group(2), block)
    inputs = []
    for idx, (name, block) in blocks.items():
        if name == "Exchange" and "SinglePartition" in block:
            inputs.append(blocks.get(idx - 1, ("?", ""))[0])
    return inputs


@pytest.mark.parametrize("name", ["build_rfm", "sales_kpis", "monthly_repeat_rate", "b2b_active_accounts",
                                  "b2b_roster", "repeat_rate", "channel_mix", "repeat_revenue_contribution"])
def test_only_partial_aggregates_meet_in_one_partition(spark, sf001, name):
    inputs = single_partition_inputs(plan_text(getattr(reports, name)(spark, sf001)))
    assert all(i in ("HashAggregate", "SortAggregate", "ObjectHashAggregate") for i in inputs), (name, inputs)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_results_do_not_depend_on_input_partitioning(spark, odd):
    base = load_orders(spark, table_path(odd, "merged_orders"))
    outs = []
    for shaped in (base.coalesce(1), base.repartition(17), base.repartition(5, "user_id")):
        o = rfm.order_rows(shaped)
        outs.append((
            _rows(rfm.build_rfm(o), ["user_id", "username", "recency", "frequency", "monetary", "last_order_id",
                                     "last_channel"]),
            _rows(rfm.consumer_quintile_segments(o), ["user_id", "r_score", "f_score", "m_score", "segment"]),
            _rows(metrics.monthly_repeat_rate(o, "2024-01-01", "2024-06-30"), ["month", "buyers", "repeat_buyers"]),
            _rows(b2b.b2b_roster(o, "2024-01-01", "2024-06-30"), ["user_id", "recency", "monetary", "is_active"]),
        ))
    assert outs[0] == outs[1] == outs[2]


@pytest.mark.parametrize("busy_rows", [1_000_000, 3])
def test_customers_with_very_many_orders_count_like_others(spark, monkeypatch, busy_rows):
    monkeypatch.setattr(rfm, "BUSY_ROWS", busy_rows)
    rows = [(f"U{i % 4 if i < 9 else 0}", f"O{i % 20}", i, f"name{i}") for i in range(40)]
    orders = spark.createDataFrame(rows, "user_id string, order_id string, day int, username string").selectExpr(
        "*", "timestamp_ntz'2024-01-01' + make_dt_interval(day) AS order_ts", "CAST(1 AS decimal(18,2)) AS spend", "'Shopee' AS channel")
    own = {u: [r for r in rows if r[0] == u] for u, *_ in rows}
    assert {(r.user_id, r.username, r.frequency, int(r.monetary), r.recency, r.last_order_id) for r in rfm.build_rfm(orders).collect()} == {
        (u, of[0][3], len({r[1] for r in of}), len(of), 40 - of[-1][2], of[-1][1]) for u, of in own.items()}


def test_orders_are_shuffled_once_per_customer_table(spark, sf001):
    assert len(re.findall(r"\n\(\d+\) Exchange", plan_text(reports.build_rfm(spark, sf001)))) == 1
