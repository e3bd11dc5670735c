"""Physical plans keep the work distributed and inside the JVM."""

from __future__ import annotations

from linklytics.operators import enrich, reports
from linklytics.plans import redirects
from tests.helpers import click, link, table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_geolocation_is_an_equi_join(spark, data_root):
    root = str(data_root / "sf0.001")
    text = plan_text(redirects.resolve_redirects(spark, root))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_reports_push_columns_into_the_scan(spark, data_root):
    root = str(data_root / "sf0.001")
    from linklytics.sources import read_table
    df = reports.clicks_per_link(read_table(spark, root, "links"), read_table(spark, root, "click_log"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<click_id:bigint,link_id:string>" in text


def test_no_unpartitioned_window_over_clicks(spark):
    links = table(spark, "links", [link("a")])
    clicks = table(spark, "click_log", [click(1, "a")])
    for df in [reports.link_breakdown(links, clicks), reports.link_overview(links, clicks),
               enrich.enrich_requests(table(spark, "redirect_requests", []), table(spark, "geo_ranges", []),
                                      table(spark, "country_names", []))]:
        assert "SinglePartition" not in plan_text(df)
