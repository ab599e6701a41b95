"""Reconciliation: statement revisions, variance flags, filters, totals, text."""

from __future__ import annotations

import datetime
from decimal import Decimal

from loadledger.operators import reconcile
from tests.builders import statement_df, statement_line

RECON_SCHEMA = (
    "provider_code string, funding_cluster string, foe_code string, foe_name string, eftsl decimal(20,4), "
    "internal decimal(22,2), external decimal(22,2)"
)


def _recon(spark, rows):
    base = spark.createDataFrame(rows, RECON_SCHEMA)
    out = reconcile.add_variance(base)
    return out.withColumn("external_zero", out.external == 0)


def test_latest_statement_line_wins(spark):
    early, late = datetime.datetime(2025, 2, 1), datetime.datetime(2025, 3, 1)
    rows = [
        statement_line(statement_id=1, issued_at=late, statement_amount=Decimal("1.00")),
        statement_line(statement_id=2, issued_at=early, foe_code=" 010101 ", statement_amount=Decimal("2.00")),
        statement_line(statement_id=3, issued_at=late, foe_code="10101", funding_cluster="Funding Cluster 1 ",
                       statement_amount=Decimal("3.00")),
        statement_line(statement_id=4, foe_code="020202", statement_amount=Decimal("0.00")),
    ]
    current = {r.foe_code: r for r in reconcile.current_statement(statement_df(spark, rows)).collect()}
    assert set(current) == {10101, 20202}
    assert (current[10101].statement_id, current[10101].statement_amount) == (3, Decimal("3.00"))


def test_statement_is_order_independent(spark):
    rows = [statement_line(statement_id=i, statement_amount=Decimal(i), issued_at=datetime.datetime(2025, 1, 1 + i % 3))
            for i in range(1, 10)]
    a = reconcile.current_statement(statement_df(spark, rows)).collect()
    b = reconcile.current_statement(statement_df(spark, list(reversed(rows))).repartition(5)).collect()
    assert a == b


def test_variance_flags_marked_not_removed(spark):
    rows = [
        ("P", "C", "000001", None, Decimal("1"), Decimal("110"), Decimal("100")),
        ("P", "C", "000002", None, Decimal("1"), Decimal("90"), Decimal("100")),
        ("P", "C", "000003", None, Decimal("1"), Decimal("109.96"), Decimal("100")),
        ("P", "C", "000004", None, Decimal("1"), Decimal("50"), Decimal("0")),
    ]
    out = {r.foe_code: r for r in reconcile.variance_flags(_recon(spark, rows)).collect()}
    assert [out[k].flagged for k in sorted(out)] == [True, True, False, False]
    assert out["000004"].pct == 0.0
    assert round(out["000003"].pct, 1) == 10.0


def test_filter_and_kpis(spark):
    rows = [
        ("P", "Funding Cluster 2", "010102", "a", Decimal("1.5"), Decimal("110"), Decimal("100")),
        ("P", "Funding Cluster 2", "020300", "b", Decimal("2.5"), Decimal("900"), Decimal("900")),
        ("P", "Funding Cluster 1", "010103", "c", Decimal("1"), Decimal("1"), Decimal("2")),
    ]
    recon = _recon(spark, rows)
    picked = reconcile.filter_reconciliation(recon, "Funding Cluster 2", " 0101 ").collect()
    assert [r.foe_code for r in picked] == ["010102"]
    kpis = reconcile.reconciliation_kpis(reconcile.filter_reconciliation(recon, "Funding Cluster 2", "")).first()
    assert kpis.gap == Decimal("10.00") and round(kpis.gap_pct, 6) == 1.0
    none = reconcile.reconciliation_kpis(reconcile.filter_reconciliation(recon, "Nowhere", "")).first()
    assert (none.total_eftsl, none.total_internal, none.total_external, none.gap, none.gap_pct) == (0, 0, 0, 0, 0.0)


def test_display_text(spark):
    rows = [
        ("P", "C", "000001", None, Decimal("1234.5"), Decimal("1234.50"), Decimal("2469.00")),
        ("P", "C", "000002", None, Decimal("0.125"), Decimal("100.00"), Decimal("100.00")),
    ]
    text = {r.foe_code: r for r in reconcile.format_report(_recon(spark, rows)).collect()}
    one = text["000001"]
    assert (one.eftsl_text, one.internal_text, one.external_text, one.delta_text) == ("1,234.5", "$1,235", "$2,469", "-$1,235")
    assert (one.pct_text, one.direction, one.flag_text) == ("-50.0%", "negative", "Flag")
    two = text["000002"]
    assert (two.eftsl_text, two.pct_text, two.direction, two.flag_text) == ("0.13", "0.0%", "positive", "")


def test_clusters_sorted_in_binary_order(spark):
    rows = [("P", c, "000001", None, Decimal("1"), Decimal("1"), Decimal("1")) for c in ["b", "B", "a", "b"]]
    out = [tuple(r) for r in reconcile.reconciliation_clusters(_recon(spark, rows)).orderBy("position").collect()]
    assert out == [(1, "B"), (2, "a"), (3, "b")]
