"""Merging lines with rates, pricing, the fill and the star schema."""

from __future__ import annotations

from decimal import Decimal


from loadledger.operators import cleaning, matching, pricing, star
from tests.builders import line, lines_df, rate, rates_df


def _merge(spark, line_rows, rate_rows):
    lines = cleaning.clean_enrolment_lines(lines_df(spark, line_rows))
    rates = cleaning.clean_rate_card(rates_df(spark, rate_rows))
    return lines, rates, matching.merge_enrolments_rates(lines, rates)


def _j4(spark):
    line_rows = [
        line(line_ref=1, foe_code=1.0),
        line(line_ref=2, foe_code=2.0),
        line(line_ref=3, foe_code=9.0),
        line(line_ref=4, foe_code=9.0, unit_id=50002.0),
    ]
    rate_rows = [
        rate(foe_code=1, funding_cluster="B"),
        rate(foe_code=2, is_funding_cluster_variable="Yes", funding_cluster="Funding Cluster 1"),
        rate(foe_code=2, is_funding_cluster_variable="Yes", funding_cluster="Funding Cluster 2", special_course_code="27"),
        rate(foe_code=3, funding_cluster="A"),
    ]
    return _merge(spark, line_rows, rate_rows)


def test_merge_keeps_five_kinds_of_rows(spark):
    _, _, merged = _j4(spark)
    rows = sorted(
        ((r.foe_code, r.line_ref, r.funding_cluster, r.foe_error, r.special_code) for r in merged.collect()), key=repr
    )
    assert rows == sorted(
        [
            (1, 1, "B", 0, 0),
            (2, None, None, None, 1),
            (2, 2, None, 0, 0),
            (3, None, "A", 0, 0),
            (9, None, None, 1, None),
        ],
        key=repr,
    )


def test_cluster_keys_follow_first_seen_order(spark):
    _, _, merged = _j4(spark)
    priced = pricing.fill_missing(pricing.price_rows(merged))
    dim = sorted(tuple(r) for r in star.dim_cluster(priced).collect())
    assert dim == [(1, "B"), (2, "0"), (3, "A")]
    names = dict(tuple(r) for r in star.dim_field(priced).collect())
    assert names == {1: "Field A", 2: "0", 3: "Field A", 9: "0"}


def test_repeated_remaining_rates_double_their_lines_and_are_reported(spark):
    _, rates, merged = _merge(spark, [line()], [rate(), rate(funding_cluster="Funding Cluster 3"), rate(foe_code=10102)])
    lines = merged.where("line_ref is not null").collect()
    assert sorted(r.funding_cluster for r in lines) == ["Funding Cluster 1", "Funding Cluster 3"]
    assert [tuple(r) for r in matching.repeated_rate_codes(matching.rate_index(rates)).collect()] == [(lines[0].foe_code, 2)]


def test_orphan_and_coverage(spark):
    lines, rates, _ = _j4(spark)
    assert [tuple(r) for r in matching.orphan_codes(lines, rates).collect()] == [(9, 2)]
    assert tuple(matching.keys_covered(lines, rates).first()) == (False, 1)
    empty = lines.where("false")
    assert tuple(matching.keys_covered(empty, rates).first()) == (True, 0)


def test_pricing_rounds_once_at_storage(spark):
    rows = [
        line(line_ref=1, eftsl=0.125),
        line(line_ref=2, eftsl=0.1666666667, foe_code=10102.0),
        line(line_ref=3, eftsl=0.25, funding_group="International - C'wealth Supported"),
        line(line_ref=4, funding_group="Domestic - C’wealth Supported"),
    ]
    rates = [rate(), rate(foe_code=10102, commonwealth_contrib=Decimal("30000.00"), funding_cluster="Funding Cluster 2")]
    _, _, merged = _merge(spark, rows, rates)
    priced = pricing.fill_missing(pricing.price_rows(merged))
    clusters = star.dim_cluster(priced)
    fact = star.fact_funding(priced, clusters).collect()
    by_load = {(r.foe_code, r.eftsl): r for r in fact}
    first = by_load[(10101, Decimal("0.1250"))]
    assert (first.csp_student_contribution, first.csp_commonwealth_contribution) == (Decimal("500.13"), Decimal("1000.13"))
    sixth = by_load[(10102, Decimal("0.1667"))]
    assert sixth.csp_commonwealth_contribution == Decimal("5000.00")
    # The international supported place stays in the fact with zero amounts;
    # the typographic apostrophe is not a supported place at all.
    assert len(fact) == 3
    assert sorted(r.csp_commonwealth_contribution for r in fact)[0] == Decimal("0.00")


def test_fill_makes_text_zero_and_keeps_times(spark):
    _, _, merged = _j4(spark)
    filled = pricing.fill_missing(pricing.price_rows(merged))
    stub = filled.where("foe_code = 9").first()
    assert (stub.funding_cluster, stub.line_ref, stub.extracted_at, stub.csp_student_contribution) == ("0", 0, None, 0)


def test_variable_codes_priced_by_attributes(spark):
    rows = [
        line(line_ref=1, foe_code=2.0, e312_code="27"),
        line(line_ref=2, foe_code=2.0, e312_code="0"),
        line(line_ref=3, foe_code=4.0, e392_code="8"),
        line(line_ref=4, foe_code=4.0),
    ]
    rates = [
        rate(foe_code=2, is_funding_cluster_variable="Yes", funding_cluster="Funding Cluster 1"),
        rate(foe_code=2, is_funding_cluster_variable="Yes", funding_cluster="Funding Cluster 2", special_course_code="27"),
        rate(foe_code=4, is_funding_cluster_variable="Yes", funding_cluster="Funding Cluster 1"),
        rate(foe_code=4, is_funding_cluster_variable="Yes", funding_cluster="Funding Cluster 2", max_contrib_indicator="8"),
    ]
    lines = cleaning.clean_enrolment_lines(lines_df(spark, rows))
    clean_rates = cleaning.clean_rate_card(rates_df(spark, rates))
    out = {r.line_ref: r.funding_cluster for r in matching.resolve_variable_rates(lines, clean_rates).collect()}
    assert out == {1: "Funding Cluster 2", 2: "Funding Cluster 1", 3: "Funding Cluster 2", 4: "Funding Cluster 1"}


def test_flagging_real_rows_keeps_all_load(spark):
    lines, rates, _ = _j4(spark)
    flagged = matching.merge_enrolments_rates(lines, rates, flag_rows=True)
    rows = {r.line_ref: (r.foe_error, r.special_code) for r in flagged.where("line_ref is not null").collect()}
    assert rows == {1: (0, 0), 2: (0, 1), 3: (1, 0), 4: (1, 0)}
    total = flagged.agg({"eftsl": "sum"}).first()[0]
    assert total == lines.agg({"eftsl": "sum"}).first()[0]
    assert flagged.where("line_ref is null").count() == 1  # the rate row no line uses
