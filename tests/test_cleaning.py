"""Cleaning steps on hand-built lines and rates, odd rows included."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from loadledger.operators import cleaning
from tests.builders import line, lines_df, rate, rates_df


def test_total_rows_and_missing_names_are_dropped(spark):
    total = {k: None for k in line()} | {"source_file": "enrol_000001_S1_000.xlsx", "eftsl": 99.0}
    rows = [line(), total, line(line_ref=2, course_type_broad=None), line(line_ref=3, e312_code=None, e392_code=None)]
    out = cleaning.drop_incomplete_lines(lines_df(spark, rows))
    assert sorted(r.line_ref for r in out.collect()) == [1, 3]


def test_nan_load_counts_as_missing(spark):
    out = cleaning.drop_incomplete_lines(lines_df(spark, [line(eftsl=float("nan")), line(line_ref=2)]))
    assert [r.line_ref for r in out.collect()] == [2]


def test_dedup_before_trimming_keeps_padding_variants(spark):
    rows = [line(unit_level_name="a"), line(unit_level_name="a"), line(unit_level_name="a ")]
    clean = cleaning.clean_enrolment_lines(lines_df(spark, rows)).collect()
    assert [r.unit_level_name for r in clean] == ["a", "a"]


def test_clean_lines_split_and_types(spark):
    rows = [
        line(line_ref=1, funding_group="Domestic - C'wealth Supported - Extra", course_id=2.7),
        line(line_ref=2, funding_group="Domestic-Fee Paying", course_id=-2.7),
        line(line_ref=3, funding_group=" Other\t", eftsl=0.1666666667),
    ]
    clean = {r.line_ref: r for r in cleaning.clean_enrolment_lines(lines_df(spark, rows)).collect()}
    assert (clean[1].funding_nation, clean[1].funding_type, clean[1].course_id) == ("Domestic", "C'wealth Supported", 2)
    assert (clean[2].funding_nation, clean[2].funding_type, clean[2].course_id) == ("Domestic-Fee Paying", None, -2)
    assert (clean[3].funding_nation, clean[3].funding_type) == ("Other", None)
    assert clean[3].eftsl == Decimal("0.1666666667")


def test_null_id_fails_the_cast(spark):
    df = lines_df(spark, [line(course_id=None)])
    with pytest.raises(PySparkException):
        cleaning.cast_ids(df).collect()


def test_rate_card_cleaning(spark):
    rows = [
        rate(foe_detailed="010101 - Field - With Dash", special_course_code="27.0", max_contrib_indicator="N/A"),
        rate(foe_code=10102, foe_detailed="no separator", special_course_code=None, max_contrib_indicator="8",
             is_funding_cluster_variable="Yes \n", funding_cluster="Funding Cluster 2 "),
        rate(foe_code=10102, foe_detailed="no separator", special_course_code=None, max_contrib_indicator="8",
             is_funding_cluster_variable="Yes \n", funding_cluster="Funding Cluster 2 "),
    ]
    clean = {r.foe_code: r for r in cleaning.clean_rate_card(rates_df(spark, rows)).collect()}
    assert len(clean) == 2
    assert clean[10101].foe_detailed == "Field - With Dash"
    assert (clean[10101].special_course_code, clean[10101].max_contrib_indicator) == ("Yes", "No")
    assert clean[10102].foe_detailed is None
    assert (clean[10102].special_course_code, clean[10102].max_contrib_indicator) == ("No", "Yes")
    assert (clean[10102].is_funding_cluster_variable, clean[10102].funding_cluster) == ("Yes", "Funding Cluster 2")
