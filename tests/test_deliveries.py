"""What one delivery leaves behind must not change another: written tables, rate cards and stopped refreshes."""

from __future__ import annotations

import pytest

from loadledger.functions.codes import padded_code
from loadledger.operators import reconcile
from loadledger.plans import jobs
from loadledger.plans.pipeline import FundingPipeline
from loadledger.schemas import ENROLMENT_LINES, RATE_CARD
from tests.builders import line, rate
from tests.conftest import normalise


def _delivery(spark, folder: str, providers: int, amount: int) -> str:
    lines = [line(provider_code=f"PRV{i:06d}", line_ref=i, course_id=float(i)) for i in range(providers)]
    spark.createDataFrame(lines, ENROLMENT_LINES).write.mode("overwrite").parquet(f"{folder}/enrolment_lines.parquet")
    rates = [rate(foe_code=10101, commonwealth_contrib=amount)]
    spark.createDataFrame(rates, RATE_CARD).write.mode("overwrite").parquet(f"{folder}/rate_card.parquet")
    return folder


def test_long_codes_stay_whole(spark):
    df = spark.createDataFrame([(1234567,), (10101,), (None,)], "code bigint")
    assert [r[0] for r in df.select(padded_code("code")).collect()] == ["1234567", "010101", None]


def test_field_with_two_names_gets_one(spark):
    fields = spark.createDataFrame([(1, "b"), (1, "a"), (2, None)], "foe_code int, foe_name string")
    assert sorted(map(tuple, reconcile.field_names(fields).collect())) == [(1, "a"), (2, None)]


def test_two_deliveries_keep_their_results(spark, scratch):
    from decimal import Decimal

    first = jobs.clean_rate_card(spark, _delivery(spark, f"{scratch}/a", 1, Decimal(100)))
    second = jobs.clean_rate_card(spark, _delivery(spark, f"{scratch}/b", 1, Decimal(200)))
    assert [df.first()["commonwealth_contrib"] for df in (first, second)] == [100, 200]


def test_ingest_keeps_the_rows_and_refuses_a_missing_column(spark, scratch):
    from decimal import Decimal

    folder = _delivery(spark, f"{scratch}/whole", 3, Decimal(100))
    raw = spark.read.parquet(f"{folder}/enrolment_lines.parquet")
    landed = jobs.ingest_enrolment_workbooks(spark, folder)
    assert landed.columns == ENROLMENT_LINES.names and normalise(landed.collect()) == normalise(raw.collect())
    raw.drop("eftsl").write.parquet(f"{scratch}/part/enrolment_lines.parquet")
    with pytest.raises(ValueError, match="eftsl"):
        jobs.ingest_enrolment_workbooks(spark, f"{scratch}/part")


def test_replaced_rate_card_is_read_again(spark, scratch):
    from decimal import Decimal

    found = []
    for amount in (100, 200):
        folder = _delivery(spark, scratch, 1, Decimal(amount))
        spark.catalog.refreshByPath(folder)
        found.append(FundingPipeline(spark, folder).clean_rates.first()["commonwealth_contrib"])
    assert found == [100, 200]
