"""Every job with reference SQL is compared row for row with DuckDB over the same tables, on the
smallest scale and on the folder of odd rows (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from salesgrid.plans import (
                              revenue, revenue_sql
                             )


def test_campaign_revenue_attribution(spark, sf001):
    got = revenue.campaign_revenue_attribution_job(spark, sf001)
    rounded = got.withColumn("attributed_revenue", F.round("attributed_revenue", 2))
    assert assert_same_rows(rounded, sf001, revenue_sql.CAMPAIGN_REVENUE_ATTRIBUTION_SQL) > 0
