"""Ledger accounting and local-DP report decoding against SQL."""

from __future__ import annotations

import pytest

from privspark.plans import ldp
from tests.frames import assert_same, sql_frame


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ldp_report_decode(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(ldp.ldp_report_decode(spark, root), sql_frame(root, ldp.LDP_REPORT_DECODE_SQL))


def test_rdp_conversion_golden():
    from privspark.operators import dp

    assert dp.rdp_to_dp(5, 0.001, 1e-5) == pytest.approx(2.879231366242557, abs=1e-12)
