"""License notices are told apart by their version. The texts are made up for the test."""

from __future__ import annotations

from starmart.llm.license_scan import scan_licenses


def test_a_notice_needs_its_own_version(spark):
    gpl = "This work is licensed under the GNU General Public License, version {}.".format
    rows = [(1, gpl(2)), (2, gpl(3)), (3, gpl(9)), (4, gpl(3).replace("work", "program")), (5, None), (6, "")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(1, "GPL-2.0"), (2, "GPL-3.0"), (4, "GPL-3.0")]
