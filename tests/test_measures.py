"""Measures under groupings and filters, checked against pandas over the published star.

Each check states a measure's filter-context rule plainly: which filters a
term keeps, which it replaces and which it lifts.
"""

from __future__ import annotations

import pandas as pd
import pytest

from starmart.config import WarehouseConfig
from starmart.plans.measures import MEASURE_NAMES, evaluate
from starmart.sources.store import star_for

CONFIG = WarehouseConfig()


@pytest.fixture(scope="module")
def star(spark, data_root):
    return star_for(spark, f"{data_root}/odd")


@pytest.fixture(scope="module")
def enrollment(star):
    f = star.fact_enrollment.toPandas()
    cal = star.calendar.select("date_sk", "year").toPandas()
    car = star.carrier.select("carrier_sk", "carrier_id", "carrier_group", "modality").toPandas()
    loc = star.location.select("location_sk", "state", "region").toPandas()
    return f.merge(cal, on="date_sk").merge(car, on="carrier_sk").merge(loc, on="location_sk")


def _ratio(num, den):
    if pd.isna(num) or pd.isna(den) or den == 0:
        return None
    return float(num) / float(den)


def _rows(df, by, cols):
    out = {}
    for r in df.collect():
        out[tuple(r[c] for c in by)] = tuple(r[c] for c in cols)
    return out


def test_lives_and_market_share_by_year_region(star, enrollment):
    regions = ["Nordeste", "Sudeste"]
    got = _rows(evaluate(star, ["total_lives", "market_share"], ["year", "region"],
                         {"region": regions}), ["year", "region"], ["total_lives", "market_share"])
    e = enrollment[enrollment.region.isin(regions)]
    expected = {}
    for (year, region), g in e.groupby(["year", "region"]):
        focal = g[g.carrier_id == CONFIG.focal_carrier].lives
        num = focal.sum() if len(focal) else None
        expected[(year, region)] = (int(g.lives.sum()), _ratio(num, g.lives.sum()))
    assert got.keys() == expected.keys()
    for k, (lives, share) in expected.items():
        assert got[k][0] == lives
        assert (got[k][1] is None) == (share is None)
        if share is not None:
            assert got[k][1] == pytest.approx(share, rel=1e-9)


def test_group_share_replaces_the_group_filter(star, enrollment):
    # A slicer on the other group does not blank the group's share: the
    # numerator's fixed group replaces it and the denominator lifts it.
    got = _rows(evaluate(star, ["group_share"], ["year"], {"carrier_group": ["Outros"]}),
                ["year"], ["group_share"])
    years = set(enrollment[enrollment.carrier_group == "Outros"].year)
    assert set(k[0] for k in got) == years
    for year in years:
        g = enrollment[enrollment.year == year]
        grp = g[g.carrier_group == CONFIG.group_label].lives
        share = _ratio(grp.sum() if len(grp) else None, g.lives.sum())
        assert (got[(year,)][0] is None) == (share is None)
        if share is not None:
            assert got[(year,)][0] == pytest.approx(share, rel=1e-9)


def test_share_within_state_uses_focal_state_whatever_the_state_filter(star, enrollment):
    got = _rows(evaluate(star, ["share_within_state"], ["year"], {"state": ["PE", "CE"]}),
                ["year"], ["share_within_state"])
    for year, g in enrollment[enrollment.state.isin(["PE", "CE"])].groupby("year"):
        num = g[g.carrier_id == CONFIG.focal_carrier].lives
        den = enrollment[(enrollment.year == year) & (enrollment.state == CONFIG.focal_state)].lives
        share = _ratio(num.sum() if len(num) else None, den.sum() if len(den) else None)
        assert (got[(year,)][0] is None) == (share is None)
        if share is not None:
            assert got[(year,)][0] == pytest.approx(share, rel=1e-9)


def test_modality_rank_is_dense_over_every_modality(star, enrollment):
    got = evaluate(star, ["modality_lives", "modality_rank", "top_modality_lives"],
                   ["state", "modality"]).toPandas()
    modalities = set(star.carrier.select("modality").distinct().toPandas().modality)
    for state, g in got.groupby("state", dropna=False):
        assert set(g.modality) == modalities
        lives = g.set_index("modality").modality_lives
        ranks = lives.fillna(-1).rank(method="dense", ascending=False).astype(int)
        assert (g.set_index("modality").modality_rank == ranks).all()
        top = g.set_index("modality")
        kept = top[top.modality_rank <= CONFIG.top_k]
        assert top.top_modality_lives.notna().sum() <= len(kept)


def test_all_measures_together_equal_each_alone(star):
    by, filters = ["year", "region"], {"region": ["Nordeste", "Sudeste"]}
    together = evaluate(star, list(MEASURE_NAMES), by, filters)
    assert together.columns == by + list(MEASURE_NAMES)
    rows = _rows(together, by, list(MEASURE_NAMES))
    for i, name in enumerate(["loss_ratio", "group_share", "other_expenses", "modality_rank"]):
        alone = _rows(evaluate(star, [name], by, filters), by, [name])
        idx = list(MEASURE_NAMES).index(name)
        for k, (v,) in alone.items():
            assert rows[k][idx] == v
