"""Dashboard queries under a non-default selection, against plain Python over the cube rows."""

from collections import defaultdict

import pytest

from qualcube.operators import serving as S
from qualcube.plans import gold


@pytest.fixture(scope="module")
def cube(spark, small):
    return gold.cube_for(spark, small)


def pick(rows, sel):
    out = [r for r in rows if r["is_lifetime"] == (1 if sel.lifetime else 0)]
    if not sel.lifetime:
        out = [r for r in out if not sel.years or r["year"] in sel.years]
        out = [r for r in out if not sel.months or r["month"] in sel.months]
    for col, attr in (("category", "categories"), ("channel", "channels"), ("status", "statuses"),
                      ("office_id", "office_ids"), ("department", "departments")):
        vals = getattr(sel, attr)
        out = [r for r in out if not vals or r[col] in vals]
    return out


def mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


@pytest.mark.parametrize("lifetime", [False, True])
def test_selection_semantics(cube, lifetime):
    rows = cube.collect()
    monthly = [r for r in rows if r["is_lifetime"] == 0]
    year = sorted({r["year"] for r in monthly})[0]
    cats = tuple(sorted({r["category"] for r in rows})[:2])
    sel = S.Selection(lifetime=lifetime, years=(year,), months=(1, 2, 3), categories=cats, statuses=("cerrado", "abierto"))
    sliced = pick(rows, sel)

    h = S.headline_kpis(cube, sel).first()
    assert h["total_requests"] == sum(r["total_requests"] for r in sliced)
    for c in S.HEADLINE_MEANS:
        want = mean([r[c] for r in sliced])
        assert (want is None and h[c] is None) or h[c] == pytest.approx(want)

    br = {r["category"]: r for r in S.breakdown(cube, "category", sel).collect()}
    by = defaultdict(list)
    for r in sliced:
        by[r["category"]].append(r)
    assert set(br) == set(by)
    for k, rs in by.items():
        assert br[k]["total"] == sum(r["total_requests"] for r in rs)

    trend_rows = pick(rows, S.Selection(lifetime=False, years=() if lifetime else (year,),
                                        months=() if lifetime else (1, 2, 3), categories=cats,
                                        statuses=("cerrado", "abierto")))
    want_trend = defaultdict(int)
    for r in trend_rows:
        want_trend[r["month_start"]] += r["total_requests"]
    got_trend = {r["month_start"]: r["total"] for r in S.monthly_trend(cube, sel).collect()}
    assert got_trend == dict(want_trend)

    facets = defaultdict(set)
    for r in S.facet_values(cube, sel).collect():
        facets[r["facet"]].add(r["value"])
    grain = [r for r in rows if r["is_lifetime"] == (1 if lifetime else 0)]
    if lifetime:
        assert "year" not in facets and "month" not in facets
    else:
        assert facets["year"] == {str(r["year"]) for r in grain}
        grain = [r for r in grain if r["year"] == year]
        assert facets["month"] == {str(r["month"]) for r in grain}
        grain = [r for r in grain if r["month"] in (1, 2, 3)]
    assert facets["category"] == {r["category"] for r in grain}
    grain = [r for r in grain if r["category"] in cats]
    assert facets["channel"] == {r["channel"] for r in grain}
    assert facets["status"] == {r["status"] for r in grain}

    prev = S.preview(cube, sel, 200).collect()
    assert len(prev) == min(200, len(sliced))
    if lifetime:
        assert all(r["year"] == "Lifetime" and r["month"] == "" for r in prev)
