"""Item reconciliation on random made-up lines against a plain-Python computation of the same rules."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tallyhall.operators.reconcile import reconcile_items

LINE = ("land_id long, brand string, date_skey int, ticket_id long, ticket_seq int, ticket_sub_seq int, "
        "detail_item_code string, qty string, load_seq int")
LEGACY = "brand string, date_skey int, detail_item_code string, qty double"
CODES = st.sampled_from(["a", "b", "a ", None])
QTYS = st.sampled_from(["1", "2.5", " 3 ", "-1", None, "x"])
DAYS = st.sampled_from([1, 2])

line_rows = st.lists(st.tuples(st.integers(1, 6), DAYS, st.integers(1, 4), CODES, QTYS, st.integers(0, 1),
                               st.integers(1, 3)), max_size=12)
legacy_rows = st.lists(st.tuples(DAYS, CODES, st.one_of(st.none(), st.sampled_from([1.0, 2.5, -1.0]))), max_size=8)


def _value(q):
    if q is None:
        return None
    t = q.strip()
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def _expected(lines, legacy):
    failed = {d for (_, d, _, _, q, _, _) in lines if q is not None and _value(q) is None}
    best = {}
    for land_id, d, ticket, code, q, load_seq, _ in lines:
        key = ticket
        cand = (load_seq, land_id)
        if key not in best or cand < best[key][0]:
            best[key] = (cand, d, code, q)
    new = {}
    for _, d, code, q in best.values():
        if d in failed:
            continue
        g = new.setdefault((d, code), [])
        g.append(_value(q))
    old = {}
    for d, code, q in legacy:
        if d in failed:
            continue
        old.setdefault((d, code), []).append(q)
    rows = []
    for (d, code), qs in new.items():
        total = sum(v for v in qs if v is not None) if any(v is not None for v in qs) else 0.0
        if code is not None and (d, code) in old:
            lq = [v for v in old[(d, code)] if v is not None]
            legacy_total = sum(lq) if lq else None
            rows.append((d, code, "both", legacy_total, total, total - (legacy_total or 0.0)))
        else:
            rows.append((d, code, "new_only", None, total, total))
    for (d, code), qs in old.items():
        if code is not None and (d, code) in new:
            continue
        lq = [v for v in qs if v is not None]
        legacy_total = sum(lq) if lq else None
        rows.append((d, code, "legacy_only", legacy_total, None, -(legacy_total or 0.0)))
    return rows


def _canon(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture],
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(lines=line_rows, legacy=legacy_rows)
def test_reconcile_matches_plain_python(spark, lines, legacy):
    # Each generated line: (land_id, day, ticket, code, qty, load_seq, copies); a land_id's copies are identical, so the
    # first tuple seen for a land_id is repeated ``copies`` times and later tuples with that land_id are ignored.
    seen, expanded = {}, []
    for land_id, d, ticket, code, q, load_seq, copies in lines:
        if land_id in seen:
            continue
        seen[land_id] = (land_id, d, ticket, code, q, load_seq, copies)
        expanded += [(land_id, "B", d, ticket, 1, 0, code, q, load_seq)] * copies
    unique_lines = list(seen.values())
    df = spark.createDataFrame(expanded, LINE)
    leg = spark.createDataFrame([("B", d, code, q) for d, code, q in legacy], LEGACY)
    got = [(r.date_skey, r.detail_item_code, r.presence, r.legacy_qty, r.new_qty, r.diff)
           for r in reconcile_items(df, leg).collect()]
    assert _canon(got) == _canon(_expected(unique_lines, legacy))
