"""Jobs without a SQL statement, compared with plain-Python versions of their rules."""

import duckdb

from sendero.plans import outing_jobs as oj
from sendero.plans.graph import place_graph_components, place_graph_edges, place_graph_nodes
from sendero.tables import read_table, table_path

from . import brute


def _df(root, name):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{table_path(root, name)}')").df()


def test_normalize_requests(spark, sf001):
    ref = brute.normalize(_df(sf001, "outing_requests"), _df(sf001, "gazetteer"))
    got = oj.run_normalize_requests(spark, sf001).collect()
    assert len(got) == len(ref)
    for r in got:
        mine = dict(lang=r.lang, activity_type=r.activity_type,
                    points=tuple((p.lat, p.lon, p.label) for p in (r.departure_origin, r.activity_start, r.activity_end)),
                    activity_date=r.activity_date, start_s=r.start_s, end_s=r.end_s, error=r.error, resolved=r.resolved)
        assert mine == ref[r.plan_id], r.plan_id


def _near(spark, root):
    req = oj.run_normalize_requests(spark, root).collect()
    pts = [(r.plan_id, r.activity_start.lat, r.activity_start.lon) for r in req
           if not (r.activity_start.lat == 0.0 and r.activity_start.lon == 0.0)]
    return req, brute.feature_distances(pts, _df(root, "geo_features"))


def test_radius_join_and_articles(spark, sf001):
    _, near = _near(spark, sf001)
    ref = {(p, fid, round(d, 6)) for p, lst in near.items() for d, fid, _ in lst if d <= 8.0}
    got = {(r.plan_id, r.feature_id, round(r.distance_km, 6)) for r in oj.run_radius_join(spark, sf001).collect()}
    assert got == ref
    ref = set()
    for p, lst in near.items():
        c = sorted(((d, fid, f) for d, fid, f in lst if d <= 8.0 and f.source == "wikipedia"), key=lambda x: x[:2])[:5]
        c = [x for x in c if isinstance(x[2].name, str) and x[2].name.strip()]
        ref |= {(p, i, fid, f.name, brute.tags(f).get("url", "")) for i, (d, fid, f) in enumerate(c)}
    got = {(r.plan_id, r.pos, r.feature_id, r.title, r.url) for r in oj.run_nearby_articles(spark, sf001).collect()}
    assert got == ref


def test_access_notes(spark, sf001):
    req, near = _near(spark, sf001)
    ref = set()
    for r in req:
        notes = []
        for d, fid, f in sorted((x for x in near.get(r.plan_id, []) if x[0] <= 1.5), key=lambda x: x[:2]):
            t = brute.tags(f)
            if f.source != "osm" or not ((f.element_type in ("node", "way") and "access" in t)
                                         or (f.element_type == "node" and "barrier" in t)):
                continue
            notes.append(t)
        kept = []
        for t in notes[:30]:
            if t.get("access") in ("private", "no", "permit") and ("access", t["access"]) not in kept:
                kept.append(("access", t["access"]))
            if t.get("barrier") in ("gate", "lift_gate", "bollard") and ("barrier", t["barrier"]) not in kept:
                kept.append(("barrier", t["barrier"]))
        ref |= {(r.plan_id, i, k, v, "likely") for i, (k, v) in enumerate(kept)} or {(r.plan_id, 0, "none", "", "uncertain")}
    got = {(r.plan_id, r.pos, r.kind, r.value, r.certainty) for r in oj.run_access_notes(spark, sf001).collect()}
    assert got == ref


def test_graph_components_match_union_find(spark, sf001):
    bronze = read_table(spark, sf001, "place_raw")
    edges = place_graph_edges(bronze)
    nodes = place_graph_nodes(bronze, edges)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    places = [r.name for r in nodes.filter("label = 'Place'").collect()]
    for p in places:
        find(("P", p))
    for e in edges.collect():
        parent[find(("P", e.src))] = find(("N", e.dst))
    groups = {}
    for p in places:
        groups.setdefault(find(("P", p)), []).append(p)
    ref = {(p, min(g), len(g)) for g in groups.values() for p in g}
    got = {(r.place, r.component, r.places) for r in place_graph_components(nodes, edges).collect()}
    assert got == ref
