"""Duplicate and nearest breweries against plain loops over small made-up tables."""

import math
import random
import re
from collections import defaultdict

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tapline.operators.duplicates import near_pieces, own_pieces, same_breweries
from tapline.operators.nearest import current_places, nearest_breweries

LISTING = "id string, name string, city string, phone string, postal_code string, website_url string"


def edits(a, b):
    """Edit distance of two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def alike(a, b):
    return edits(a, b) * 5 <= max(len(a), len(b))


def all_pairs(rows):
    """Groups by comparing every row with every other."""
    def contacts(r):
        host = re.sub(r"^www\.", "", re.sub("^https?://", "", (r[5] or "").lower()))
        return {re.sub(r"\D", "", r[3] or ""), "post " + (r[4] or "").lower(),
                "host " + re.split("[/?#:]", host)[0]} - {"", "post ", "host "}

    rows = [(r[0], re.sub(" +", " ", (r[1] or "").lower()).strip(" "), (r[2] or "").lower(), contacts(r))
            for r in rows if r[0] is not None]
    group = {r[0]: {r[0]} for r in rows}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] and b[1] and a[2] and a[2] == b[2] and a[3] & b[3] and alike(a[1], b[1]):
                joined = group[a[0]] | group[b[0]]
                for i in joined:
                    group[i] = joined
    return sorted((i, min(g), len(g)) for i, g in group.items() if len(g) > 1)


def made_listings():
    draw = random.Random(3)
    names = ["Old Mill Brewing Company", "Harbor Ale", "Ox", "Très Bonne Bière", "North  Star Taproom & Kitchen"]
    for i in range(260):
        name = list(draw.choice(names))
        for _ in range(draw.randrange(5)):
            at = draw.randrange(len(name) + 1)
            name[at:at + draw.randrange(2)] = draw.choice(["", "x", "é", "Z"])
        # Most share one contact, so the group of that contact is large.
        yield (f"b{i % 240:03}", "".join(name), draw.choice(["Bend", "bend", "Reno", None]),
               draw.choice(["(541) 555-0100", "5415550100", "", None]), draw.choice(["97701", None, f"{i}"]),
               draw.choice(["http://www.face.example/a", "https://face.example:80", None, "HTTPS://WWW.own.example"]))


def test_duplicates_equal_comparing_all_pairs(spark):
    rows = [*made_listings(), (None, "Ox", "Bend", "5415550100", None, None),
            ("long1", "a" * 130, "Reno", "1", None, None), ("long2", "a" * 105, "Reno", "1", None, None),
            ("long3", "a" * 84, "Reno", "1", None, None), ("alone", "Only one", "Nome", "2", None, None)]
    found = sorted(map(tuple, same_breweries(spark.createDataFrame(rows, LISTING)).collect()))
    assert found == all_pairs(rows) and len(found) > 100


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text("ab", min_size=4, max_size=27), min_size=15, max_size=30))
def test_alike_names_share_a_piece(spark, names):
    rows = spark.createDataFrame([(n,) for n in names], "name string").select(
        "name", own_pieces(F.col("name")).alias("own"), near_pieces(F.col("name")).alias("near")).collect()
    for a in rows:
        for b in rows:
            if a.name != b.name and len(a.name) <= len(b.name) and alike(a.name, b.name):
                assert set(a.own) & set(b.near)


def metres(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))) + 0.5)


def test_nearest_equal_measuring_all(spark):
    draw = random.Random(9)
    spots = [(draw.gauss(40, 0.5), draw.gauss(-100, 0.5)) for _ in range(300)]  # a crowded region
    spots += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(80)]
    spots += [(10, 180), (10, -180), (10, 179.999), (10, -179.999), (90, 0), (90, 120), (89.99, -60), (-90, 5)]
    spots += [(51.5, -0.1)] * 40  # many breweries at one place
    places = {f"b{i:03}": spot for i, spot in enumerate(spots)}
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in places.items()], "id string, lat double, lon double")
    found = defaultdict(list)
    for r in nearest_breweries(df, per_cell=20).orderBy("id", "rank").collect():
        found[r.id].append((r["rank"], r.distance_m, r.neighbour))
    for own, place in places.items():
        others = sorted((metres(place, p), i) for i, p in places.items() if i != own)[:5]
        assert found[own] == [(n, *o) for n, o in enumerate(others, 1)]


def test_few_places(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("b", -1.0, -179.0), ("c", 1.0, 1.0)], "id string, lat double, lon double")
    assert [(r.id, r["rank"], r.neighbour) for r in nearest_breweries(df).orderBy("id", "rank").collect()] == [
        ("a", 1, "c"), ("a", 2, "b"), ("b", 1, "a"), ("b", 2, "c"), ("c", 1, "a"), ("c", 2, "b")]
    assert nearest_breweries(df.where("id = 'a'")).count() == 0 and nearest_breweries(df.where("id = 'x'")).count() == 0


def test_current_places(spark):
    rows = [("a", 1, 5, "10", "20"), ("a", 2, 1, "11.5", "-20"), ("a", 2, 1, "11.25", "99"), ("a", 3, 9, None, "1"),
            ("b", 1, 1, "91", "0"), ("c", 1, 1, "1e1", "0"), ("d", 1, 1, "1\n", "0"), ("e", 1, 1, " 1", "0"),
            ("f", 1, 1, "-90", "180.0"), (None, 1, 1, "1", "1"), ("g", 1, 1, "1.", "1"), ("h", 1, 1, "+1", "1")]
    df = spark.createDataFrame(rows, "id string, ingest_ts long, run_id long, latitude string, longitude string")
    assert sorted(map(tuple, current_places(df).collect())) == [("a", 11.5, -20.0), ("f", -90.0, 180.0)]
