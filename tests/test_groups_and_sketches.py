"""Duplicate groups against a union-find, and the sketches against exact counts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from stovetop.plans import batch
from stovetop.sources.tables import read_records
from tests.conftest import tables_dir


def _union_find_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for rid, url, image in rows:
        parent.setdefault(rid, rid)
        if url is not None:
            by_key[("u", url)].append(rid)
        if image:
            by_key[("i", image)].append(rid)
    for members in by_key.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(set)
    for rid in parent:
        members[find(rid)].add(rid)
    return {rid: (min(members[find(rid)]), len(members[find(rid)])) for rid in parent}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_duplicate_groups_match_union_find(spark, folder):
    tables = tables_dir(folder)
    rows = [(r.record_id, r.url, r.image) for r in read_records(spark, tables).select("record_id", "url", "image").collect()]
    want = _union_find_groups(rows)
    got = {r.record_id: (r.group_id, r.group_size) for r in batch.duplicate_recipe_groups(spark, tables).collect()}
    assert got == want
    assert any(size > 2 for _, size in got.values())  # links really chain


def test_long_chain_is_one_group(spark):
    """A thousand made-up records, each sharing its image with the one before and its url with the next."""
    from stovetop.operators.groups import duplicate_recipe_groups

    rows = [(i, f"u{(i + 1) // 2}", f"{i // 2}.jpg") for i in range(1000)]
    df = spark.createDataFrame(rows, "record_id bigint, url string, image string")
    assert {(r.group_id, r.group_size) for r in duplicate_recipe_groups(df, spark).collect()} == {(0, 1000)}


def test_site_duplicate_share_matches_union_find(spark):
    tables = tables_dir("odd")
    rows = read_records(spark, tables).select("record_id", "site", "url", "image").collect()
    groups = _union_find_groups([(r.record_id, r.url, r.image) for r in rows])
    site_of = {r.record_id: r.site for r in rows}
    sites_in_group = defaultdict(set)
    for rid, (gid, _) in groups.items():
        sites_in_group[gid].add(site_of[rid])
    want = defaultdict(lambda: [0, 0])
    for rid, (gid, _) in groups.items():
        want[site_of[rid]][0] += 1
        want[site_of[rid]][1] += len(sites_in_group[gid]) > 1
    got = {r.site: [r.records, r.cross_site_records] for r in batch.site_duplicate_share(spark, tables).collect()}
    assert got == dict(want)
    assert any(v[1] for v in got.values())


def test_duplicate_groups_chain_through_hot_image(spark):
    # Made-up records: a shared placeholder image links many records, and a url links one more.
    rows = [(i, f"u{i}", "placeholder.jpg") for i in range(1, 40)] + [(100, "u5", ""), (200, None, None), (300, "u7", "x.jpg"), (301, None, "x.jpg")]
    df = spark.createDataFrame(rows, "record_id bigint, url string, image string")
    from stovetop.operators.groups import duplicate_recipe_groups

    got = {r.record_id: (r.group_id, r.group_size) for r in duplicate_recipe_groups(df, spark).collect()}
    assert got[100] == (1, 42) and got[301] == (1, 42) and got[200] == (200, 1)


def _exact_lines(spark, tables):
    counts = Counter()
    per_site = defaultdict(set)
    for r in read_records(spark, tables).select("site", "ingredients").collect():
        if r.ingredients is None:
            continue
        for line in r.ingredients.split("\n"):
            norm = re.sub(r"^\s+|\s+$", "", line).lower()
            if norm:
                counts[norm] += 1
                per_site[r.site].add(norm)
    return counts, per_site


def test_approx_lines_within_bounds(spark):
    tables = tables_dir("sf0.01")
    counts, per_site = _exact_lines(spark, tables)
    n = sum(counts.values())
    got = {r.line: r.occurrences_estimate for r in batch.approx_top_ingredient_lines(spark, tables).collect()}
    for line, f in counts.items():
        if f >= 0.001 * n:
            assert line in got
        if f < 0.0005 * n:
            assert line not in got
    for line, est in got.items():
        assert abs(est - counts[line]) <= 0.0001 * n
    distinct = {r.site: r.distinct_lines_estimate for r in batch.approx_distinct_ingredient_lines(spark, tables).collect()}
    assert set(distinct) == set(per_site)
    for site, lines in per_site.items():
        assert abs(distinct[site] - len(lines)) <= 0.05 * len(lines)


def test_approx_urls_and_quantiles(spark):
    tables = tables_dir("sf0.01")
    rows = read_records(spark, tables).select("site", "url").collect()
    records, urls = Counter(), defaultdict(set)
    for r in rows:
        records[r.site] += 1
        if r.url is not None:
            urls[r.site].add(r.url)
    got = {r.site: r for r in batch.approx_distinct_urls_by_site(spark, tables).collect()}
    assert set(got) == set(urls)
    for site, seen in urls.items():
        assert got[site].records == records[site]
        assert abs(got[site].distinct_urls_estimate - len(seen)) <= 0.05 * len(seen)

    bands = defaultdict(list)
    for r in batch.difficulty_band(spark, tables).collect():
        bands[r.difficulty].append(r.total_cook_time)
    for r in batch.approx_total_time_quantiles(spark, tables).collect():
        values = bands[r.difficulty]
        n = len(values)
        assert r.recipes == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


def test_empty_url_counts_as_one(spark):
    from stovetop.operators.sketches import approx_distinct_urls_by_site

    df = spark.createDataFrame([("a", ""), ("a", None), ("b", None)], "site string, url string")
    assert [tuple(r) for r in approx_distinct_urls_by_site(df).collect()] == [("a", 2, 1.0)]
