"""Parsing jobs against the plain-Python versions in ``tests/plain_python.py``."""

import os

import pandas as pd
import pytest

from tests import plain_python as ref
from tests.compare import normalized
from trendmatch.operators.matching import COMBINED_COLUMNS as COMBINED
from trendmatch.plans import enrichment, matching
from trendmatch.sources.tables import table_path


def _pdf(root, name):
    return pd.read_parquet(table_path(root, name))


@pytest.fixture(params=["medium", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_parse_model_replies(spark, root):
    got = normalized(tuple(r) for r in enrichment.parse_model_replies(spark, root).collect())
    want = normalized(ref.parse_model_replies(_pdf(root, "keyword_replies")))
    assert got == want


def test_merge_reply_mappings(spark, root):
    got = {r.row_ord: r.seo_keyword for r in enrichment.merge_reply_mappings(spark, root).collect()}
    assert got == ref.merge_reply_mappings(_pdf(root, "keyword_replies"))


def test_enrich_catalog_keeps_every_line(spark, root):
    enriched = enrichment.enriched_catalog(spark, root)
    products = _pdf(root, "products")
    assert enriched.count() == len(products)
    mapping = ref.merge_reply_mappings(_pdf(root, "keyword_replies"))
    got = {r.row_ord: r.seo_keyword for r in enriched.select("row_ord", "seo_keyword").collect()}
    assert got == {int(o): mapping.get(int(o)) for o in products.row_ord}


def test_match_products_every_pair(spark, root):
    files = _pdf(root, "trend_files")
    catalog = _pdf(root, "catalog_snapshots")
    scores = ref.format_trends(files)
    pairs = sorted({(r, g) for r, g, *_ in scores} & {(r, g) for r in set(catalog.run_date) for g in set(files.geo)})
    want = []
    for r, g in pairs:
        want += [(g, *row) for row in ref.match_products(catalog, scores, r, g)]
    got = matching.match_history(spark, root).select("geo", *COMBINED).collect()
    assert normalized(tuple(x) for x in got) == normalized(want)
