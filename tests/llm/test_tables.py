"""The corpus jobs on whole tables, odd rows included, against plain Python versions."""

from collections import defaultdict

import pandas as pd
import pytest

from areastats.llm import jobs
from tests.llm import brute


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def documents(tables):
    table = pd.read_parquet(f"{tables}/documents.parquet", columns=["doc_id", "text"])
    return [(int(k), text) for k, text in zip(table.doc_id, table.text)]


def test_similar_documents(spark, tables):
    found = jobs.similar_documents(spark, tables).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute.similar(documents(tables))


def test_exact_copies(spark, tables):
    found = jobs.exact_copies(spark, tables).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == brute.copies(documents(tables))


def test_quality_verdicts(spark, tables):
    found = jobs.quality_verdicts(spark, tables).collect()
    assert sorted(tuple(r)[:7] for r in found) == sorted((k, *brute.measures(text)) for k, text in documents(tables))


def test_url_verdicts(spark, tables):
    pages = pd.read_parquet(f"{tables}/pages.parquet", columns=["page_id", "url"])
    found = jobs.url_verdicts(spark, tables).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        ((int(k), *brute.url_verdict(url)) for k, url in zip(pages.page_id, pages.url)), key=str)


def test_source_mix(spark, tables):
    sources = dict(pd.read_parquet(f"{tables}/documents.parquet", columns=["doc_id", "source"]).itertuples(index=False))
    found, taken, due, largest = jobs.source_mix(spark, tables).collect(), defaultdict(int), {}, defaultdict(int)
    sizes = {k: brute.measures(text)[0] for k, text in documents(tables)}
    for r in found:
        assert r.size == sizes[r.doc_id] and r.taken <= 3 * r.size
        taken[sources[r.doc_id]] += r.taken
        due[sources[r.doc_id]] = r.target
        largest[sources[r.doc_id]] = max(largest[sources[r.doc_id]], r.size)
    assert sum(due.values()) == pytest.approx(sum(r.size for r in found))
    # Documents are taken whole, so a source with a few of them can miss by half of one.
    assert all(abs(taken[s] - due[s]) <= largest[s] / 2 for s in due)
