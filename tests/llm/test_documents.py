"""Whole-table functions against plain Python over the stored documents, and the pipeline on small tables."""

from __future__ import annotations

import re
import tempfile
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from beatwise.llm import ngram_model, quality, secret_scan, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
                    r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
RULES = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
SCHEMAS = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
           "labels": "doc_id long, quality int, toxic int", "pages": "page_id long, url string, html string"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict:
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_secret_counts(spark, folder, texts):
    found = secret_scan.scan_documents(spark, folder).collect()
    assert {row.doc_id for row in found} == set(texts)
    for row in found:
        text = texts[row.doc_id]
        spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = Counter(kind for _, kind, _ in spans)
        written = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds[0], kinds[1], kinds[2])
        assert row.base_sha256 == sha256(written.encode()).hexdigest()
        assert set(written.split(",")) - {""} <= set(row.spans.split(","))


def test_quality_measures(spark, folder, texts):
    for row in quality.judge_documents(spark, folder).collect():
        words, lines = WORD.findall(texts[row.doc_id]), texts[row.doc_id].split("\n")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, window in enumerate(zip(words, words[1:], words[2:])) if windows[window] > 1 for k in range(3)}
        full = [line for line in lines if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", texts[row.doc_id])), len(full) - len(set(full)),
            len(repeated), failed)
        assert not (failed and row.kept)


def test_url_rules(spark, folder):
    urls = {row.page_id: row.url for row in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for row in url_filter.judge_pages(spark, folder).collect():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
        fitting = [rule for rule in RULES if ("." + host).endswith("." + rule[0]) and path.startswith(rule[1])]
        best = max(fitting, key=lambda rule: len("".join(rule)), default=None)
        assert (row.host, row.path, row.rule) == (host, path, best and "".join(best))
        assert row.verdict in ("allow", "block") and (best is None or row.verdict == RULES[best])


def test_held_out_documents(spark, folder, texts):
    for function, share in ((toxicity.score_documents, 5), (ngram_model.score_documents, 10)):
        found = function(spark, folder).collect()
        assert {row.doc_id: row.held_out for row in found} == {i: zlib.crc32(str(i).encode()) % share == 0 for i in texts}
    toxic = toxicity.score_documents(spark, folder).collect()
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in toxic)


@pytest.fixture(scope="module")
def small(spark):
    """Writes the given rows as the tables of a folder of their own."""
    def write(**tables) -> str:
        folder = tempfile.mkdtemp(prefix="corpus-")
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
        return folder
    return write
