"""Url, secret, quality and toxicity filters. Urls, credentials and insults are made up for the tests."""

from __future__ import annotations

import base64
import bz2
import gzip
import zlib
from urllib.parse import quote

import numpy as np
import pytest

from beatwise.llm import quality, secret_scan, toxicity, url_filter


def test_url_verdicts(spark):
    page = "<p>cheap pills and good bread</p>"
    urls = {"https://cheappills.test/en/1": (None, "block"), "http://Shop.Example.NET/en/2?x#y": ("example.net/en/", "allow"),
            "http://a.net/b": ("net/", "block"), "http://a.net": (None, "allow"), "ftp://good-bread.test/fr/": (None, "allow"),
            "http://notorg/fr/": (None, "allow"), "http://x.org/fr/1": ("org/fr/", "allow"), "no address": (None, "allow")}
    rows = [(i, url, page) for i, url in enumerate(urls)] + [(None, None, None)]
    found = url_filter.judge(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {list(urls)[row.page_id]: (row.rule, row.verdict) for row in found if row.page_id is not None} == urls
    assert [(row.host, row.path) for row in found if row.page_id is None] == [("", "")]
    assert url_filter.segment("cheappills", {"cheap": 50, "pills": 20, "heap": 5}, 1000) == ["cheap", "pills"]


def test_secrets_in_nested_layers(spark):
    secret = "password = hunter2hunter2"
    layers = [secret, quote(secret, safe=""), base64.b64encode(quote(secret, safe="").encode()).decode(),
              base64.b64encode(gzip.compress(secret.encode())).decode(), "".join(f"\\u{ord(c):04x}" for c in secret)]
    for layer in layers:
        text = f"é before {layer} after"
        plain, found = secret_scan.find_secrets(text)
        assert any(text[span.start:span.end] in (layer, layer.rstrip("=")) for span in found), layer
        assert bool(plain) == (layer == secret)
    frame = spark.createDataFrame([(1, layers[2], 9), (2, "nothing here", 12), (3, None, 0)], "doc_id long, text string, n_chars int")
    assert [tuple(row) for row in secret_scan.redact(frame).orderBy("doc_id").collect()] == [
        (1, "[secret]", 8), (2, "nothing here", 12), (3, None, 0)]


def test_repeated_encoded_secrets():
    layer = base64.b64encode(b"password = hunter2hunter2").decode()
    text = f"first {layer} then {layer} end"
    assert secret_scan.masked(text, "*") == "first * then * end"


@pytest.mark.parametrize("text, secret", [
    (r'"\u0070assword": "hunter22"', r'\u0070assword": "hunter22'), (r"password: \u0068unter22", r"password: \u0068unter22"),
    ("password%3A hunter22", "password%3A hunter22"), (r"é, p%61ssword = \x68unter22, ü", r"p%61ssword = \x68unter22")])
def test_secrets_with_single_escapes(text, secret):
    assert [text[span.start:span.end] for span in secret_scan.find_secrets(text)[1]] == [secret]


def test_secrets_compressed_twice_and_in_wrapped_lines():
    secret = b"password = hunter2hunter2"
    for data in (gzip.compress(gzip.compress(secret)), bz2.compress(zlib.compress(secret)), secret * 3 + b" " + secret,
                 gzip.compress(secret + bytes(range(48, 123)))):
        whole = base64.b64encode(data).decode()
        for width in (len(whole), 64, 20):
            lines = "\n".join(whole[i:i + width] for i in range(0, len(whole), width))
            assert secret_scan.find_secrets(f"key:\n{lines}\nand more")[1], (data, width)


def test_plain_secret_rules():
    text = "token=abc token: 'abcdef' AKIAABC AKIA" + "Z" * 16 + " " + "0a" * 12 + " " + "0a" * 11
    assert [(secret_scan.KINDS[span.kind], text[span.start:span.end]) for span in secret_scan.find_plain(text)] == [
        ("assign", "token: 'abcdef"), ("access", "AKIA" + "Z" * 16), ("hex", "0a" * 12)]


def test_quality_measures_and_cutoffs(spark):
    good, bad = " ".join(f"word{i}" for i in range(60)), " ".join(f"#{i}$%" for i in range(60))
    rows = [(i, good, "en") for i in range(1200)] + [(i, bad, "en") for i in range(1200, 1250)]
    rows += [(2000, "a b c a b c\na\na \n\na", None), (2001, None, "de"), (2002, bad, "de")]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    labels = spark.createDataFrame([(i, int(i < 1200)) for i in range(1250)] + [(None, 1)], "doc_id long, quality int")
    found = {row.doc_id: row for row in quality.judge(measured, quality.certified_cutoffs(measured, labels)).collect()}
    odd = found[2000]
    assert (odd.n_words, odd.word_chars, odd.n_symbols, odd.n_dup_lines, odd.n_repeat_words) == (9, 9, 0, 1, 7)
    assert found[2001].n_words == 0 and found[2001].base_failed
    assert found[5].kept and not found[1200].kept  # certified for one language, not for the other
    assert found[2002].kept


def test_binomial_tail(spark):
    from math import comb

    from pyspark.sql import functions as F

    for n, k in ((100, 0), (100, 3), (2000, 5)):
        value = spark.range(1).select(quality._tail(F.lit(n).cast("long"), F.lit(k).cast("long"), 0.05)).first()[0]
        assert value == pytest.approx(sum(comb(n, i) * 0.05 ** i * 0.95 ** (n - i) for i in range(k + 1)))


def made_up_texts(rng, count: int, words: int = 40) -> list[str]:
    return [" ".join(f"w{rng.integers(300)}" for _ in range(words)) for _ in range(count)]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = np.random.default_rng(4)
    toxic = [f"{one} grumbleface{('', 's', 'd', 'ly')[i % 4]} {one}" for i, one in enumerate(made_up_texts(rng, 80))]
    rows = [(i, text, int(i >= 1000)) for i, text in enumerate(made_up_texts(rng, 1000) + toxic)]
    frame = spark.createDataFrame([*rows, (5000, None, 0), (None, "w1", 1)], "doc_id long, text string, toxic int")
    return toxicity.fit(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))


def test_toxicity_finds_misspellings(spark, toxicity_model):
    rng = np.random.default_rng(5)
    texts = [*made_up_texts(rng, 20), *(f"{one} Grumblefaceish" for one in made_up_texts(rng, 20)), "", None]
    frame = spark.createDataFrame([(i, text, 9) for i, text in enumerate(texts)], "doc_id long, text string, toxicity int")
    found = toxicity.score(frame, toxicity_model).orderBy("doc_id").collect()
    assert sum(row.toxicity >= 0.5 for row in found[:20]) <= 1
    assert sum(row.toxicity >= 0.5 for row in found[20:40]) >= 19
    assert all(row.toxicity < 0.5 for row in found[40:])


def test_long_clean_texts_are_not_toxic(spark, toxicity_model):
    long = made_up_texts(np.random.default_rng(6), 3, 1_000_000)  # about five million characters each
    found = toxicity.score(spark.createDataFrame(list(enumerate(long)), "doc_id long, text string"), toxicity_model)
    assert all(row.toxicity < 0.5 for row in found.collect())


def test_without_both_labels_nothing_is_toxic(spark):
    frame = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 1)], [(1, 0), (2, 0)], [(None, 1), (2, None)]):
        model = toxicity.fit(frame, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [row.toxicity for row in toxicity.score(frame, model).collect()] == [0, 0]
    assert toxicity.score(frame.limit(0), None).count() == 0
