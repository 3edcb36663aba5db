"""Phrases, ranked search and URL filtering, compared with plain Python over small tables with odd rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kontor.llm.lexical_search import search
from kontor.llm.phrases import collocations
from kontor.llm.url_filter import Rule, judge_pages
from kontor.llm.words import Words, word_hashes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, lang string, text string, phrase string, n string, level string, w1 string"


def _texts():
    """Made-up texts of few different words, some repeated or very long, with marks between them, empty and null ones."""
    rng = random.Random(3)
    words = ["a", "B", "b", "Ää", "ää", "d'e", "x1", "\x00", "of", "the", "THE", "𝄞", "z" * 700]
    texts = ["".join(rng.choices(words, weights=range(1, 14), k=1)[0] + rng.choice([" ", "\t ", " ", ". ", "\n", ",", " - "])
                     for _ in range(rng.choice([1, 5, 60, 300]))) for _ in range(80)]
    texts += [texts[0], texts[1], texts[1], "the of " * 30_000, None, "", " . ", "...", None]
    return [(i - 3, [None, "en", "und", "de"][i % 4], t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*row, "clash", "clash", None, "clash") for row in texts], DOCS).repartition(6)


def _collocations(rows, max_words, min_count, top, absorbed_percent):
    found, total = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                found[lang].update(tuple(words[i:j]) for j in range(i + 1, min(i + max_words, len(words)) + 1))
    out = []
    for lang, counts in found.items():
        counts = {p: n for p, n in counts.items() if n >= min_count}
        longer = Counter()
        for p, n in counts.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + 1):
                    if j - i < len(p):
                        longer[p[i:j]] = max(longer[p[i:j]], n)
        ranked = []
        for p, n in counts.items():
            if len(p) > 1 and 100 * longer[p] < absorbed_percent * n:
                score, k = min((1000 * n * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -n, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -n, left, right, total[lang], -score)
                for i, (score, n, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize(("max_words", "min_count", "top", "absorbed"), [(5, 4, 50, 100), (3, 1, 5000, 80), (2, 30, 9, 100)])
def test_collocations_equal_counting_every_phrase(docs, texts, max_words, min_count, top, absorbed):
    got = sorted(map(tuple, collocations(docs, max_words, min_count, top, absorbed).collect()))
    assert got == _collocations(texts, max_words, min_count, top, absorbed)
    assert got


def test_no_documents_have_no_collocations(docs):
    assert collocations(docs.limit(0)).count() == 0


def _ranked(docs, items, top):
    term = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    counts = [(i, Counter(term.findall((t or "").translate(LOWER)))) for i, _, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(n for _, _, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        wanted, scores = Counter(term.findall((text or "").translate(LOWER))), {}
        for i, c, n in counts:
            m = 75 + 25 * n * n_docs // n_terms
            scores[i] = sum(q * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                            * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, q in wanted.items() if t in c)
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("top", [1, 5, 200])
def test_search_equals_scoring_every_document(spark, docs, texts, top):
    items = [(7, "The ää of x1, the THE"), (8, None), (9, "unheard"), (10, "a b"), (11, "z" * 700), (12, ""), (13, texts[3][2])]
    got = sorted(map(tuple, search(docs, spark.createDataFrame([*items, items[0]], "item_id long, text string"), top).collect()))
    assert got == _ranked(texts, items, top)


def test_search_in_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0


def test_documents_without_an_id_are_found_and_come_last(spark):
    docs = spark.createDataFrame([(None, "red fox"), (5, "red fox"), (2, "red fox")] + [(9, "green")] * 9, "doc_id long, text string")
    found = search(docs, spark.createDataFrame([(1, "fox")], "item_id long, text string"))
    assert [r["doc_id"] for r in found.orderBy("rank").collect()] == [2, 5, None]


URLS = ["http://WWW.Example.com/en/1?q=/en/", "https://shop.example.com/EN/1", "https://a.b.example.com/en/", "example.com/en/", None, "",
        "http://example.com", "http://notexample.com/en/x", "ftp://x.net/es/a#b", "http://net/es/", "http://x.net?/es/", "://", "http://ÄB.com/é",
        "http://x.com/" + "y" * 50_000, "a://b://c/d", "http://x.org/\n/z"]


def test_urls_are_split_and_judged_by_the_longest_rule(spark):
    rules = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]
    labelled = spark.createDataFrame([("http://good.org/a", 0), ("http://pills.org/b", 1), (None, None)], "url string, unwanted int")
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id int, url string, host string")
    got = {r["page_id"]: r for r in judge_pages(pages, labelled, rules).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = host.translate(LOWER)
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        rule = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert (got[i]["host"], got[i]["path"]) == (host, path)
        assert got[i]["rule"] == (rule and rule.host + rule.path)
        assert got[i]["verdict"] == (rule.verdict if rule else "block" if got[i]["unwanted"] >= 0.5 else "allow")


def test_unknown_hosts_are_judged_by_parts_of_known_ones(spark):
    def urls(names, start):
        return [f"https://{p}{n}.example.org/{i + start}" for i, n in enumerate(names) for p in ("", "www.")]

    rows = [(u, 1) for u in urls(["cheap-pills", "pills-shop", "casino-win", "my-casino"], 0)]
    rows += [(u, 0) for u in urls(["library", "city-news", "garden-club", "school"], 0)]
    pages = [(1, u) for u in urls(["best-pills", "casino-royal"], 50)] + [(0, u) for u in urls(["old-school", "news-of-today"], 50)]
    judged = judge_pages(spark.createDataFrame(pages, "page_id int, url string"), spark.createDataFrame(rows, "url string, unwanted int"))
    assert all((r["verdict"] == "block") == bool(r["page_id"]) for r in judged.collect())


def test_long_words_built_to_collide_have_different_hashes():
    """Letters in the order of the Thue-Morse sequence and its inverse share all polynomial hashes modulo 2**64."""
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    data = np.frombuffer("".join("ab"[b] for b in bits).encode() + "".join("ba"[b] for b in bits).encode(), np.uint8)
    one, other = word_hashes(Words(0, data, np.array([0, 2048]), np.array([2048, 4096]), np.array([0, 2])))
    assert one != other
