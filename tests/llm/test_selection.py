"""Hard negatives, importance resampling, page verdicts and odd pages against plain Python versions.

All vectors, texts, pages and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from airshed.llm import wrappers
from airshed.llm.hard_negatives import hard_negatives
from airshed.llm.importance import resample
from airshed.llm.queries import URL_RULES
from airshed.llm.url_filter import host_links, judge_pages

VECTORS = "vec_id long, embedding array<float>, label int, slot string, anchor_id int"


def vectors(n: int, size: int, spread: float, seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, spread) for x in centres[i % 4]], rng.choice([i % 4, i % 4, 1]), "x", 1) for i in range(n)]
    odd = [(n, None, 1), (n + 1, [None] * size, 1), (n + 2, [math.nan] * size, 2), (n + 3, [math.inf] * size, 2), (None, [1.0] * size, 1)]
    odd += [(n + 4, [1.0] * size, None), (n + 5, [0.0] * size, 1), (n + 6, [], 2), (n + 7, [2.0], 3), (n + 8, [-3.0] * size, 0)]
    return rows + [(*r, "x", 1) for r in odd] + [(n + 9 + i, rows[i % 7][1], i % 3, "x", 1) for i in range(40)]


def brute_negatives(rows: list[tuple], every: int) -> set[tuple]:
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, vector, own in kept:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, label) for i, v, label in kept if i != anchor)
        for positive, partner, _ in [s for s in scored if s[2] == own][:5]:
            fit = [(-s, i) for s, i, label in scored if label != own and 50 * -positive <= 100 * -s <= 95 * -positive]
            out |= {(anchor, partner, rank, i, -positive, s) for rank, (s, i) in enumerate(fit[:3], 1)}
    return out


@pytest.mark.parametrize("size, spread", [(3, 0.3), (16, 1.0), (1, 0.5)])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, size, spread):
    monkeypatch.setattr("airshed.llm.hard_negatives.ANCHORS", 30)
    monkeypatch.setattr("airshed.llm.hard_negatives.ROWS", 90)
    rows = spark.createDataFrame(vectors(500, size, spread), VECTORS)
    rows = rows.withColumn("embedding", F.transform("embedding", lambda x: F.round(x.cast("double") * 64) / 64).cast("array<float>"))
    want = brute_negatives([tuple(r) for r in rows.collect()], 9)
    got = [tuple(r) for r in hard_negatives(rows, F.col("vec_id") % 9 == 0).collect()]
    assert len(want) > 100 and set(got) == want and len(got) == len(want)
    assert hard_negatives(rows.where("false"), F.col("vec_id") % 9 == 0).count() == 0


def test_repeated_vectors_are_candidates_of_their_own(spark):
    rows = [(0, [1.0], 1), (0, [1.0], 1), (1, [0.9], 1), (2, [0.7], 2), (2, [0.7], 2)]
    got = hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), F.col("vec_id") == 0).collect()
    assert [(r.positive_id, r["rank"], r.negative_id) for r in sorted(got)] == [(1, 1, 2), (1, 2, 2)]


def brute_resample(docs: dict, target: list, percent: int = 5) -> dict:
    def runs(text: str | None) -> tuple[int, Counter]:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        spans = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), Counter(crc32(s.encode()) % 10000 for s in spans)

    found = {i: runs(t) for i, t in docs.items()}
    s, t = sum((c for _, c in found.values()), Counter()), sum((runs(x)[1] for x in target), Counter())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (t_all + 0) / ((s[b] + 1) * s_all))) for t_all, s_all in [(s.total() + 10000, t.total() + 10000)] for b in s}
    out = {}
    for i, (words, counts) in found.items():
        weight = sum(gain[b] * n for b, n in counts.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [words, counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    drawn = sorted((-score, i) for i, (words, _, _, score) in out.items() if words >= 20)
    place = {i: rank for rank, (_, i) in enumerate(drawn[: percent * len(drawn) // 100], 1)}
    return {i: (*row[1:], place.get(i)) for i, row in out.items()}


def test_resample_equals_plain_counting(spark):
    rng = random.Random(5)
    lexicon = "the The an É été über straße 42 7 naïve a-b x_y don't 北京 fin\u00a0fin\x85 end. (so) WORD".split(" ")
    docs: dict = {i: rng.choice([" ", "\n", " -- "]).join(rng.choices(lexicon, k=rng.randint(0, 60))) for i in range(300)}
    docs |= {900: None, 901: "", 902: " .,; ", 903: "one", 904: "one two", 905: "word " * 50000, 906: docs[5], 907: docs[5]}
    target = ["the end of the word", None, "", "über straße 42 naïve", "北京 42"]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in docs.items()], "doc_id long, text string, id string, runs int").repartition(3)
    items = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    got = {r.doc_id: tuple(r)[1:] for r in resample(rows, items).collect()}
    assert got == brute_resample(docs, target)
    assert sum(rank is not None for *_, rank in got.values()) > 5
    assert {tuple(r)[1:] for r in resample(rows, items.where("false"), percent=0).select("doc_id", "rank").collect()} == {(None,)}
    assert resample(rows.where("false"), items).count() == 0


def test_resample_ranks_repeated_and_missing_ids_one_by_one(spark):
    rows = spark.createDataFrame([(i, "word " * 30) for i in (None, None, 7, 7, 8)], "doc_id long, text string")
    got = resample(rows, rows, percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4, 5]
    assert [r.score for r in sorted(got, key=lambda r: r["rank"])] == sorted((r.score for r in got), reverse=True)


def plain_verdicts(pages: list[tuple], rules=URL_RULES) -> dict:
    """Host, path, rule and verdict per page, with the host scores worked out on full matrices."""

    def parts(url):
        m = re.match(r"[\s\S]*?://([^/?#]*)([^?#]*)", url or "")
        return (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")

    urls = {i: parts(url) for i, url, _ in pages}
    ruled = {}
    for i, (host, path) in urls.items():
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
        ruled[i] = max(fits)[1:] if fits else (None, None)
    hosts = {h for h, _ in urls.values()} - {""}
    links = Counter((urls[i][0], t) for i, _, html in pages if urls[i][0] for t in {urls[i][0], *re.findall(r'<a href="https?://([^/?#"]*)', html or "")})
    nodes = hosts | {t for _, t in links}
    out = {h: sum(n for (a, _), n in links.items() if a == h) for h in nodes}
    own = {h: [ruled[i][1] for i, (x, _) in urls.items() if x == h] for h in hosts}
    seed = {k: {h: own[h].count(k) / len(own[h]) if h in own else 0 for h in nodes} for k in ("allow", "block")}
    total, mass = {k: Counter() for k in seed}, {k: {h: v / 2 for h, v in s.items()} for k, s in seed.items()}
    for _ in range(40):
        for k in mass:
            total[k].update(mass[k])
        mass = {
            "allow": {h: sum(mass["allow"][a] * n / out[a] for (a, b), n in links.items() if b == h) / 2 for h in nodes},
            "block": {h: sum(mass["block"][b] * n / out[a] for (a, b), n in links.items() if a == h) / 2 for h in nodes},
        }
    bad = {h for h in nodes if total["block"][h] - total["allow"][h] >= 0.4}
    return {i: (*urls[i], ruled[i][0], ruled[i][1] or ("block" if urls[i][0] in bad else "allow")) for i in urls}


def test_pages_without_a_rule_follow_the_links_of_their_host(spark):
    def anchors(*hosts):
        return "".join(f'<p><a href="https://{h}/x">y</a>' for h in hosts)

    rows = [
        *((i, f"http://bad.net/{i}", anchors("bad.net")) for i in range(6)),
        *((10 + i, f"https://ring.example.com/fr/{i}", anchors("bad.net", "worse.net", "worst.net", "w.net", "v.net", "u.net")) for i in range(4)),
        *((20 + i, f"https://Fine.example.com/{p}/1", anchors("good.org")) for i, p in enumerate(["en", "fr", "de"])),
        *((30 + i, f"https://good.org/fr/{i}", anchors("ring.example.com" if i > 8 else "good.org", "fine.example.com")) for i in range(9)),
        *((50 + i, f"https://{h}.net/", anchors(f"{h}.net")) for i, h in enumerate(["worse", "worst", "w", "v", "u"])),
        (60, None, anchors("bad.net")), (61, "no address", None), (62, "https://a.example.net/en/1?x=//y", None), (63, "HTTPS://A.NET", ""), (64, "https://example.net/en", ""),
        (65, "://net/#/", None), (66, "ftp://" + "a." * 3000 + "org/fr/", "<a " * 5000), (67, "x://y.com?://z.net/", '<a\nclass="b" HREF = //Bad.NET:80>'),
    ]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, host string, verdict string").repartition(3)
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in judge_pages(pages, rules).collect()}
    assert got == plain_verdicts(rows)
    assert got[10][2:] == (None, "block") and got[20][2:] == (None, "allow") and got[62][2:] == ("example.net/en/", "allow")
    assert judge_pages(pages.union(pages), rules).count() == 2 * len(rows)
    assert judge_pages(pages.where("false"), rules).count() == 0
    assert {r.verdict for r in judge_pages(pages, rules.where("false")).collect()} == {"allow"}


def test_host_links_take_absolute_addresses_of_anchors(spark):
    html = '<a href="//B.com/x">1</a><a class=q href=\'http://c.com?u\'>2</a><a href="/own">3</a><link href="https://d.com/s.css"><a href="https://b.com">4</a>'
    got = host_links(spark.createDataFrame([("https://a.com/1", html), ("https://a.com/2", None), (None, html)], "url string, html string")).collect()
    assert {tuple(r) for r in got} == {("a.com", "a.com", 2), ("a.com", "b.com", 1), ("a.com", "c.com", 1)}


def test_odd_pages_keep_their_article():
    empty = ["page", "1", []]
    pages = {
        "<div>" * 5000 + "text<p>more</div>x" + "</div>" * 5000 + "end": "text\nmore\nx\nend",
        "<body><nav>m</nav><form action=x><input><div><p>A page within one form</p></div></form></body>": "A page within one form",
        "<form><article><p>An article within a form</p></article></form>": "An article within a form",
        "<form>search</form><p>The text beside a form</p>": "The text beside a form",
        '<p a="x>text</p><p>b</p>': "text\nb",
        "<p>a</p><script>var x = 1": "a",
        "<p>a</p><!-- the rest > of it": "a",
        "<p>a</p>1 < 5 & <b never ends": "a\n1 < 5 &",
        "<svg " * 20000: "",
        "<a '\">" * 20000: "",
        '<a "' * 20000 + ">": "",
    }
    assert {page: wrappers.read_page(page, empty) for page in pages} == pages


def test_pages_that_share_their_article_keep_it(spark):
    page = "<title>{}</title><div>All rights reserved</div><article><h1>{}</h1><p>The same story on both pages</p></article>"
    rows = [(i, "https://a.example/1", page.format(t, t)) for i, t in enumerate(["One", "Two"])]
    got = wrappers.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.text for r in got} == {f"{t}\nThe same story on both pages" for t in ("One", "Two")}
