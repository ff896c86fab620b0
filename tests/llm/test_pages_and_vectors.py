from __future__ import annotations

import base64
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventide.llm import vector_search as vs
from eventide.llm import warc
from eventide.llm.main_text import extract, main_text
from eventide.llm.surrogates import GIVEN_NAMES, replace_personal_data

PROSE = "The keeper of the lighthouse was at the door and waited for the boat with a lamp in his hand."
# A made-up page with most of what surrounds an article, unclosed tags included.
PAGE = f"""<!doctype html><html><head><title>T</title><style>p{{}}</style><script>var a = "</p><p>{PROSE}";</script></head>
<body class="no-sidebar"><header><a href=/>Home</a> <p>{PROSE}</p></header><nav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></nav>
<div class="cookie-notice"><p>{PROSE}</p></div><article><header><h1>Fish &amp; chips</h1></header><p>{PROSE}<br>More&nbsp;of
it.<p>Short.</p><aside><p>{PROSE}</p></aside><form><label>{PROSE}</label></form><p>A <a href=c>link</a> &lt;b&gt; {PROSE}</p>
<!-- <p>{PROSE}</p> --></article><section id="comments"><p>{PROSE}</p></section><footer>&copy; {PROSE}</footer>"""


def test_main_text_is_the_article():
    assert main_text(PAGE).split("\n\n") == ["Fish & chips", f"{PROSE} More of it.", "Short.", f"A link <b> {PROSE}"]


def test_page_without_end_of_head_keeps_its_text():
    assert main_text(f"<head><title>T</title><meta charset=utf-8><style>p{{}}</style><body><p>{PROSE}") == PROSE


def test_wrappers_do_not_hide_the_text():
    article = f"<p>{PROSE}</p>" * 5
    text = "\n\n".join([PROSE] * 5)
    for wrapper in ("div class='content has-sidebar'", "div class=no-sidebar", "div class='social page'", "form action=/", "form id=search"):
        tag = wrapper.split()[0]
        for inner in (article, f"<article>{article}</article>", f"<main>{article}</main>"):
            page = f"<body><{wrapper}>{inner}<div class=comments>{article * 3}</div></{tag}><div class=sidebar><p>{PROSE}</p></div>"
            assert main_text(page) == text, (wrapper, inner[:9])
    assert main_text(f"<form><article>{article}</article></form>{article}") == f"{text}\n\n{text}"


def test_adverts_are_no_main_text_however_short_the_article():
    for name in ("class=ad", "class='box ads'", "id=advertisement", "class='cookie-consent cookie'", "class=sponsored"):
        page = f"<body><article><p>{PROSE}</p></article><div {name}>{f'<p>{PROSE} Buy now.</p>' * 9}</div></body>"
        assert main_text(page) == PROSE, name


def test_text_after_custom_and_self_closing_elements_stays():
    for element in ("<video-player src=a>", "<object-view></object-view>", "<title-bar>", "<svg/>", "<svg width='1' />", "<math/>", "<svg><path d=1/></svg>"):
        assert main_text(f"<body><p>{PROSE}</p>{element}<p>{PROSE}</p>") == f"{PROSE}\n\n{PROSE}", element


def test_prose_of_any_language_stays_beside_linked_headlines():
    prose = [
        "Смотритель маяка стоял у двери и ждал лодку с лампой в руке, пока ветер не стих.",
        "Latarnik stał przy drzwiach i czekał na łódź z lampą w ręku, aż wiatr ucichł.",
        "灯塔看守人站在门口，手里提着灯，等待着小船在风停之后回到港口。",
        "Majakanvartija seisoi ovella ja odotti venettä lamppu kädessään, kunnes tuuli viimein tyyntyi illalla.",
    ]
    for text in prose:
        assert main_text(f"<h2><a href=a>{text[:12]}</a></h2><p>{text}</p><p>{text}</p>") == f"{text}\n\n{text}"


def test_odd_pages_have_text_or_none(spark):
    pages = [None, "", "plain words", "<p", "<a href='", "<p>" * 5000 + "deep", "<script>x", "<p>" + PROSE * 5000]
    found = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id int, html string")
    texts = {r.page_id: r.t for r in found.select("page_id", extract(F.col("html")).alias("t")).collect()}
    assert texts[0] == texts[1] == texts[6] == "" and texts[2] == "plain words" and texts[5] == "deep"
    assert texts[7] == " ".join((PROSE * 5000).split())


def test_archives_give_back_every_page(spark, scratch):
    # Made-up pages: copies, a null page, a null id, a row delivered twice, a line break in an address.
    rows = [(1, "http://a/", "same"), (9, "http://b/", "same"), (5, None, "same"), (2, "u\r\nx: y", "é" * 90_000), (3, "c", None), (4, "d", ""), (7, "e", "seven"), (7, "e", "seven"), (None, "f", "same")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, payload int")
    listed = []
    for name in ("one", "two"):
        folder = os.path.join(scratch, name)
        manifest = warc.write_archive(pages.repartition(3), folder, date="2026-01-01T00:00:00Z", shard_bytes=1000, file_bytes=400)
        listed.append({f: open(os.path.join(folder, f), "rb").read() for f in sorted(os.listdir(folder)) if f.endswith(".gz")})
        assert set(listed[-1]) == {r.file for r in manifest.collect()} and not [f for f in os.listdir(folder) if f.endswith(".tmp")]
    assert listed[0] == listed[1] and len(listed[0]) > 1
    found = warc.read_archive(manifest, folder).collect()
    data = lambda t: (t or "").encode()
    digest = lambda t: base64.b32encode(hashlib.sha1(data(t)).digest()).decode()
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest) for r in found) == sorted((str(i), len(data(t)), digest(t)) for i, _, t in rows)
    kinds = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found if r.page_id != 7)
    assert kinds == [(0, "revisit", 9), (1, "revisit", 9), (2, "response", None), (3, "revisit", 4), (4, "response", None), (5, "revisit", 9), (9, "response", None)]
    assert sorted(str(r.refers_to) for r in found if r.page_id == 7) == ["7", "None"]
    empty = warc.write_archive(pages.limit(0), os.path.join(scratch, "none"), date="2026-01-01T00:00:00Z")
    assert warc.read_archive(empty, os.path.join(scratch, "none")).count() == 0


def test_archive_shards_stay_even_beside_a_distant_id(spark, scratch):
    # Made-up pages: most ids are near each other, one is far off, and a third are null.
    ids = [*range(600), 1 << 60, *[None] * 300]
    pages = spark.createDataFrame([(i, "u", f"{n:>1000}") for n, i in enumerate(ids)], "page_id long, url string, html string")
    manifest = warc.write_archive(pages, os.path.join(scratch, "even"), date="2026-01-01T00:00:00Z", shard_bytes=50_000).collect()
    assert sum(r.records for r in manifest) == len(ids) and len({r.shard for r in manifest}) == 19
    assert max(r.records for r in manifest) <= 51


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vs, "SHARD_VECTORS", 150)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-400, 400, (500, 16))
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows + [rows[3], (None, [1] * 16), (900, None)], "vec_id long, vector array<long>")
    found = vs.top_k(vs.build_index(frame), frame.where("vec_id % 50 = 0"), k=5).collect()
    for q in range(0, 500, 50):
        scores = vectors @ vectors[q]
        wanted = [(int(i), int(scores[i])) for i in np.lexsort((np.arange(500), -scores)) if i != q][:5]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == wanted
    nothing = frame.limit(0)
    assert vs.top_k(vs.build_index(nothing), nothing).count() == 0


def test_most_searches_stop_before_the_last_segment():
    rng = np.random.default_rng(6)
    vectors = np.floor(rng.normal(size=(4096, 64)) * 128).astype(int)
    table = pa.table({"shard": [0] * 4096, "vec_id": range(4096), "vector": vectors.tolist()})
    shard = vs.ShardSearch(vs._index_shard(table).to_pylist()[0])
    asked = np.arange(0, 4096, 64)
    queries, found, scores = shard.best(asked, vectors[asked].astype(float), 10)
    hits = {}
    for query, vec_id, score in zip(queries, found, scores):
        hits.setdefault(query, []).append((vec_id, score))
    for query in asked.tolist():
        wanted = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(4096), -wanted)) if i != query][:10]
        assert hits[query] == [(i, wanted[i]) for i in best]
    assert len(shard.segments) >= 5 and np.mean(np.array(shard.read) < len(shard.segments)) > 0.9


def test_components_that_are_not_numbers_take_no_part(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, [float("inf")]), (5, None)]
    found = spark.createDataFrame(rows, "i int, v array<float>").select("i", vs.whole_components(F.col("v")).alias("w")).collect()
    assert {r.i: r.w for r in found} == {1: [512, -2], 2: None, 3: None, 4: None, 5: None}


def test_surrogates_keep_kind_and_identity(spark):
    # All people, addresses and numbers here are made up.
    first = "Anna Keller wrote to Mr. Keller (anna.k@mail.example.org, +1 (555) 555-0100) from 10.0.0.12, card 4539 1488 0343 6467. Иван Петров."
    rows = [(1, first, 1), (2, "Ask Mary Keller or anna.k@mail.example.org.", 1), (3, None, 1), (4, "Nothing here: 12 apples, 3.14.", 1), (1, first, 1), (None, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value int")
    found = replace_personal_data(docs, key="k").collect()
    texts = {r.doc_id: r.text for r in found}
    assert len(found) == 6 and texts[3] is None and texts[4] == rows[3][1] and texts[None] == ""
    shape = r"(\w+) (\w+) wrote to Mr\. (\w+) \((\S+@\S+\.org), \+1 \((\d{3})\) \d{3}-\d{4}\) from (\S+), card ([\d ]{19})\. ([А-Я][а-я]+) ([А-Я][а-я]+ов)\."
    given, family, again, mail, _, ip, card, _, _ = re.fullmatch(shape, texts[1]).groups()
    assert family == again and family != "Keller" and given != "Anna"
    other = re.fullmatch(r"Ask (\w+) (\w+) or (\S+)\.", texts[2])
    assert other[2] == family and other[3] == mail and other[1] != given
    digits = [int(d) for d in card.replace(" ", "")][::-1]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert all(0 < int(o) < 255 for o in ip.split("."))
    assert not any(x in " ".join(t for t in texts.values() if t) for x in ("Keller", "anna.k", "555-0100", "10.0.0.12", "Петров"))
    assert {r.text for r in replace_personal_data(docs, key="other").collect() if r.doc_id == 1} != {texts[1]}


def test_people_get_names_of_their_gender_and_script(spark):
    # Made-up people. The later names begin like others of the list.
    people = {"Emily Clark": "latin_female", "Ahmed Hassan": "latin_male", "Andreas Weber": "latin_male", "Anne Dubois": "latin_female", "Александра Белова": "cyrillic_female"}
    docs = spark.createDataFrame([(i, f"call {name} now") for i, name in enumerate(people)], "doc_id long, text string")
    found = {r.doc_id: r.text.split() for r in replace_personal_data(docs, key="k").collect()}
    for i, (name, group) in enumerate(people.items()):
        given, family = name.split()
        assert found[i][1] in GIVEN_NAMES[group].split() and found[i][1] != given and found[i][2] != family


def test_surrogates_leave_columns_of_any_name(spark):
    # A made-up address beside columns named like those that the operation works with.
    names = ["row_key", "surrogates", "new_", "row_key_", "found", "value", "at"]
    docs = spark.createDataFrame([(1, "ask a.b@mail.example.org", *names, 7)], ["doc_id", "text", *names, "replaced"])
    found = replace_personal_data(docs, key="k")
    assert found.columns == ["doc_id", "text", *names, "replaced"]
    (row,) = found.collect()
    assert [row[n] for n in names] == names and row.replaced == 1 and "a.b@" not in row.text
    assert replace_personal_data(docs.limit(0), key="k").count() == 0


def test_phone_numbers_are_told_from_dates_and_amounts(spark):
    # All numbers here are made up.
    phones = "+49 30 1234567|+44 7700 900123|+44 (0)20 7946 0958|+493012345678|0049 30 1234567|(030) 1234567|030/1234567|0171 2345678|01 23 45 67 89|555-010-1234|8 (495) 123-45-67|12 34 56 78"
    others = "2024-01-15|15.01.2024|01-02-2024|10 000 000|1.000.000|1 234 567 890|(2019) 12 345|2019-2020"
    rows = [(i, f"It says {v}, here.") for i, v in enumerate(f"{phones}|{others}".split("|"))]
    found = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), key="k").collect()}
    for i, text in rows:
        if i <= phones.count("|"):
            assert found[i].replaced == 1 and found[i].text != text, text
            assert re.sub(r"\d", "9", found[i].text) == re.sub(r"\d", "9", text)
        else:
            assert found[i].text == text


def test_values_of_any_length_are_replaced(spark):
    # Made-up keys and addresses, longer than usual ones.
    values = ["0123456789abcdef" * 9, "sk_" + "aB3" * 60, "x" * 65 + "@mail.example.org", "a@" + "b." * 20_000 + "example", "ABCDEF01" * 10_000]
    rows = spark.createDataFrame([(i, f"see {v} now") for i, v in enumerate(values)], "doc_id long, text string")
    for row in replace_personal_data(rows, "key").collect():
        assert row.text.startswith("see ") and row.text.endswith(" now") and values[row.doc_id] not in row.text
