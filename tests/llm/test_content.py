"""Personal data, languages, pages and archives."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from lakeshop.llm.language_id import language_samples, predict_languages
from lakeshop.llm.main_text import extract_main_text, main_text
from lakeshop.llm.personal_data import (added_spans, exact_spans, find_personal_data, passes_luhn, redact,
                                        redact_documents)
from lakeshop.llm.warc import archive_pages
from tests.llm.made_up import documents, odd_texts, sentence

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Invented contact data: no such person, number or address exists.
CONTACTS = ("Mail ann.b@mail.example.com or call +1 (555) 010-9999, host 10.0.0.256 or 10.0.0.1, "
            "card 4111 1111 1111 1111, not 4111 1111 1111 1112.")


def plain_spans(text):
    def right(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15}[kind]()

    return {k: [m.span() for m in re.finditer(p, text) if right(k, m[0])] for k, p in PATTERNS.items()}


def test_exact_formats_equal_plain_patterns():
    draw = random.Random(8)
    for _ in range(20_000):
        text = "".join(draw.choices("aZ9._%+-@@..0123456789 ()-+é", k=draw.randint(0, 40)))
        assert exact_spans(text) == plain_spans(text)


def test_loose_formats_are_judged_by_context():
    def added(text):
        return {k: [text[a:b] for a, b in v] for k, v in added_spans(text, exact_spans(text)).items()}

    assert added("Contact ann (at) example (dot) com today") == {"email": ["ann (at) example (dot) com"]}
    assert added("Please call (555) 010-1234 now") == {"phone": ["(555) 010-1234"]}
    # Made-up numbers and addresses in common national and short forms.
    for kind, before, span in [("phone", "Call", "5551234567"), ("phone", "Tel.", "0171 1234567"),
                               ("phone", "Phone:", "030/1234567"), ("ip", "login from", "2001:db8::1"),
                               ("card", "card", "3782.822463.10005")]:
        assert added(f"{before} {span} today") == {kind: [span]}
    assert added("order 5551234567") == added("ratio 3::4") == {}
    for clean in ["Seen on 2024-05-06 at noon.", "We look at home. The dog", "order 1234 5678 9012", "Version 3.11.2"]:
        assert added(clean) == {}


def test_spans_and_redaction(spark):
    texts = [*odd_texts(), CONTACTS, "é " + CONTACTS]
    found = {r["doc_id"]: r for r in find_personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [(s["kind"], s["start"], s["stop"]) for s in found[i]["exact"]] == [
            (k, a, b) for k, spans in plain_spans(text or "").items() for a, b in spans]
    redacted = {r["doc_id"]: r for r in redact_documents(documents(spark, texts)).collect()}
    assert redacted[len(texts) - 2]["text"] == (
        "Mail <email> or call <phone>, host 10.0.0.256 or <ip>, card <card>, not 4111 1111 1111 1112.")
    assert redacted[3]["text"] == texts[3] and redacted[texts.index(None)]["text"] is None
    assert redact("abcdef", [("ip", 1, 3), ("phone", 2, 4)]) == "a<ip>ef"
    assert redact_documents(documents(spark, texts).limit(0)).count() == 0


def test_languages_of_held_out_documents(spark):
    draw = random.Random(2)
    sounds = {"north": ["sk", "ja", "rn", "ol", "und"], "south": ["ia", "mo", "lle", "ta", "ro"]}
    rows = []
    for i in range(240):
        lang = draw.choice(list(sounds))
        rows.append((i, " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(draw.randint(4, 300))), lang))
    odd = [(900, None, "north"), (901, "", "south"), (902, "12 !? 3", "north"), (903, "漢字", None), (904, "½ ² ①", None)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in predict_languages(docs, language_samples(docs.where("doc_id % 5 <> 0"))).collect()}
    held = [(i, lang) for i, _, lang in rows if i % 5 == 0]
    assert sum(found[i]["lang_pred"] == lang for i, lang in held) >= 0.97 * len(held)
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 904)] == ["und"] * 4
    assert found[903]["lang_pred"] in sounds and all(0 <= r["score"] <= 1 for r in found.values())
    none = predict_languages(docs, language_samples(docs.where("lang IS NULL AND text IS NULL")))
    assert {r["lang_pred"] for r in none.collect()} == {"und"}
    assert predict_languages(docs.limit(0), {}).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">Alpha</a></li></ul></nav><!-- <p>old</p> -->
<div class="cookie-notice">We would like to store cookies in your browser for better pages</div>
<article><h1>Bridges &amp; roads</h1><p>The first <b>bridge</b> was
built of&nbsp;wood.<p>It fell.<div class="ad">Buy a bridge</div><p>2 &lt; 3<br>always</p><script>var t="</p>";</script>
<div class="comments"><p>I never liked that bridge and said so many times before.</p></div></article>
<aside>Other pages on bridges that readers liked</aside><form><p>Send us your letters about it</p></form>
<footer>Printed in the old town by the river</footer>"""


def test_main_text_of_pages(spark):
    expected = "Bridges & roads\n\nThe first bridge was built of wood.\n\nIt fell.\n\n2 < 3 always"
    assert main_text(PAGE) == expected
    assert main_text("<article><p>" + "word " * 50_000 + "</article>") == ("word " * 50_000).strip()
    assert main_text("<p" * 20_000 + "<article><p>'\"<p>Some <i>text</i>").endswith("'\"\n\nSome text")
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (1, "u", PAGE)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"]) for r in found) == [(1, expected), (1, expected), (2, ""), (3, "")]


@pytest.mark.parametrize("name", ["tag-news", "comments-open", "has-sidebar", "cookie-ready", "notice-1", "post"])
@pytest.mark.parametrize("outer", ["body", "div", "article"])
def test_names_of_outer_elements_do_not_hide_the_article(name, outer):
    # Made-up pages whose outer element bears a name with a telling word in it.
    text = ["Storks are back", "The first pair came over the hills on Monday and took its old nest on the mill.",
            "More are expected before the end of the month."]
    page = ("<html><nav class=main-nav><a href=/>Home</a> <a href=/n>News</a></nav>"
            f"<{outer} class='{name} wide'><h1>{text[0]}</h1><p>{text[1]}</p><p>{text[2]}</p></{outer}>"
            "<div class='cookie-notice'>We use cookies to make these pages work better for you and for us</div>"
            "<div id=site-footer>Printed and published in the town by the river since the year of the flood</div></html>")
    assert main_text(page) == "\n\n".join(text)


def test_archives_round_trip(spark):
    long = "line\r\n\r\nWARC/1.1\r\n" * 200_000
    bodies = ["short", "short", "é" * 500, "é" * 500, "é" * 500, None, "", long, long, "a" * 999, "a" * 999]
    rows = [(i, f"http://x.example/{i}\r\n?é" if i else None, b) for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    chunks = archive_pages(spark, pages).collect()
    last = {r["record_id"]: r for r in chunks if r["is_last"]}
    assert len(last) == len(bodies)
    for i, body in enumerate(bodies):
        payload = (body or "").encode()
        assert last[i]["payload_bytes"] == len(payload)
        assert last[i]["payload_digest"] == hashlib.sha1(payload).hexdigest()
        if last[i]["record_type"] == "response":
            own = sorted((r["chunk_no"], r["chunk"]) for r in chunks if r["record_id"] == i)
            assert b"".join(c for _, c in own) == payload and last[i]["sha1_so_far"] == last[i]["payload_digest"]
    assert {i: r["refers_to"] for i, r in last.items() if r["record_type"] == "revisit"} == {2: 4, 3: 4, 7: 8}
    assert archive_pages(spark, pages.limit(0)).count() == 0
