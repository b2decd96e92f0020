"""Personal data in texts: exact formats plus candidates judged by boosted trees.

Spans that fully match a format (email, IP address, card number with a valid
check digit, international phone number) always count.  People also write
"ann at mail dot org" or leave out the country code.  Broad patterns propose
such spans, which may overlap; boosted trees score them by format and context,
and those above the threshold of their kind are added.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.arrow_batches import bounded_slices, texts
from lakeshop.llm.trees import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.99
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Broad patterns for what the exact formats miss.
CANDIDATES = {
    "email": re.compile(
        r"(?<![\w.+-])[\w.+-]{1,64}+\s?(?:@|[\[({<]\s?(?:at|@)\s?[\])}>]|\sat\s)\s?[\w-]{1,63}+"
        r"(?:\s?(?:\.|[\[({<]\s?(?:dot|\.)\s?[\])}>]|\sdot\s)\s?[\w-]{2,63}+){1,4}", re.I),
    "ip": re.compile(r"(?<![\w:.])(?:(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,6})?"
                     r"::(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,6})?)(?![\w:]|\.\w)", re.I),
    "card": re.compile(r"(?<![\w.])[0-9]{4}(?:(?:[ ./_-]{1,3}[0-9]{4}){2}[ ./_-]{1,3}[0-9]{1,7}"
                       r"|[ ./_-]{1,3}[0-9]{6}[ ./_-]{1,3}[0-9]{5})(?![\w.]*\w)"),
    "phone": re.compile(r"(?<![\w+.])(?:00[1-9][0-9]{0,2}[ ./-]?)?(?:[0-9]{7,15}(?![0-9])|(?:\([0-9]{2,5}\)|[0-9]{2,5})"
                        r"(?:[ ./-]{1,2}[0-9]{2,12}){1,4})(?![\w-]*\w)"),
}
HINTS = {
    "email": re.compile(r"mail|contact|write|reach|send|schreib|escrib|écri", re.I),
    "ip": re.compile(r"\bip\b|host|address|server|client|login", re.I),
    "card": re.compile(r"card|visa|master|credit|karte|tarjeta|carte|paid", re.I),
    "phone": re.compile(r"phone|call|tel\b|tel[:.]|mobil|cell|fax|dial|ring|anruf|llam|appel", re.I),
}
OTHER_NUMBER = re.compile(r"version|order|invoice|isbn|page|date|year|item|part|score|ratio|number|no\.|§|\$|€", re.I)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the card number's check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in even)) % 10 == 0


def exact_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Leftmost spans of each kind that do not overlap others of their kind."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found["email"].append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    if DIGIT.search(text):
        found["ip"] = [m.span() for m in IP.finditer(text)
                       if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if 13 <= m.end() - m.start() <= 37:
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    found["card"].append(m.span())
        found["phone"] = [m.span() for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def candidate_features(kind: str, text: str, start: int, end: int) -> list[float]:
    """Format and context of a proposed span."""
    span, before, after = text[start:end], text[max(0, start - 40):start], text[end:end + 20]
    digits = re.sub("[^0-9]", "", span)
    groups = re.findall("[0-9]+", span)
    domain = re.search(r"(?:\.|\bdot\b)\W*([A-Za-z]+)\W*$", span, re.I)
    return [
        float(KINDS.index(kind)), float(len(digits)), float(len(groups)), float(len(span)),
        float(bool(digits) and passes_luhn(digits)), float(len(groups[-1]) if groups else 0),
        float(bool(re.search(r"[\[({<]", span))), float("@" in span), float(span.count(".")),
        float(span.startswith("00")), float(span.startswith("0")), float(span.count(":")), float(len(domain[1]) if domain else 0), float(len(set(digits))),
        float(bool(domain and re.fullmatch("com|org|net|edu|gov|info|io|de|fr|es|uk|eu", domain[1], re.I))),
        float(bool(HINTS[kind].search(before))), float(bool(OTHER_NUMBER.search(before[-20:]))),
        float(bool(re.match(r"\s?(?:%|€|\$|kg|km|pages?|years?|times)", after))),
    ]


def made_up_examples(n: int = 900, seed: int = 7) -> list[tuple[str, str, int]]:
    """Invented sentences with a proposed span in braces: kind, sentence, label.

    They are made up by rule for training: personal data in loose formats with
    typical words around it, and dates, versions, scores, order numbers and
    plain sentences that look like it.
    """
    draw = random.Random(seed)

    def digits(k):
        return "".join(draw.choice("0123456789") for _ in range(k))

    def card(valid, groups=(4, 4, 4, 4)):
        while True:
            number = digits(sum(groups))
            if passes_luhn(number) == valid:
                ends = [sum(groups[:i + 1]) for i in range(len(groups))]
                return draw.choice("./_").join(number[end - size:end] for end, size in zip(ends, groups))

    def short_address():
        parts = [f"{draw.randrange(1, 65536):x}" for _ in range(draw.randint(2, 6))]
        at = draw.randint(1, len(parts) - 1)
        return f"{':'.join(parts[:at])}::{':'.join(parts[at:])}"

    names, hosts = ["ann", "j.weber", "luc_m", "maria7", "info"], ["mail", "example", "post-office", "uni-west"]
    words = ["The house stood", "They met", "We arrived", "It was seen", "She said", "Then"]
    rows = []
    for _ in range(n // 10):
        name, host, top = draw.choice(names), draw.choice(hosts), draw.choice(["com", "org", "net", "de", "fr"])
        opening, closing = draw.choice([" (", " ["]), ""
        closing = {" (": ") ", " [": "] "}[opening]
        rows += [
            ("email", f"{draw.choice(['Write to', 'Contact', 'mail:', 'Ask'])} {{{name}{opening}at{closing}{host}"
                      f"{draw.choice(['.', opening + 'dot' + closing])}{top}}}", 1),
            ("email", f"{draw.choice(['Write to', 'Contact', 'My mail is'])} {{{name} at {host} dot {top}}}", 1),
            ("email", f"{draw.choice(words)} {{{draw.choice(['look', 'house', 'were', 'mail'])} at "
                      f"{draw.choice(['noon', 'home', 'last', 'sea'])}. {draw.choice(['The', 'Then', 'He', 'Com'])}}}", 0),
            ("phone", f"{draw.choice(['Call', 'Phone:', 'tel.', 'Fax', 'mobile'])} "
                      f"{{{draw.choice(['(%s) %s-%s', '%s-%s-%s', '%s %s %s']) % (digits(3), digits(3), digits(4))}}}", 1),
            ("phone", f"{draw.choice(words)} {{({digits(3)}) {digits(3)}-{digits(4)}}}", 1),
            ("phone", f"{draw.choice(['date', 'order', 'version', 'page', 'score', *words])} "
                      f"{{{draw.choice(['20%s-%s-%s', '%s.%s.%s', '%s/%s/%s']) % (digits(2), digits(2), digits(2))}}}", 0),
            ("phone", f"{draw.choice(['order', 'item', 'ISBN', *words])} {{{digits(4)} {digits(4)} {digits(4)}}}", 0),
            ("card", f"{draw.choice(['card', 'paid by visa', *words])} {{{card(True)}}}", 1),
            ("card", f"{draw.choice(['card', 'order', 'item', *words])} {{{card(False)}}}", 0),
            ("ip", f"{draw.choice(['host', 'login from', *words])} "
                   f"{{{':'.join(f'{draw.randrange(65536):x}' for _ in range(8))}}}", 1),
            ("phone", f"{draw.choice(['Call', 'Phone:', 'tel.', 'Fax', 'mobile'])} {{{digits(draw.randint(7, 11))}}}", 1),
            ("phone", f"{draw.choice(['Call', 'Phone:', 'tel.', 'Fax', 'mobile', *words])} "
                      f"{{0{digits(draw.randint(2, 4))}{draw.choice(' /-')}{digits(draw.randint(6, 8))}}}", 1),
            ("phone", f"{draw.choice(['order', 'item', 'ISBN', 'number', 'invoice', *words])} "
                      f"{{{draw.randint(1, 9)}{digits(draw.randint(6, 12))}}}", 0),
            ("phone", f"{draw.choice(['order', 'item', 'page', *words])} "
                      f"{{{draw.randint(1, 9)}{digits(draw.randint(1, 3))}{draw.choice(' /-')}{digits(6)}}}", 0),
            ("card", f"{draw.choice(['card', 'paid by visa', *words])} {{{card(True, (4, 6, 5))}}}", 1),
            ("card", f"{draw.choice(['card', 'order', 'item', *words])} {{{card(False, (4, 6, 5))}}}", 0),
            ("ip", f"{draw.choice(['host', 'login from', *words])} {{{short_address()}}}", 1),
            ("ip", f"{draw.choice(['host', 'server', *words])} {{{draw.choice(['::1', 'fe80::1', '2001:db8::1'])}}}", 1),
            ("ip", f"{draw.choice(['score', 'ratio', *words])} {{{digits(1)}::{digits(1)}}}", 0),
            ("ip", f"{draw.choice(['item', 'version', *words])} {{{draw.choice(['::', 'add::', 'a::b', 'face::add'])}}}", 0),
        ]
    return rows


@lru_cache(maxsize=1)
def span_model() -> tuple[BoostedTrees, dict[str, float]]:
    """The boosted trees and each kind's threshold.

    Down to a threshold, at least ``PRECISION`` of the examples kept out of
    training are personal data; it lies midway to the next less likely one.
    """
    x, y, kinds = [], [], []
    for kind, sentence, label in made_up_examples():
        start, end = sentence.index("{"), sentence.index("}") - 1
        x.append(candidate_features(kind, sentence.replace("{", "").replace("}", ""), start, end))
        y.append(label)
        kinds.append(kind)
    x, y, held = np.array(x), np.array(y, dtype=float), np.arange(len(y)) // 20 % 3 == 0
    model = BoostedTrees().fit(x[~held], y[~held])
    thresholds = {}
    for kind in KINDS:
        rows = [i for i in np.flatnonzero(held) if kinds[i] == kind]
        scored = sorted(((model.probability(x[i]), y[i]) for i in rows), reverse=True)
        right = np.cumsum([label for _, label in scored]) / np.arange(1, len(scored) + 1)
        good = np.flatnonzero(right >= PRECISION)
        ends = [scored[i][0] if i < len(scored) else 0.0 for i in ([good[-1], good[-1] + 1] if len(good) else [])]
        thresholds[kind] = max(0.5, sum(ends) / 2) if ends else 1.1
    return model, thresholds


def added_spans(text: str, exact: dict[str, list[tuple[int, int]]]) -> dict[str, list[tuple[int, int]]]:
    """Candidates that the trees select, the most probable first, none overlapping."""
    proposed = []
    has_digit = bool(DIGIT.search(text))
    for kind, pattern in CANDIDATES.items():
        if has_digit if kind != "email" else "@" in text or re.search(r"\b(?:at|dot)\b", text, re.I):
            proposed += [(kind, *m.span()) for m in pattern.finditer(text)]
    if not proposed:
        return {}
    taken = sorted(span for spans in exact.values() for span in spans)
    model, thresholds = span_model()
    scored = []
    for kind, start, end in proposed:
        if not _overlaps(taken, start, end):
            p = model.probability(candidate_features(kind, text, start, end))
            if p >= thresholds[kind]:
                scored.append((-p, kind, start, end))
    added: dict[str, list[tuple[int, int]]] = {}
    chosen: list[tuple[int, int]] = []
    for _, kind, start, end in sorted(scored):
        if not _overlaps(chosen, start, end):
            insort(chosen, (start, end))
            added.setdefault(kind, []).append((start, end))
    return added


def _overlaps(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether a span of a sorted list shares a character with ``start``-``end``."""
    at = bisect_left(spans, (end, 0))
    return any(b > start for _, b in spans[max(0, at - len(KINDS)):at])


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The spans of personal data in every whole text.

    Returns ``doc_id``, ``exact`` and ``spans`` (all of them): arrays of
    ``kind``, ``start`` and ``stop`` in code points, by kind as in ``KINDS``
    and then by place.  A NULL or empty text has none.  Every row gives one
    row, repeated ones too.
    """
    span = "array<struct<kind:string,start:int,stop:int>>"
    listed = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def rows(found):
        return [{"kind": kind, "start": a, "stop": b} for kind in KINDS for a, b in sorted(found.get(kind, []))]

    def find(batches):
        for part in bounded_slices(batches, "text"):
            exact, every = [], []
            for t in texts(part, "text"):
                base = exact_spans(t)
                more = added_spans(t, base)
                exact.append(rows(base))
                every.append(rows({k: base[k] + more.get(k, []) for k in KINDS}) if more else exact[-1])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(exact, listed), pa.array(every, listed)],
                                             names=["doc_id", "exact", "spans"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(find, f"doc_id long, exact {span}, spans {span}"))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets.

    Spans of different kinds that overlap are replaced together, by the kind
    of the first.
    """
    out, at = [], 0
    for start, stop, kind in sorted((a, b, kind) for kind, a, b in spans):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, stop)
    return "".join([*out, text[at:]])


def redact_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The table with personal data in ``text`` replaced; other columns stay.

    A NULL text stays NULL.
    """
    column = docs.columns.index(text)

    def replace(batches):
        for part in bounded_slices(batches, text):
            redacted = []
            for t in part.column(column).to_pylist():
                spans = exact_spans(t) if t else {}
                more = added_spans(t, spans) if t else {}
                every = [(k, a, b) for found in (spans, more) for k, own in found.items() for a, b in own]
                redacted.append(redact(t, every) if every else t)
            columns = [*part.columns[:column], pa.array(redacted, pa.string()), *part.columns[column + 1:]]
            yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)

    return docs.mapInArrow(replace, docs.schema)
