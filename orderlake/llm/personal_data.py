"""Personal data in texts: fixed formats, and spans that a character tagger adds.

E-mail and IP addresses, card and phone numbers in their usual formats are found by
patterns.  The tagger is trained from such spans in a sample of the texts, with some of
them rewritten as people write them otherwise.  Kinds that the sample holds few of are
filled up with random spans set into the texts, so it learns every kind from any
sample.  It reads all texts in overlapping windows.  Each character's tag is taken from the window in which it lies
furthest from the edges, and runs of a tag across windows form one span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.shipping import ensure_on_executors
from orderlake.llm.tables import corpus_table
from orderlake.llm.tagger import PAD, Tagger, character_kinds

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile("[0-9]")
#: Characters of a window that the tagger is trained on; no span in it is longer.
TRAINED = 96
#: Windows advance by STRIDE characters and see MARGIN more on either side, so a span at an edge is seen whole.
STRIDE, MARGIN = 512, TRAINED
CHUNK = 1_500_000
#: Texts that the tagger is trained on, and the windows taken from them.
SAMPLE_TEXTS, SAMPLE_WINDOWS, EPOCHS = 3000, 1500, 14
#: Windows between two changes of the weights; with four times as many, loose e-mail addresses end before their last part.
BATCH = 32
#: Characters of a text in the sample, and how many texts without likely personal data it holds.
SAMPLE_CHARACTERS, OTHER_TEXTS = 20_000, 200
SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
#: Texts that are held as strings at a time.
AT_ONCE = 512
#: Digits that an added span of a kind must have.
DIGIT_COUNTS = {"email": (0, 99), "ip": (4, 12), "card": (14, 19), "phone": (9, 15)}


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = "0246813579"
    return (sum(map(int, digits[-1::-2])) + sum(int(doubled[int(d)]) for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in the fixed formats, by start and kind."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        m = DOMAIN.match(text, at) if start < at else None
        if m:
            free = m.end()
            found.append(("email", start, free))
        at = text.find("@", max(free, at + 1))
    if DIGITS.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p := x.lstrip("0")) < 4 and int(p or 0) <= 255 for x in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(DIGITS.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _rewritten(kind: str, span: str, turn: int) -> str:
    """Every other span as it is, the rest in a looser format."""
    if turn % 2 == 0:
        return span
    digits = "".join(DIGITS.findall(span))
    return {"email": span.replace("@", " @ "), "ip": span.replace(".", " . "), "card": ".".join(digits[k:k + 4] for k in range(0, len(digits), 4)),
            "phone": f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}"}[kind]


def random_span(kind: str, draw: np.random.Generator) -> str:
    """A span of random content in one of the fixed formats of ``kind``; for "plain", a date, time, amount or number that is none."""
    number = lambda n: "".join(map(str, draw.integers(0, 10, n)))
    word = lambda: "".join(chr(97 + c) for c in draw.integers(0, 26, draw.integers(2, 10)))
    pick = lambda *formats: formats[draw.integers(len(formats))]
    if kind == "email":
        return pick(word(), f"{word()}.{word()}", f"{word()}_{number(2)}", f"{word().title()}{number(3)}") + f"@{pick('', word() + '.', word() + '.')}{word()}.{pick('com', 'org', 'net', word()[:2], word()[:3])}"
    if kind == "ip":
        return ".".join(map(str, draw.integers(0, 256, 4)))
    if kind == "card":
        digits = str(draw.integers(3, 7)) + number(pick(12, 13, 14, 14, 14, 14, 17))
        digits += next(d for d in "0123456789" if passes_luhn(digits + d))
        return pick("", " ", "-").join(digits[k:k + 4] for k in range(0, len(digits), 4))
    if kind == "phone":
        country, area, first, last = draw.integers(1, 100), number(3), number(3), number(4)
        return pick(f"+{country} ({area}) {first}-{last}", f"+{country} {area} {first} {last}", f"+{country}-{area}-{first}-{last}", f"+{country}{area}{first}{last}")
    year, month, day, hour, minute = 1900 + draw.integers(200), 1 + draw.integers(12), 1 + draw.integers(28), draw.integers(24), draw.integers(60)
    return pick(f"{year}-{month:02}-{day:02}", f"{day}.{month}.{year}", f"{year}-{month:02}-{day:02} {hour:02}:{minute:02}", f"{year}-{year + 4}",
                f"{draw.integers(1, 999)},{number(3)},{number(3)}.{number(2)}", number(draw.integers(1, 13)), f"{draw.integers(20)}.{draw.integers(20)}.{draw.integers(20)}")


def train(texts: list[str], windows: int = SAMPLE_WINDOWS, epochs: int = EPOCHS) -> Tagger:
    """A tagger trained from the base spans of ``texts``, and from random ones set into them where a kind has few."""
    size, kinds, tags, turns = TRAINED, [], [], dict.fromkeys(KINDS, 0)
    draw = np.random.default_rng(3)
    gaps: list[tuple[str, int, int]] = []  # stretches without base spans

    def add(lead: str, kind: str, span: str, follow: str) -> None:
        if kind in turns:
            turns[kind] += 1
            span = _rewritten(kind, span, turns[kind])
        kinds.append((lead + span + follow)[:size])
        tags.append(([0] * len(lead) + [1 + KINDS.index(kind) if kind in turns else 0] * len(span))[:size])

    for text in texts:
        spans = base_spans(text)
        bounds = [0, *(x for _, start, end in spans for x in (start, end)), len(text)]
        gaps += [(text, a, b) for a, b in zip(bounds[::2], bounds[1::2]) if b - a >= size or not spans]
        for k, (kind, start, end) in enumerate(spans):
            if end - start > size - 8 or len(kinds) >= windows:
                continue
            before = int(draw.integers(4, size - 4))
            add(text[max(0, start - before, spans[k - 1][2] if k else 0):start], kind, text[start:end],
                text[end:min(end + size, spans[k + 1][1] if k + 1 < len(spans) else len(text))])
        if text and not spans and len(kinds) < windows and len(kinds) % 3 == 0:
            at = int(draw.integers(0, max(1, len(text) - size)))
            kinds.append(text[at:at + size])
            tags.append([])
    least = windows // (1 + len(KINDS))
    missing = {kind: max(0, least - n) for kind, n in turns.items()}
    for kind, n in {**missing, "plain": max(missing.values())}.items():
        for _ in range(n):
            text, a, b = gaps[draw.integers(len(gaps))] if gaps else ("", 0, 0)
            at = int(draw.integers(a, b + 1))
            blank = text.find(" ", at, b)
            at = at if blank < 0 else blank
            opening, closing = ((" ", " "), (" ", ", "), (": ", "\n"), (" (", ") "), (" ", ". "))[draw.integers(5)]
            add(text[max(a, at - int(draw.integers(0, size - 32))):at] + opening, kind, random_span(kind, draw), closing + text[at:min(b, at + size)].lstrip(" "))
    x, y = np.full((len(kinds), size), PAD, np.uint8), np.zeros((len(kinds), size), np.int64)
    for row, (a, b) in enumerate(zip(kinds, tags)):
        x[row, :len(a)], y[row, :len(b)] = character_kinds(a), b
    tagger = Tagger.untrained(1 + len(KINDS))
    tagger.train(x, y, epochs, BATCH)
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger) -> Iterator[list[tuple[str, int, int]]]:
    """The tagger's spans in each whole text, windows reconciled."""
    room = [-(-(len(t) + MARGIN) // STRIDE) * STRIDE for t in texts]
    offsets = np.cumsum([0, *room])
    line = np.full(int(offsets[-1]) + STRIDE + 2 * MARGIN, PAD, np.uint8)
    for text, at in zip(texts, offsets):
        line[MARGIN + at:MARGIN + at + len(text)] = character_kinds(text)
    windows = np.lib.stride_tricks.sliding_window_view(line, STRIDE + 2 * MARGIN)[:offsets[-1]:STRIDE]
    tags = tagger.decode(windows)[:, MARGIN:MARGIN + STRIDE].reshape(-1)
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    starts = edges[:-1][tags[edges[:-1]] > 0] if len(edges) else edges
    ends = edges[np.searchsorted(edges, starts, "right")] if len(edges) else edges
    owner = np.searchsorted(offsets, starts, "right") - 1
    spans: list[list] = [[] for _ in texts]
    for i, s, e in zip(owner.tolist(), starts.tolist(), ends.tolist()):
        at = int(offsets[i])
        spans[i].append((KINDS[tags[s] - 1], s - at, min(e - at, len(texts[i]))))
    yield from spans


def _plausible(text: str, kind: str, start: int, end: int) -> tuple[str, int, int] | None:
    """The span without outer spaces and marks, if it holds what its kind must."""
    part = text[start:end]
    start, end = start + len(part) - len(part.lstrip(" .,;:-\n\t")), end - len(part) + len(part.rstrip(" .,;:-(\n\t"))
    part = text[start:end]
    if not part:  # a tag past the text's end, or on blanks alone
        return None
    digits = len(DIGITS.findall(part))
    least, most = DIGIT_COUNTS[kind]
    whole = (start == 0 or not text[start - 1].isalnum()) and (end == len(text) or not text[end].isalnum())
    right = "@" in part[1:-1] and "." in part.partition("@")[2][1:-1] if kind == "email" else not any(map(str.isalpha, part))
    right = right and (kind != "ip" or part.count(".") == 3) and (kind != "card" or passes_luhn("".join(DIGITS.findall(part))))
    return (kind, start, end) if whole and right and least <= digits <= most else None


def find_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int, bool]]]:
    """Base spans of every text, and the tagger's that touch none of them, by start and kind."""
    out, at = [], 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= CHUNK):
            size += len(texts[end])
            end += 1
        part = texts[at:end]
        for text, tagged in zip(part, tagged_spans(part, tagger)):
            base = base_spans(text)
            added = [s for t in tagged if (s := _plausible(text, *t)) and all(s[2] <= b[1] or s[1] >= b[2] for b in base)]
            out.append(sorted([(*b, True) for b in base] + [(*s, False) for s in added], key=lambda s: (s[1], KINDS.index(s[0]))))
        at = end
    return out


def fit(docs: DataFrame, text_col: str = "text", sample_texts: int = SAMPLE_TEXTS) -> Tagger:
    """Train the tagger on a bounded sample of the texts that may hold personal data, and on some others; each gives a stretch from anywhere in it."""
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null").withColumn("draw", F.xxhash64("text"))
    likely = F.col("text").rlike("@[A-Za-z0-9]|[0-9][0-9 .()-]{6}")
    found = texts.where(likely).count()
    share = min(1.0, 2 * sample_texts / max(1, found))
    at = F.pmod("draw", F.greatest(F.char_length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1) + 1
    stretch = F.substring("text", at.cast("int"), F.lit(SAMPLE_CHARACTERS)).alias("text")
    drawn = texts.where(likely & (F.pmod("draw", F.lit(1_000_003)) <= share * 1_000_003)).select(stretch, "draw").orderBy("draw").limit(sample_texts).collect()
    drawn += texts.where(~likely).select(stretch, "draw").orderBy("draw").limit(OTHER_TEXTS).collect()
    return train([r["text"] for r in drawn])


def find_personal_data(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: kind, start, end (code points, end exclusive) and whether a fixed format matched.

    Whole texts are read.  Null and empty texts have no spans.  Every row is kept,
    repeated ones too; a column named ``personal_data`` is replaced.
    """
    ensure_on_executors(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)  # a few thousand numbers

    # Arrow texts become strings some at a time; a pandas column would hold all those of a batch at once.
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        found = (find_spans(texts[at:at + AT_ONCE].to_pylist(), shared.value) for at in range(0, len(texts), AT_ONCE))
        return pa.array([[dict(zip(("kind", "start", "end", "base"), s)) for s in own] for part in found for own in part], ARROW_SPANS)

    return docs.withColumn("personal_data", spans(F.coalesce(F.col(text_col), F.lit(""))))


def mask_personal_data(found: DataFrame, text_col: str = "text") -> DataFrame:
    """The result of ``find_personal_data`` with every span in the text replaced by its kind in brackets."""

    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist()):
            if text is not None and own is not None and len(own):
                parts, at = [], 0
                for s in own:
                    if s["start"] >= at:
                        parts += [text[at:s["start"]], f"[{s['kind'].upper()}]"]
                    at = max(at, s["end"])
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pa.array(out, pa.string())

    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays([mask(texts[at:at + AT_ONCE], spans[at:at + AT_ONCE]) for at in range(0, len(texts), AT_ONCE)] or [pa.array([], pa.string())])

    return found.withColumn(text_col, masked(F.col(text_col), F.col("personal_data")))


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the personal data in a fixed format in every document, a digest of these spans, and all spans."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit(docs))
    base = F.filter("personal_data", lambda s: s["base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[F.size(F.filter(base, _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))
