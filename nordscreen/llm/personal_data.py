"""Personal data in texts: fixed patterns, and a character tagger for what they miss.

E-mail addresses, IP addresses, card numbers and phone numbers are first found
by pattern. A two-way LSTM with CRF transitions then reads overlapping windows
and adds spans in other spellings: card numbers with a wrong digit, phone
numbers without a country code, and so on. It learns from spans that are
planted in invented text, so their labels are known.

Every such span holds a digit or an at sign. So only windows with one are read,
and a span without one is never reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordscreen.llm.tagger import PADDING, Tagger, character_numbers
from nordscreen.llm.words import text_slices

KINDS = ["email", "ip", "card", "phone"]
#: A window's length. Windows start every half window, and each decides on its middle half.
WINDOW = 64

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Address by address from each at sign outwards, which takes linear time in unbroken runs too."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of all spans that the patterns find, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def labelled_windows(n: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """``n`` windows of invented text with planted spans, and the tag of every character (0: none, then ``KINDS``)."""
    random = Random(seed)
    pick = random.choice

    def digits(size: int) -> str:
        return "".join(random.choices("0123456789", k=size))

    def word() -> str:
        made = "".join(random.choices("etaoinshrdlucmfwypvbgkjqxzéèçñóíüäößê", k=random.randrange(1, 11)))
        return pick([made, made, made, made.capitalize(), made.upper()]) + pick(["", "", "", "", ",", ".", "!!", "###", "%%%", " |"])

    def email() -> str:
        return pick([word().strip(",.!#%| ").lower(), digits(2), "a"]) + pick([".", "_", "", "+"]) + digits(random.randrange(0, 4)) + "x@" + pick(
            ["mail", "post", "web"]) + digits(random.randrange(0, 2)) + "." + pick(["example.com", "example.org", "net", "co.uk"])

    def ip() -> str:
        return ".".join(str(random.randrange(0, 256)) for _ in range(4))

    def card() -> str:
        return pick([digits(16), digits(16), pick(" -.").join(digits(4) for _ in range(4)), digits(15)])

    def phone() -> str:
        area, rest = digits(3), digits(3) + pick("-. ") + digits(4)
        return pick([f"+{digits(1)} ({area}) {rest}", f"({area}) {rest}", f"+{digits(2)} {area} {rest}", f"{area}-{rest}", f"00{digits(2)} {area} {rest}"])

    def plain() -> str:
        secret = "".join(random.choices("0123456789abcdef", k=random.randrange(24, 41)))
        return pick([digits(random.randrange(1, 7)), f'token = "{secret}"', secret, f"{digits(4)}-{digits(2)}-{digits(2)}", f"{digits(1)}.{digits(1)}.{digits(2)}",
                     f"{digits(2)}:{digits(2)}", f"{digits(3)},{digits(3)}.{digits(2)}", f"{digits(2)}%", "@" + word(), digits(22), f"({digits(4)})"])

    text, marks = [], []
    size = (n + 2) * WINDOW // 2
    while len(marks) < size:
        kind = random.randrange(14)
        piece = [email, ip, card, phone, plain, plain][kind]() if kind < 6 else word()
        after = pick([" ", " ", " ", "\n", ". ", "!! ", "### "])
        text.append(piece + after)
        marks += [kind + 1 if kind < 4 else 0] * len(piece) + [0] * len(after)
    places = np.array(random.sample(range(size - WINDOW), n))[:, None] + np.arange(WINDOW)
    return character_numbers("".join(text))[places], np.array(marks)[places]


@lru_cache(maxsize=2)
def trained_tagger(n_windows: int = 24_000) -> Tagger:
    """The tagger, trained once per process; the same windows always give the same one."""
    tagger = Tagger(1 + len(KINDS))
    tagger.fit(*labelled_windows(n_windows))
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger, together: int = 2048) -> list[list[Span]]:
    """(start, kind, end) of the spans that the tagger finds in each text, whatever the patterns found.

    All windows of a text are put together before spans are read off, so a span
    may run across any number of them.
    """
    half, quarter = WINDOW // 2, WINDOW // 4
    numbers, places, windows = [], [], []
    for i, text in enumerate(texts):
        hits = np.fromiter((m.start() for m in _TRIGGER.finditer(text)), np.int64)
        if not len(hits):
            continue
        padded = np.concatenate([np.full(quarter, PADDING), character_numbers(text), np.full(WINDOW, PADDING)])
        # Window w decides on characters w * half to (w + 1) * half and reads a quarter window more on either side.
        chosen = np.unique(np.concatenate([(hits - quarter) // half, hits // half, (hits + quarter) // half]))
        chosen = chosen[(chosen >= 0) & (chosen * half < len(text))]
        numbers += [i] * len(chosen)
        places.append(chosen * half)
        windows.append(padded[chosen[:, None] * half + np.arange(WINDOW)])
    out: list[list[Span]] = [[] for _ in texts]
    if not windows:
        return out
    owners, starts, windows = np.array(numbers), np.concatenate(places), np.concatenate(windows)
    tags = np.concatenate([tagger.tag(windows[a:a + together]) for a in range(0, len(windows), together)])[:, quarter:quarter + half]
    rows, columns = np.nonzero(tags)
    kinds, at, owner = tags[rows, columns], starts[rows] + columns, owners[rows]
    new = np.flatnonzero((np.diff(at, prepend=-9) != 1) | (np.diff(kinds, prepend=0) != 0) | (np.diff(owner, prepend=-1) != 0))
    for a, b in zip(new.tolist(), np.append(new[1:], len(at)).tolist()):
        text, start, end, kind = texts[owner[a]], int(at[a]), int(at[b - 1]) + 1, int(kinds[a]) - 1
        if _plausible(text[start:end], kind):
            out[owner[a]].append((start, kind, end))
    return out


def _plausible(span: str, kind: int) -> bool:
    """Whether a span has what its kind can't be without."""
    n = len(re.sub("[^0-9]", "", span))
    return [0 < span.find("@") < len(span) - 1, 4 <= n <= 12 and span.count(".") == 3, 13 <= n <= 19, 7 <= n <= 15][kind]


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_email, n_ip, n_card, n_phone, pattern_spans, spans) for every document.

    Spans are written kind:start:end, in characters with the end exclusive,
    sorted by start and then kind, and joined by commas. The counts and
    ``pattern_spans`` are those of the patterns; ``spans`` also has what the
    tagger adds where no pattern matched. A null text is empty.
    """
    tagger = trained_tagger()

    def written(spans: list[Span]) -> str:
        return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            fixed = [pattern_spans(t) if _TRIGGER.search(t) else [] for t in texts]
            every = [sorted(own + [s for s in more if all(s[2] <= a or b <= s[0] for a, _, b in own)])
                     for own, more in zip(fixed, tagged_spans(texts, tagger))]
            counts = [pa.array([sum(k == kind for _, k, _ in own) for own in fixed], pa.int64()) for kind in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *counts, pa.array(map(written, fixed), pa.string()),
                                              pa.array(map(written, every), pa.string())], [f.name for f in schema.fields])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), *[T.StructField(f"n_{k}", T.LongType()) for k in KINDS],
                           T.StructField("pattern_spans", T.StringType()), T.StructField("spans", T.StringType())])
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)
