"""Personal data in texts: exact patterns and a semi-Markov conditional random field.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are
found by pattern. Other notations ("name [at] host.org", "(787) 555-0110") are
found by a semi-Markov CRF: whole candidate segments are scored by features of
the span as a whole, and dynamic programming over entities of bounded length
chooses boundaries and types together, around the pattern matches, which stay.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _octet(part: str) -> bool:
    short = part.lstrip("0")
    return len(short) <= 3 and int(short or 0) <= 255


def _emails(text: str) -> Iterator[Span]:
    """Matches found outwards from each @ sign, which takes linear time on any text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end(), "email"
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data as ``(start, end, kind)``, by start and then kind."""
    found = list(_emails(text))
    for m in IP.finditer(text):
        if all(map(_octet, m[0].split("."))):
            found.append((m.start(), m.end(), "ip"))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), m.end(), "card"))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# --- the segment model -------------------------------------------------------

MAX_TOKENS = 24
TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|\s+|[^A-Za-z0-9\s]")
#: Every candidate segment holds an at sign, spelled out or not, four short numbers or nine digits without letters between.
TRIGGER = re.compile(r"@|[\[(]\s?at\s?[\])]|[0-9](?:[\W_]*+[0-9]){8,}|[0-9]{1,3}(?:[ .()\[\]]++[0-9]{1,3}){3}", re.I)
#: As many tokens as a segment can have, read in either direction.
REACH = re.compile(rf"(?:[A-Za-z]++|[0-9]++|\s++|[^A-Za-z0-9\s]){{0,{MAX_TOKENS}}}")
LETTER = re.compile(r"[^\W0-9_]")
AT = re.compile(r"\s?(?:@|[\[(]\s?at\s?[\])])\s?", re.I)
DOT = re.compile(r"\s\.\s|\.|\s?[\[(]\s?(?:dot|\.)\s?[\])]\s?", re.I)
Segment = tuple[int, int, str, tuple[str, ...]]


def _features(text: str, start: int, end: int) -> dict[str, tuple[str, ...]]:
    """The kinds a span can have, each with the features of the whole span; the model chooses among them."""
    span = text[start:end]
    digits = re.findall("[0-9]+", span)
    n = sum(map(len, digits))
    kinds: dict[str, list[str]] = {}
    if AT.search(span):
        name, _, host = AT.sub("@", span).partition("@")
        host = DOT.sub(".", host)
        if not re.fullmatch(r"[A-Za-z0-9._%+-]+", name) or not re.fullmatch(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", host):
            return {}
        kinds["email"] = ["letter end" if host.rsplit(".", 1)[1].isalpha() else "digit end", f"host parts {min(host.count('.'), 4)}"]
    elif n < 4 or LETTER.search(span):
        return {}
    else:
        shape = "-".join(str(len(d)) for d in digits)
        if len(digits) == 4 and max(map(len, digits)) <= 3 and re.fullmatch(r"[0-9.\[\]() ]+", span) and DOT.sub(".", span).count(".") == 3:
            kinds["ip"] = ["octets" if all(map(_octet, digits)) else "no octets"]
        if 12 <= n:
            kinds["card"] = ["luhn" if passes_luhn("".join(digits)) else "no luhn", f"groups {shape}"]
        if 9 <= n <= 15:
            opens = span[0] if not span[0].isdigit() else "00" if span.startswith("00") else "digit"
            kinds["phone"] = [f"opens {opens}", f"joined by {''.join(sorted(set(re.sub('[0-9]', '', span))))}"]
            kinds["phone"].append(f"{len(digits)} groups, {opens}" if n > 11 else f"groups {shape}")
    sides = ["bias"]
    for side, c in (("before", text[start - 1 : start]), ("after", text[end : end + 1])):
        sides.append(f"{side} {'letter' if c.isalpha() else 'digit' if c.isdigit() else 'space' if not c or c.isspace() else 'sign'}")
    return {kind: tuple(f"{kind} {f}" for f in (*own, *sides)) for kind, own in kinds.items()}


def _segments(text: str, tokens: list[re.Match]) -> list[list[Segment]]:
    """Candidate segments by the number of the token after their last."""
    ending: list[list[Segment]] = [[] for _ in range(len(tokens) + 1)]
    for i, first in enumerate(tokens):
        if first[0].isspace() or first[0] in ".,;:-)]/":
            continue
        for j in range(i + 1, min(i + MAX_TOKENS, len(tokens)) + 1):
            if tokens[j - 1][0].isalnum():
                ending[j] += [(i, j, *found) for found in _features(text, first.start(), tokens[j - 1].end()).items()]
    return ending


class SegmentModel:
    """Weights of span features; a token outside all entities scores zero."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def score(self, segment: Segment) -> float:
        return sum(self.weights.get(f, 0.0) for f in segment[3])

    def decode(self, text: str, start: int = 0, end: int | None = None) -> list[Span]:
        """The best segmentation of a short text, or of a stretch of a text."""
        tokens = list(TOKEN.finditer(text, start, len(text) if end is None else end))
        best: list[tuple[float, Segment | None]] = [(0.0, None)]
        for j, segments in enumerate(_segments(text, tokens)[1:], 1):
            outside = (best[j - 1][0], None)
            best.append(max([outside, *((best[s[0]][0] + self.score(s), s) for s in segments)], key=lambda b: b[0]))
        found, at = [], len(tokens)
        while at:
            segment = best[at][1]
            if segment:
                found.append((tokens[segment[0]].start(), tokens[at - 1].end(), segment[2]))
            at = segment[0] if segment else at - 1
        return found[::-1]

    def gradient(self, text: str, gold: set[Span]) -> dict[str, float]:
        """Of the log-likelihood of the true segmentation, by the forward-backward recursions over segments."""
        tokens = list(TOKEN.finditer(text))
        ending = _segments(text, tokens)
        scored = [(s, self.score(s)) for segments in ending for s in segments]
        n = len(tokens)
        forward, backward = [0.0] * (n + 1), [0.0] * (n + 1)
        by_end, by_start = defaultdict(list), defaultdict(list)
        for s, w in scored:
            by_end[s[1]].append((s[0], w))
            by_start[s[0]].append((s[1], w))
        for j in range(1, n + 1):
            forward[j] = _log_sum([forward[j - 1], *(forward[i] + w for i, w in by_end[j])])
        for i in range(n - 1, -1, -1):
            backward[i] = _log_sum([backward[i + 1], *(backward[j] + w for j, w in by_start[i])])
        slope: dict[str, float] = defaultdict(float)
        for s, w in scored:
            true = (tokens[s[0]].start(), tokens[s[1] - 1].end(), s[2]) in gold
            change = true - math.exp(forward[s[0]] + w + backward[s[1]] - forward[n])
            for f in s[3]:
                slope[f] += change
        return slope


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def notation_examples(n: int, seed: int) -> list[tuple[str, set[Span]]]:
    """Made-up sentences with personal data in loose notations, and with numbers that are none."""
    rng = random.Random(seed)
    digits = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    word = lambda: "".join(rng.choice("abcdefghilmnoprstuv") for _ in range(rng.randint(2, 9)))

    def card() -> str:
        head = str(rng.randint(3, 6)) + digits(14)
        return next(head + d for d in "0123456789" if passes_luhn(head + d))

    def email() -> str:
        at, dot = rng.choice([(" [at] ", "."), ("[at]", "[dot]"), (" (at) ", " (dot) "), (" @ ", "."), ("(at)", ".")])
        return f"{word()}{rng.choice(['.', '_', ''])}{word()}{at}{word()}{dot}{rng.choice(['com', 'org', 'net', 'de'])}"

    def ip() -> str:
        return rng.choice(["[.]", " . ", "(.)"]).join(str(rng.randint(0, 255)) for _ in range(4))

    def grouped_card() -> str:
        c = card()
        return rng.choice([".", "/", "  "]).join(c[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = f"{rng.randint(2, 9)}{digits(2)}", digits(3), digits(4)
        return rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}"])

    def foreign_phone() -> str:
        country, area = f"00{rng.randint(20, 99)}", f"{rng.randint(2, 9)}{digits(rng.randint(1, 2))}"
        sign = rng.choice(" -")
        return sign.join([country, rng.choice([f"({area})", area]), digits(rng.randint(3, 4)), digits(4)])

    none = [
        lambda: f"20{digits(2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)} {rng.randint(10, 23)}:{rng.randint(10, 59)}",
        lambda: digits(rng.randint(7, 20)),
        lambda: f"{digits(3)}-{rng.randint(0, 9)}-{digits(5)}-{digits(3)}-{rng.randint(0, 9)}",
        lambda: f"{rng.randint(1, 9)}.{digits(1)}.{digits(2)}",
        lambda: f"{rng.randint(300, 999)}[.]{rng.randint(300, 999)}[.]{digits(2)}[.]{digits(3)}",
        lambda: " ".join(digits(rng.randint(1, 5)) for _ in range(rng.randint(3, 7))),
        lambda: f"{word()} @ {word()}",
        lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32)),
    ]
    made = []
    for _ in range(n):
        kind, make = rng.choice([("email", email), ("ip", ip), ("card", grouped_card), ("phone", phone), ("phone", foreign_phone), *[("", f) for f in none]])
        before, own, after = f"{word()} {word()}{rng.choice([' ', ': ', ' '])}", make(), rng.choice([" ", ". ", ", ", ""])
        text = f"{before}{own}{after}{word() if after else ''}"
        made.append((text, {(len(before), len(before) + len(own), kind)} if kind else set()))
    return made


@lru_cache(maxsize=4)
def train_segment_model(examples: int = 600, rounds: int = 4, rate: float = 0.5, seed: int = 11) -> SegmentModel:
    """Fit the segment weights on made-up examples of notations; takes about a second and needs no data."""
    model, squares = SegmentModel(defaultdict(float)), defaultdict(lambda: 1e-6)
    for _ in range(rounds):
        for text, gold in notation_examples(examples, seed):
            for feature, slope in model.gradient(text, gold).items():
                slope -= 0.002 * model.weights[feature]
                squares[feature] += slope * slope
                model.weights[feature] += rate * slope / math.sqrt(squares[feature])
    return SegmentModel(dict(model.weights))


def _stretches(text: str, base: list[Span]) -> list[tuple[int, int]]:
    """Stretches between the pattern matches that hold every candidate segment there."""
    found: list[tuple[int, int]] = []
    low = 0
    for high, after, _ in [*base, (len(text), len(text), "")]:
        done = low
        for m in TRIGGER.finditer(text, low, high):
            start = m.start() - REACH.match(text[done : m.start()][::-1]).end() if m.start() > done else done
            if start == done > low:
                start, _ = found.pop()
            done = max(done, REACH.match(text, m.end(), high).end())
            found.append((start, done))
        low = max(low, after)
    return found


def personal_spans(text: str, model: SegmentModel) -> tuple[list[Span], list[Span]]:
    """Pattern matches, and these together with what the model finds between them."""
    base = pattern_spans(text)
    added = [span for start, end in _stretches(text, base) for span in model.decode(text, start, end)]
    return base, sorted([*base, *added], key=lambda s: (s[0], KINDS.index(s[2])))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def personal_data_column(text: Column, model: SegmentModel) -> Column:
    """Struct of a count per kind of pattern match, these matches, and all spans, as ``kind:start:end`` lists."""
    schema = ", ".join([*(f"n_{kind} long" for kind in KINDS), "base string", "spans string"])

    @F.pandas_udf(schema)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            base, spans = personal_spans(t or "", model)
            rows.append((*(sum(s[2] == kind for s in base) for kind in KINDS), _joined(base), _joined(spans)))
        return pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base", "spans"])

    return find(text)


def redact_column(text: Column, model: SegmentModel) -> Column:
    """The text with each span replaced by its kind in angle brackets; null stays null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def one(t: str | None) -> str | None:
            done, parts = 0, []
            for start, end, kind in personal_spans(t or "", model)[1]:
                if start >= done:
                    parts += [t[done:start], f"<{kind}>"]
                done = max(done, end)
            return "".join([*parts, t[done:]]) if parts else t

        return texts.map(one, na_action="ignore")

    return redact(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``docs`` (``doc_id, text``).

    Columns: ``doc_id``, a count of pattern matches per kind, ``base_sha256``
    (digest of the list of pattern matches) and ``spans`` (all spans). Offsets
    are code points, ends exclusive. Null and empty texts have no spans;
    repeated rows are searched each; other columns are ignored.
    """
    found = docs.select("doc_id", personal_data_column(F.col("text"), train_segment_model()).alias("f"))
    counts = [F.col(f"f.n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("f.base", 256).alias("base_sha256"), "f.spans")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))
