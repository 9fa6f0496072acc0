"""Finding benchmark items inside documents, also with changed numbers and names.

Texts become templates: numbers, names and units are replaced by typed
placeholders. Windows of template tokens are hash-joined with those of the
benchmark, and the values behind the placeholders must map consistently from
item to document, so that a re-parameterised question is still found while an
accidental likeness is not. A capitalised word that opens a sentence may be a
name or not, so templates are made both ways. Windows of the lower-cased tokens
themselves are joined as well: they find exact copies of any item, also of short
ones and of those made of numbers and names.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.session import new_work_dir
from candela.sources.tables import read_table

TOKEN = re.compile(r"[0-9]+(?:[.,:/][0-9]+)*|[^\W\d_]+|[.!?\n]")
PLAIN, CAPITAL, NUMBER, STOP = range(4)
#: Words that are a unit when they follow a number.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles g mg kg lb lbs pound pounds ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years dollar dollars cent cents euro euros percent degree degrees mph kph watt watts volt volts".split()
)
#: How a window was made: of templates with sentence openers as words or as names, or of the tokens themselves.
OPENERS_AS_WORDS, OPENERS_AS_NAMES, EXACT = range(3)
HASH_BASE = 0x9E3779B97F4A7C15
FILTER_BITS = 24
CACHED_WORDS = 500_000


def _code(token: str) -> int:
    """A token's 64-bit hash, as a signed number, with its kind in the two lowest bits."""
    low = token.lower()
    if token[0].isalpha():
        kind = CAPITAL if token[0] != low[0] and len(token) > 1 and token[1:] == low[1:] else PLAIN
    elif token[0].isdecimal():
        kind = NUMBER
    else:
        return STOP
    code = (xxhash.xxh64_intdigest(low) & ~3) | kind
    return code - (1 << 64) if code >> 63 else code


class _Codes(dict):
    """Codes of the tokens in each space-separated word; no token holds a space."""

    def __missing__(self, word: str) -> bytes:
        self[word] = codes = array("q", map(_code, TOKEN.findall(word))).tobytes()
        return codes


UNIT_CODES = np.array([_code(u) for u in sorted(UNITS)], dtype=np.int64).view(np.uint64)
NUMBER_SLOT, NAME_SLOT, UNIT_SLOT = (np.uint64(xxhash.xxh64_intdigest(s)) for s in ("<number>", "<name>", "<unit>"))


def template_tokens(text: str | None, codes: dict[str, bytes]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Hashes of a text's lower-cased tokens, and its two templates.

    A template is the hashes of its tokens with the value behind each
    placeholder (0 for plain tokens). Capitalised words are names; those that
    open a sentence are words in the first template and names in the second.
    """
    words = (text or "").replace("\n", " \n ").split(" ")
    own = np.frombuffer(b"".join(map(codes.__getitem__, words)), dtype=np.uint64)
    kind = own & np.uint64(3)
    before = np.concatenate([[np.uint64(STOP)], kind[:-1]]) if len(own) else kind
    capital, number = kind == CAPITAL, kind == NUMBER
    slots = np.where(capital & (before != STOP), NAME_SLOT, np.uint64(0))
    if number.any():
        slots[number] = NUMBER_SLOT
        after = np.flatnonzero(before == NUMBER)
        slots[after[np.isin(own[after], UNIT_CODES)]] = UNIT_SLOT
    kept = kind != STOP
    named = np.where(capital & (slots == 0), NAME_SLOT, slots)[kept]
    own, slots = own[kept] & ~np.uint64(3), slots[kept]
    return own, [(np.where(s > 0, s, own), np.where(s > 0, own, np.uint64(0))) for s in (slots, named)]


def _polynomials(tokens: np.ndarray, width: int) -> np.ndarray:
    """Each window's tokens as the digits of one number, put together from windows of half the width."""
    if width == 1:
        return tokens
    n, half = max(len(tokens) - width + 1, 0), width // 2
    parts = _polynomials(tokens, half)
    joined = parts[:n] * np.uint64(pow(HASH_BASE, half, 1 << 64)) + parts[half : half + n]
    return joined * np.uint64(HASH_BASE) + tokens[width - 1 :] if width % 2 else joined


def window_hashes(tokens: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Hash of the window from each token on, as far as there are ``width`` tokens."""
    hashes = _polynomials(tokens, width) + np.uint64(seed)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def plain_before(values: np.ndarray) -> np.ndarray:
    """Number of plain tokens before each place of a template, its end included."""
    return np.concatenate([[0], np.cumsum(values == 0)])


def half_plain(plain: np.ndarray, width: int) -> np.ndarray:
    """Whether at least half of the tokens are plain, for each window."""
    return plain[width:] - plain[: max(len(plain) - width, 0)] >= (width + 1) // 2


def sparse_starts(plain: np.ndarray, width: int, length: int) -> np.ndarray:
    """Starts of windows of ``length`` that hold the plain tokens which their first ``width`` tokens lack."""
    starts = np.flatnonzero(~half_plain(plain, width))
    starts = starts[starts + length < len(plain)]
    return starts[plain[starts + length] - plain[starts] >= (width + 1) // 2]


def _filter_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places of a hash in the filter."""
    mask = np.uint64((1 << FILTER_BITS) - 1)
    return (hashes & mask).astype(np.int64), (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def text_windows(
    texts: DataFrame, width: int, present: np.ndarray | None = None, short: Sequence[int] = (), wide: Sequence[int] = ()
) -> DataFrame:
    """``(id, form, window, start, length, values)`` for the windows of ``texts`` (``id, text``).

    Exact windows are made of the lower-cased tokens and have no ``values``; a
    text shorter than ``width`` is one such window. Template windows need
    ``width / 2`` plain tokens. Where ``width`` tokens hold fewer, as among
    numbers and names, the window is twice as long, or as long as the text.

    With ``present``, a packed bit filter of wanted hashes, only windows in the
    filter are returned, all of them. Exact windows then also have the lengths
    ``short``, each content once a text, and the longer template windows the
    lengths ``wide``. A window that is the same in both templates comes once.
    """

    def wanted(hashes: np.ndarray) -> np.ndarray:
        if present is None:
            return np.arange(len(hashes))
        a, b = _filter_places(hashes)
        return np.flatnonzero((present[a >> 3] >> (a & 7)) & (present[b >> 3] >> (b & 7)) & 1)

    def template_windows(templates: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple]:
        """Form, length, hashes, starts and values of the wanted windows."""
        first = None
        for form, (template, values) in enumerate(templates):
            plain, hashes = plain_before(values), window_hashes(template, width, 0)
            full = half_plain(plain, width)
            found = [(width, np.flatnonzero(full if first is None else full & (hashes != first)), hashes)]
            if not full.all():
                for length in wide if present is not None else {min(2 * width, len(template))} - {width}:
                    found.append((length, sparse_starts(plain, width, length), window_hashes(template, length, 0)))
            for length, starts, own in found:
                starts = starts[wanted(own[starts])]
                if len(starts):
                    yield form, length, own[starts], starts, [values[s : s + length].view(np.int64) for s in starts]
            first = hashes if present is not None else None

    def exact_windows(own: np.ndarray) -> Iterator[tuple]:
        for length in (width, *short) if present is not None or len(own) >= width else (len(own),) if len(own) else ():
            found = window_hashes(own, length, 1)
            rows = wanted(found)
            if length < width:
                rows = rows[np.unique(found[rows], return_index=True)[1]]
            if len(rows):
                yield EXACT, length, found[rows], rows, [own[:0].view(np.int64)] * len(rows)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _Codes()
        for batch in batches:
            parts = []
            for id_, text in zip(batch["id"], batch["text"]):
                own, templates = template_tokens(text, codes)
                parts += [(id_, *p) for p in (*template_windows(templates), *exact_windows(own))]
            if len(codes) > CACHED_WORDS:
                codes.clear()
            if parts:
                ids, forms, lengths, hashes, starts, slots = zip(*parts)
                sizes = list(map(len, hashes))
                yield pd.DataFrame({
                    "id": np.repeat(ids, sizes), "form": np.repeat(forms, sizes), "window": np.concatenate(hashes).view(np.int64),
                    "start": np.concatenate(starts), "length": np.repeat(lengths, sizes), "values": [v for part in slots for v in part],
                })

    return texts.mapInPandas(windows, "id long, form int, window long, start int, length int, values array<long>")


def _bit_filter(windows: DataFrame) -> np.ndarray:
    """A filter of ``2 ** FILTER_BITS`` bits holding all window hashes; its size does not depend on their number."""
    mask = (1 << FILTER_BITS) - 1
    low = F.col("window").bitwiseAND(F.lit(mask).cast("long"))
    high = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    places = windows.select(F.explode(F.array(low, high)).alias("place")).distinct()
    bytes_ = places.groupBy(F.shiftright("place", 3).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(place & 7 as int))")).alias("bits")
    )
    found = bytes_.toPandas()
    present = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    present[found["byte"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.uint8)
    return present


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int = 8, min_coverage: float = 0.5
) -> DataFrame:
    """``doc_id, item_id, covered_tokens, item_tokens, coverage`` for each item found in a document.

    ``docs`` has ``doc_id, text``; ``benchmark`` has ``item_id, text``. An item
    counts as leaked if exact windows, or template windows with consistent
    placeholder values, cover at least ``min_coverage`` of the tokens that such
    windows can cover. An item with fewer than ``width`` tokens must occur as a
    whole, and one with fewer than ``width / 2`` words beside its numbers and
    names is found only as an exact copy. Texts without words and numbers match nothing. Repeated rows of a document or
    an item give one result row. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text")
    path = new_work_dir(docs.sparkSession, "benchmark_windows")
    text_windows(items, width).write.parquet(path)
    wanted = docs.sparkSession.read.parquet(path)
    lengths = wanted.where(F.col("length") != width).select("length", (F.col("form") == EXACT).alias("exact")).distinct().collect()
    short, wide = ([r.length for r in lengths if r.exact == exact] for exact in (True, False))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    known = text_windows(texts, width, _bit_filter(wanted), short, wide)
    sizes = wanted.groupBy(F.col("id").alias("item_id"), "form").agg(F.max(F.col("start") + F.col("length")).alias("item_tokens"))
    met = known.select(F.col("id").alias("doc_id"), "window", "start", F.col("values").alias("doc_values")).join(
        wanted.select(F.col("id").alias("item_id"), "form", "window", F.col("start").alias("at"), "length", "values").distinct(), "window"
    )
    pair = F.transform(
        F.arrays_zip("values", "doc_values"), lambda v: F.struct(v["values"].alias("item"), v["doc_values"].alias("doc"))
    )
    aligned = met.groupBy("doc_id", "item_id", "form", "length", (F.col("start") - F.col("at")).alias("shift")).agg(
        F.collect_set("at").alias("at"), F.array_distinct(F.flatten(F.collect_set(pair))).alias("slots")
    )
    slots = F.filter("slots", lambda s: s["item"] != 0)
    consistent = F.size(slots) == F.size(F.array_distinct(F.transform(slots, lambda s: s["item"])))
    covered = F.array_distinct(F.flatten(F.transform("at", lambda a: F.sequence(a, a + F.col("length") - 1))))
    found = (
        aligned.where(consistent)
        .select("doc_id", "item_id", "form", F.explode(covered).alias("token"))
        .groupBy("doc_id", "item_id", "form")
        .agg(F.count_distinct("token").alias("covered_tokens"))
        .join(sizes, ["item_id", "form"])
        .withColumn("coverage", F.col("covered_tokens") / F.col("item_tokens"))
        .where(F.col("coverage") >= min_coverage)
    )
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "covered_tokens", "item_tokens")).alias("best"))
    return best.select("doc_id", "item_id", "best.covered_tokens", "best.item_tokens", "best.coverage")


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
