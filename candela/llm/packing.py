"""Packing tokenised documents into fixed-size training sequences.

Large items are matched first: a sequence holds at most two documents above a
third of its capacity, each paired greedily with the largest partner that
fits. Smaller documents then go, largest first, where they leave the smallest
gap. The plan is made on counts per length, so its size depends on the
capacity and not on the number of documents; every piece then finds its own
place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candela.session import new_work_dir
from candela.sources.tables import read_table

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 300_000
#: Letters before this one are lower-cased and composed alike everywhere.
LATIN_END = "\u0250"
#: Pieces that share a length are ranked in this many groups, or more for large inputs.
RANK_GROUPS = 64
ROWS_PER_GROUP = 100_000


class _ByteLetters(dict):
    """Translation of letters into the signs that a byte-level vocabulary writes for their bytes."""

    def __init__(self, tokenizer: Tokenizer):
        self.pre_tokenizer = tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = signs = self.pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
        return signs


class _WordIds(dict):
    """Ids of space-separated words, as little-endian unsigned 32-bit numbers.

    A word of plain Latin letters is one unit of the vocabulary's merges, so it
    skips the tokenizer's normalising and splitting; a full stop or comma after
    it is a token of its own. All other words go through the whole tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model, self.letters = tokenizer, tokenizer.model, _ByteLetters(tokenizer)

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and max(word) < LATIN_END:
            low = word.lower()
            if low != word:
                ids = self[low] if low.isalpha() else self._whole(word)
            else:
                signs = word if word.isascii() else word.translate(self.letters)
                ids = array("I", [t.id for t in self.model.tokenize(signs)]).tobytes()
        elif word[-1:] in (".", ",") and word[:-1].isalpha():
            ids = self[word[:-1]] + self._whole(word[-1])
        else:
            ids = self._whole(word)
        self[word] = ids
        return ids

    def _whole(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()


class WordTokens:
    """Token ids of whole texts, put together from a bounded cache of words.

    The tokenizer drops white space and never joins text across it, so the ids
    of a text are those of its words in a row.
    """

    def __init__(self, tokenizer_path: str):
        self.words = _WordIds(Tokenizer.from_file(tokenizer_path))

    def encode(self, text: str) -> bytes:
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut into pieces of at most ``capacity`` ids.

    Columns: ``doc_id, piece, start, length, ids_crc32``. A null or empty text
    is one piece that holds ``end_id`` alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = WordTokens(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokens.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, PIECE_SCHEMA)


class PackingPlan:
    """Places for counted lengths.

    ``slots[length]`` lists ``(first rank, items per sequence, first sequence,
    offset)``; items from that rank on fill the sequences in order.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.slots: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        self._ranks: dict[int, int] = defaultdict(int)
        self._open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, how many)
        self._gaps: list[int] = []
        self._match_large({k: n for k, n in counts.items() if 3 * k > capacity})
        for length in sorted((k for k in counts if 3 * k <= capacity), reverse=True):
            self._best_fit(length, counts[length])

    def _place(self, length: int, items: int, per: int, first: int, offset: int) -> None:
        self.slots[length].append((self._ranks[length], per, first, offset))
        self._ranks[length] += items

    def _leave(self, gap: int, first: int, n: int) -> None:
        if gap and n:
            if not self._open[gap]:
                insort(self._gaps, gap)
            self._open[gap].append((first, n))

    def _match_large(self, left: dict[int, int]) -> None:
        lengths = sorted(left)
        while lengths:
            long = lengths[-1]
            at = bisect_left(lengths, self.capacity - long + 1) - 1
            mate = lengths[at] if at >= 0 else 0
            if mate == long and left[long] == 1:
                mate = lengths[at - 1] if at else 0
            n = left[long] // 2 if mate == long else min(left[long], left[mate]) if mate else left[long]
            self._place(long, n, 1, self.sequences, 0)
            left[long] -= n
            if mate:
                self._place(mate, n, 1, self.sequences, long)
                left[mate] -= n
            self._leave(self.capacity - long - mate, self.sequences, n)
            self.sequences += n
            lengths = [k for k in lengths if left[k]]

    def _best_fit(self, length: int, items: int) -> None:
        while items:
            at = bisect_left(self._gaps, length)
            if at < len(self._gaps):
                gap = self._gaps[at]
                first, n = self._open[gap].pop()
                if not self._open[gap]:
                    self._gaps.pop(at)
            else:
                gap, first, n = self.capacity, self.sequences, -(-items // (self.capacity // length))
                self.sequences += n
            per = min(gap // length, items)
            full = min(n, items // per)
            self._place(length, full * per, per, first, self.capacity - gap)
            items -= full * per
            self._leave(gap - per * length, first, full)
            self._leave(gap, first + full, n - full)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces.

    ``pieces`` is read several times. Ranks are counted within hashed groups
    of each length, so a length that most pieces share is spread over tasks.
    """
    groups = RANK_GROUPS * max(1, -(-pieces.count() // (RANK_GROUPS * ROWS_PER_GROUP)))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "group").agg(F.count("*").alias("n"))
    before = sizes.select("length", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = {k: np.array(v, dtype=np.int64) for k, v in PackingPlan(counts, capacity).slots.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        found = np.zeros((len(lengths), 2), dtype=np.int64)
        for length, rows in lengths.groupby(lengths.to_numpy()).indices.items():
            own, rank = slots[length], ranks.to_numpy()[rows]
            first, per, sequence, offset = own[np.searchsorted(own[:, 0], rank, side="right") - 1].T
            found[rows, 0] = sequence + (rank - first) // per
            found[rows, 1] = offset + (rank - first) % per * length
        return pd.DataFrame(found, columns=["sequence_id", "offset"])

    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("rank", F.row_number().over(within) - 1).join(before, ["length", "group"])
    placed = ranked.withColumn("place", place("length", F.col("rank") + F.col("before")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Tokenise and pack every row of ``docs``; one result row per piece.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Only documents longer than ``capacity`` are cut. Null and empty texts are
    packed as the end token alone; rows that repeat a document are packed each.
    No documents give no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "pieces")
    tokenize_pieces(docs, tokenizer_path, capacity).write.parquet(path)
    return pack_pieces(spark.read.parquet(path), capacity)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, TOKENIZER_FILE))
