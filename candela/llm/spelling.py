"""Spelling variants grouped by a trie of letter counts.

Words are arranged by length and then by how often each letter group occurs in
them. A word with one letter inserted, deleted or replaced has at most one
letter too many in one group and one too few in another, so a depth-first
search of the trie that may spend one surplus and one deficit reaches every
variant. The words in the leaves it reaches are then compared letter by letter.

The upper levels of the trie deal the words to tasks: each node at that depth
is a group, visited by the words of other nodes that can reach it.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.session import new_work_dir

#: Each frequent letter is a group of its own; the others make up the rest of the length.
LETTERS = "etaionrshdlu"
NODE_WORDS = 20_000
LEAF_WORDS = 16
COMPARED_LETTERS = 4_000_000


def _compare(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Which rows of two letter matrices differ by exactly one edit; the first may have one column more."""
    if longer.shape[1] == shorter.shape[1]:
        return (longer != shorter).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(longer[:, :-1] == shorter, axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((longer[:, 1:] == shorter)[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= shorter.shape[1]


def _letters(words: pd.Series) -> np.ndarray:
    """Words of one length as a matrix of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), -1)


def _counts(letters: np.ndarray) -> np.ndarray:
    return np.stack([(letters == ord(c)).sum(axis=1) for c in LETTERS], axis=1)


def near_words(members: pd.Series, visitors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(visitor, member)`` of the pairs that are one edit apart.

    All members have one length; all visitors have that length, or all have
    one letter more. Each level of the trie is a run of the sorted counts.
    """
    inside, outside = _letters(members), _letters(visitors)
    counts, wanted = _counts(inside), _counts(outside)
    order = np.lexsort(counts.T[::-1])
    counts = counts[order]
    longer = outside.shape[1] > inside.shape[1]
    step = max(1, COMPARED_LETTERS // outside.shape[1])
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def leaf(lo: int, hi: int, who: np.ndarray) -> None:
        per = max(1, step // (hi - lo))
        for at in range(0, len(who), per):
            a = np.repeat(who[at : at + per], hi - lo)
            b = np.tile(order[lo:hi], len(a) // (hi - lo))
            near = _compare(outside[a], inside[b])
            found.append((a[near], b[near]))

    def descend(lo: int, hi: int, level: int, who: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> None:
        if not len(who):
            return
        if level == len(LETTERS):
            for at in range(lo, hi, step):
                leaf(at, min(hi, at + step), who)
            return
        if hi - lo <= LEAF_WORDS:
            return leaf(lo, hi, who)
        column = counts[lo:hi, level]
        for count in np.unique(column):
            start, end = lo + np.searchsorted(column, [count, count + 1])
            extra = wanted[who, level] - count
            kept = (extra <= surplus) & (-extra <= deficit)
            extra = extra[kept]
            descend(start, end, level + 1, who[kept], surplus[kept] - (extra > 0), deficit[kept] - (extra < 0))

    everyone = np.arange(len(visitors))
    descend(0, len(members), 0, everyone, np.ones_like(everyone), np.full_like(everyone, 0 if longer else 1))
    return tuple(map(np.concatenate, zip(*found))) if found else (everyone[:0], everyone[:0])


def _node_links(part: pd.DataFrame) -> pd.DataFrame:
    """How many near words each word of a node's group has there, and the most frequent of them."""
    at_home = part["home"].to_numpy(dtype=bool)
    words, n = part["word"], part["n"].to_numpy()
    size = words.str.len().to_numpy()
    members = np.flatnonzero(at_home)
    links = []
    if len(members):
        length = size[members[0]]
        for visitors in (members, np.flatnonzero(~at_home & (size == length)), np.flatnonzero(~at_home & (size > length))):
            if len(visitors):
                a, b = near_words(words.iloc[members], words.iloc[visitors])
                links.append((visitors[a], members[b]))
                if visitors is not members:
                    links.append((members[b], visitors[a]))
    a, b = map(np.concatenate, zip(*links)) if links else (members, members)
    place = np.argsort(np.argsort(words.to_numpy(dtype=object)))
    order = np.lexsort((place[b], -n[b], a))
    a, b = a[order], b[order]
    own, first, times = np.unique(a, return_index=True, return_counts=True)
    best = b[first]
    return pd.DataFrame({"word": words.iloc[own].to_numpy(), "near": times, "best_n": n[best], "best": words.iloc[best].to_numpy()})


def _visits(depth: int) -> Column:
    """The nodes at ``depth`` that a word's search enters: its own, and those where it can find more.

    Pairs of one length are looked for in the greater of their two nodes only.
    """
    size = F.length("word")
    own = [size - F.length(F.translate("word", c, "")) for c in LETTERS[:depth]]

    def node(length: Column, counts: list[Column], home: bool) -> Column:
        return F.struct(F.array(length, *counts).alias("node"), F.lit(home).alias("home"))

    def moved(*changes: tuple[int, int]) -> list[Column]:
        return [c + sum(by for at, by in changes if at == i) for i, c in enumerate(own)]

    greater = [moved((i, 1)) for i in range(depth)]
    greater += [moved((i, 1), (j, -1)) for i, j in permutations(range(depth), 2) if i < j]
    shorter = [own, *[moved((i, -1)) for i in range(depth)]]
    return F.array(node(size, own, True), *[node(size, c, False) for c in greater], *[node(size - 1, c, False) for c in shorter])


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each frequent word of ``words`` (``word, n``).

    Repeated words are added up; null words and words with fewer than
    ``min_length`` letters or ``min_count`` occurrences take no part. Two words
    are near if one inserted, deleted or replaced letter turns one into the
    other. ``form`` is the most frequent near word, the smallest of equals, if
    it occurs ``ratio`` times as often as the word itself; ``root`` is where
    following forms ends. An empty table gives no rows; other columns are
    ignored.

    The trie is cut at the depth where no node holds more than about
    ``NODE_WORDS`` words, so the groups stay small as the vocabulary grows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms never lead back")
    spark = words.sparkSession
    work = new_work_dir(spark, "spelling")
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    counted.where(F.col("n") >= min_count).write.parquet(f"{work}/words")
    known = spark.read.parquet(f"{work}/words")

    for depth in range(len(LETTERS) + 1):
        visits = known.select("word", "n", F.explode(_visits(depth)).alias("v")).select("word", "n", "v.*")
        largest = visits.where("home").groupBy("node").count().agg(F.max("count")).first()[0]
        if (largest or 0) <= NODE_WORDS:
            break
    real = F.forall("node", lambda c: c >= 0)
    links = visits.where(real).groupBy("node").applyInPandas(
        lambda part: _node_links(part), "word string, near long, best_n long, best string"
    )
    best = links.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct(-F.col("best_n"), "best")).alias("b"))
    form_n = -F.col("b.col1")
    formed = known.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form_n >= ratio * F.col("n"), F.struct(F.col("b.best").alias("form"), form_n.alias("form_n"))).alias("f"),
    )
    formed.select("word", "f.form", "n", "n_near", "f.form_n").write.parquet(f"{work}/forms")
    forms = spark.read.parquet(f"{work}/forms")

    # Each step doubles the distance followed; counts at least double from form to form, so few are needed.
    roots, step = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        roots.write.parquet(f"{work}/roots{step}")
        roots = spark.read.parquet(f"{work}/roots{step}")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots, step = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), step + 1
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
