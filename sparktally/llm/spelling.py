"""Spelling variants: each word's commoner neighbour, one edit away.

Two words are near if one inserted, deleted or replaced character turns one
into the other. Near words are found by composing finite-state machines: the
minimal acceptor of the words, a transducer that makes exactly one edit, and
the acceptor again. Both acceptors walk in step until the edit, so the composed
machine accepts exactly the near pairs, each once: the edit always stands at
the first character in which the two words differ.

The work is split by where the machine starts. In a pair of which the shorter
word has ``m`` characters, the edit lies in the first or in the second half of
them. In the first case both words end alike, in the other they begin alike, so
the pair meets among the words that share that half. What is left of these words
goes through the machine. A share that is still large is halved again, until
its words differ in a single place: then only as many exist as there are letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.session import broadcast_if_small, checkpointed

#: Letters of a word: ASCII and Latin-1 from U+00C0.
WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 6, 5
#: How many times as frequent a near word must be to count as the right spelling.
FORM_RATIO = 5
#: Words that go through one machine together.
SHARE_WORDS = 2_000


def words_of_texts(documents: DataFrame) -> DataFrame:
    """``doc_id, word`` for every word of ``documents``, A to Z in lower case; a NULL text has none."""
    word, upper = F.col("word"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # Accented letters keep their case, so lower() serves only words without any.
    low = F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, upper, upper.lower()))
    return documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), 0)).alias("word")).select("doc_id", low.alias("word"))


class Acceptor:
    """The minimal automaton of distinct ascending words, which are known by their rank.

    A state is a number, larger than those of the states it leads to. ``arcs``
    gives, by character, the next state and how many words of this state come before.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.size: list[int] = []
        self._states: dict[tuple, int] = {}
        path: list[tuple[bool, list]] = [(False, [])]
        last = ""
        for word in words:
            same = next((k for k, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
            self._close(path, last, same)
            path += [(False, []) for _ in word[same:]]
            path[-1] = True, path[-1][1]
            last = word
        self._close(path, last, 0)
        self.root = self._state(*path[0])

    def _close(self, path: list, last: str, keep: int) -> None:
        while len(path) > keep + 1:
            state = self._state(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        """The state with this end mark and these arcs; equal ones are one."""
        key = final, *arcs
        if key not in self._states:
            before, placed = int(final), {}
            for sign, state in arcs:
                placed[sign] = state, before
                before += self.size[state]
            self._states[key] = len(self.arcs)
            self.arcs.append(placed)
            self.final.append(final)
            self.size.append(before)
        return self._states[key]

    def _both(self, starts: set[tuple[int, int]]) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """For each pair of states, the two ranks of every word that both accept."""
        arcs, found, open_ = self.arcs, {}, list(starts)
        while open_:
            pair = open_.pop()
            if pair not in found:
                a, b = pair
                steps = [] if a == b else [(*arcs[a][x], *arcs[b][x]) for x in arcs[a].keys() & arcs[b].keys()]
                found[pair] = steps
                open_ += [(c, d) for c, _, d, _ in steps]
        for a, b in sorted(found):
            if a == b:
                found[a, b] = [(k, k) for k in range(self.size[a])]
            else:
                ranks = [(i + p, j + q) for c, i, d, j in found[a, b] for p, q in found[c, d]]
                found[a, b] = [(0, 0), *ranks] if self.final[a] and self.final[b] else ranks
        return found

    def near_pairs(self, at_end: bool = True) -> Iterator[tuple[int, int]]:
        """Ranks of all pairs of words one edit apart, each pair once.

        ``at_end`` false leaves out pairs in which one word only adds a character to the other's end.
        """
        edits, open_ = [], [(self.root, 0)]
        while open_:
            state, rank = open_.pop()
            if self.size[state] < 2:
                continue
            arcs = list(self.arcs[state].items())
            for k, (sign, (a, i)) in enumerate(arcs):
                open_.append((a, rank + i))
                # Replace ``sign`` by a later character.
                edits += [(a, b, rank + i, rank + j) for _, (b, j) in arcs[k + 1 :]]
                # Delete it; the other word goes on with another character, or ends.
                if at_end and self.final[a] and self.final[state]:
                    yield rank + i, rank
                for x in self.arcs[a].keys() & self.arcs[state].keys() - {sign}:
                    (c, p), (d, q) = self.arcs[a][x], self.arcs[state][x]
                    edits.append((c, d, rank + i + p, rank + q))
        both = self._both({(a, b) for a, b, _, _ in edits})
        for a, b, i, j in edits:
            for p, q in both[a, b]:
                yield i + p, j + q


def _shares(words: DataFrame) -> DataFrame:
    """``key, word, n, part, short``: words dealt so that each near pair meets under one key.

    Words of a key have the same characters before and after their ``part``, in
    which the edit lies. ``short`` is the part's length in the shorter word of a
    pair; ``at_end`` says whether the edit may add a character to the part's end.
    """
    shape = F.concat_ws(":", "m", "low", "high", "at_end")
    ends = F.concat(F.left("word", F.col("low")), F.lit(" "), F.right("word", F.col("m") - F.col("high")))
    middle = F.col("low") + F.floor((F.col("high") - F.col("low")) / 2).cast("int")
    sides = F.array(
        F.struct(middle.alias("low"), F.col("high").alias("high"), F.col("at_end").alias("at_end")),
        F.struct(F.col("low").alias("low"), middle.alias("high"), F.lit(False).alias("at_end")),
    )
    # A word may be the shorter or the longer one of a pair, or as long as the other.
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length - 1, length)).alias("m"))
    rows = rows.select("*", F.lit(0).alias("low"), F.col("m").alias("high"), F.lit(True).alias("at_end"))
    while True:
        rows = checkpointed(rows.withColumn("key", F.concat(shape, F.lit(" "), ends)))
        large = rows.where(F.col("high") - F.col("low") > 1).groupBy("key").agg(F.count(F.lit(1)).alias("words"))
        large = checkpointed(large.where(F.col("words") > SHARE_WORDS).select("key"))
        if large.isEmpty():
            break
        large = broadcast_if_small(large)
        halves = rows.join(large, "key", "left_semi").select("word", "n", "m", F.explode(sides).alias("side")).select("word", "n", "m", "side.*")
        rows = rows.join(large, "key", "left_anti").drop("key").unionByName(halves)
    part = F.substring("word", F.col("low") + 1, length - F.col("low") - F.col("m") + F.col("high"))
    return rows.select("key", "word", "n", part.alias("part"), (F.col("high") - F.col("low")).alias("short"), "at_end")


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of a share: how many near words it has there, and the best of them."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for _, share in groupby(rows, key=lambda row: row[0]):
        _, words, counts, parts, short, at_end = zip(*share, strict=True)
        if len(words) < 2 or min(map(len, parts)) > short[0]:
            continue
        near, best = [0] * len(words), [None] * len(words)
        for pair in Acceptor(list(parts)).near_pairs(at_end[0]):
            # Two of the longer words meet again where they count as the shorter ones.
            if min(len(parts[k]) for k in pair) > short[0]:
                continue
            for a, b in (pair, pair[::-1]):
                near[a] += 1
                offer = -counts[b], words[b]
                best[a] = offer if best[a] is None else min(best[a], offer)
        found = [k for k, n in enumerate(near) if n]
        if found:
            yield pa.record_batch({
                "word": pa.array([words[k] for k in found]), "near": pa.array([near[k] for k in found], pa.int64()),
                "form_n": pa.array([-best[k][0] for k in found], pa.int64()), "form": pa.array([best[k][1] for k in found]),
            })


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best_n, best``: how many near words each word has, and the commonest one.

    ``words`` holds distinct words and their counts ``n``. Of equally common
    near words, the first in code-point order is the best. Words without near
    words have no row.
    """
    shares = _shares(words).repartition("key").sortWithinPartitions("key", "part")
    found = shares.mapInArrow(_near, "word string, near bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    near = found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    return near.select("word", "n_near", (-F.col("best.order")).alias("best_n"), F.col("best.form").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms that starts at each word ends."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        # Each round doubles the steps taken; a form is several times as common, so chains are short.
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = checkpointed(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every common ``word`` of ``occurrences``.

    Words of at least ``MIN_LENGTH`` characters that occur ``MIN_COUNT`` times or
    more take part; NULL words do not. ``form`` is the commonest near word if it is at
    least ``FORM_RATIO`` times as common as the word, else NULL, as is ``form_n``, its
    count. ``root`` follows forms to the last one, and is the word itself without a
    form. An empty table gives no rows.
    """
    long = occurrences.where(F.length("word") >= MIN_LENGTH)
    words = checkpointed(long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT))
    known = words.join(near_words(words), "word", "left")
    right = F.col("best_n") >= FORM_RATIO * F.col("n")
    known = checkpointed(known.select(
        "word", F.when(right, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(right, F.col("best_n")).alias("form_n")
    ))
    roots = _roots(known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
