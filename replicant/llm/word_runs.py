"""Stretches of text that repeat a phrase over and over, found as runs of words.

A run is a stretch of words with a period: words that far apart are the same,
and no neighbouring word goes on with it.  Every run starts some copy of its
phrase with a Lyndon word, the least of the phrase's rotations, under one of
the two orders of the words.  So the longest Lyndon word at every position is
found under both orders, as the first phase of Baier's suffix sorting finds it:
positions are grouped by what they start with, and the highest group's words
are joined to what stands before them.  Each such word is then extended to both
sides for as long as the words keep its period.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replicant.llm.blocks import map_texts

# A run holds its phrase so many times, and so many words, at least.
COPIES, SHORTEST = 4, 6
RUN = "struct<start:long,length:long,period:long>"


def lyndon_lengths(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position."""
    count = len(letters)
    lengths = [0] * count
    # Neighbours among the positions whose word may still grow; a word reaches up to the right one.
    left, right = list(range(-1, count - 1)), list(range(1, count + 1))
    # Groups of positions that start with the same word, in order of these words.
    rank = {letter: group for group, letter in enumerate(sorted(set(letters)))}
    group = [rank[letter] for letter in letters]
    members: list[list[int]] = [[] for _ in rank]
    for position, own in enumerate(group):
        members[own].append(position)
    lower, upper = list(range(-1, len(rank) - 1)), list(range(1, len(rank) + 1))
    top = len(rank) - 1
    while top >= 0:
        joined: dict[int, dict[int, list[int]]] = {}
        for first in members[top]:
            before = left[first]
            if group[first] != top or before >= 0 and group[before] == top:
                continue
            # A row of equal words is joined, as a whole, to the lower word before it.
            copies, at = 0, first
            while at < count and group[at] == top:
                lengths[at] = right[at] - at
                copies, at = copies + 1, right[at]
            if at < count:
                left[at] = before
            if before >= 0:
                right[before] = at
                joined.setdefault(group[before], {}).setdefault(copies, []).append(before)
        # Longer words stand above those that they start with, the ones with more copies higher.
        for below, rows in joined.items():
            for copies in sorted(rows):
                new, above = len(members), upper[below]
                members.append(rows[copies])
                lower.append(below)
                upper.append(above)
                lower[above], upper[below] = new, new
                for position in rows[copies]:
                    group[position] = new
                below = new
        top = lower[top]
    return lengths


def agreement(words: np.ndarray, a: int, b: int) -> int:
    """Number of words from a on that equal those from b on, where a < b."""
    done, step = 0, 32
    while True:
        later = words[b + done : b + done + step]
        differing = np.flatnonzero(words[a + done : a + done + len(later)] != later)
        if len(differing):
            return done + int(differing[0])
        done += len(later)
        if len(later) < step:
            return done
        step *= 2


def repetitive_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches that hold all runs: every three words in a row inside a run occur three times in the text, at least."""
    if len(words) < SHORTEST:
        return []
    # Triples that are mixed up only make a stretch longer.
    odd = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
    triples = words[:-2] * odd[0] + words[1:-1] * odd[1] + words[2:] * odd[2]
    order = np.argsort(triples)
    ordered = triples[order]
    again = np.zeros(len(triples), bool)
    thrice = np.flatnonzero(ordered[2:] == ordered[:-2])
    for shift in range(3):
        again[order[thrice + shift]] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]]).astype(np.int8)))
    return [(start, stop + 2) for start, stop in edges.reshape(-1, 2).tolist() if stop + 2 - start >= SHORTEST]


def word_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start, then period; words are given as numbers."""
    words = words.astype(np.uint64)
    backwards, count, found = words[::-1], len(words), set()
    for start, stop in repetitive_stretches(words):
        letters = words[start:stop].tolist()
        for order in (letters, [-letter for letter in letters]):
            reached: dict[int, int] = {}  # where the last repetition of a period ends
            for at, period in enumerate(lyndon_lengths(order)):
                # The first copy that starts inside a run is followed by another one.
                if at + 2 * period > len(letters) or letters[at] != letters[at + period] or at + start + period <= reached.get(period, 0):
                    continue
                if letters[at : at + period] == letters[at + period : at + 2 * period]:
                    place = at + start
                    end = place + period + agreement(words, place, place + period)
                    first = place - agreement(backwards, count - place - period, count - place)
                    reached[period] = end
                    if end - first >= max(SHORTEST, COPIES * period):
                        found.add((first, end - first, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def split_runs(text: bytes) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text, and its words with one copy of each run's phrase left, joined by single spaces."""
    words = text.split()
    numbers: dict[bytes, int] = {word: number for number, word in enumerate(set(words))}
    runs = word_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return runs, b" ".join(words)


def repeated_phrases(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The kept columns, `runs` (start, length and period in words) and `collapsed`, the text with repeats of each phrase left out.

    Words are what white space of ASCII separates.  A null or empty text has
    no runs and collapses to an empty one.  Rows are independent, so repeated
    rows repeat and an empty table gives none; input columns `runs` and
    `collapsed` are replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [split_runs(value or b"") for value in texts.cast(pa.binary()).to_pylist()]
        ends = np.cumsum([0, *(len(runs) for runs, _ in found)]).astype(np.int32)
        numbers = np.array([run for runs, _ in found for run in runs], np.int64).reshape(-1, 3)
        runs = pa.StructArray.from_arrays([pa.array(numbers[:, i]) for i in range(3)], ["start", "length", "period"])
        return [pa.ListArray.from_arrays(pa.array(ends), runs), pa.array([text for _, text in found], pa.binary()).cast(pa.string())]

    return map_texts(docs, f"runs array<{RUN}>, collapsed string", compute, keep, text)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = repeated_phrases(docs)
    # The longest, then the one that starts first, then the one of the smallest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    length, period = best["length"], -best["period"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-best["start"]).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
