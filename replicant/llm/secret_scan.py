"""Finds credentials in texts by their form and by their randomness.

Three forms are secrets wherever they stand: assignments to a telling name,
access keys and long hexadecimal strings.  Any other unbroken string that is
long enough to be told from text is tested.  Its encoding is the narrowest alphabet that holds it.  A battery asks
whether it could be uniformly random in that encoding: a chi-squared test of
its symbols, a runs test and a test of serial correlation.  Strings that pass
are weighed against ordinary text, which yields a p-value that shrinks with
length, and the Benjamini-Hochberg rule bounds the share of false finds among
the strings of a document.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replicant.llm.blocks import map_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# Random letters and digits weigh about exp(-0.9) a character against text, so 8 are the fewest that usually get below FALSE_FINDS.
UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{8,}")
KINDS = ("assign", "access", "hex", "random")

LOWER = "abcdefghijklmnopqrstuvwxyz"
DIGITS = "0123456789"
ENCODINGS = [
    DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, LOWER.upper(), LOWER.upper() + "234567", DIGITS + LOWER,
    DIGITS + LOWER.upper(), LOWER + LOWER.upper(), DIGITS + LOWER + LOWER.upper(), DIGITS + LOWER + LOWER.upper() + "+/_-",
]
# Letters from the most to the least frequent in European text, and their share of it in percent.
BY_USE = "etaoinsrhldcumfpgwybvkxjqz"
SHARES = [12.0, 9.1, 8.1, 7.7, 7.3, 7.0, 6.3, 6.0, 5.9, 4.0, 4.3, 2.7, 2.9, 2.6, 2.3, 1.8, 2.0, 2.1, 2.1, 1.5, 1.1, 0.7, 0.2, 0.1, 0.1, 0.1]
# Rough log-frequency of a character in unbroken strings of ordinary text, which orders the symbols of an encoding.
TEXT = {c: math.log(0.9 * share / 100) for c, share in zip(BY_USE, SHARES, strict=True)}
TEXT |= {c.upper(): math.log(0.1 * math.exp(p)) for c, p in list(TEXT.items())} | {c: math.log(0.01) for c in DIGITS + "+/_-"}
# Ordinary text keeps to its kind of character: small letter, capital, further capital, digit or sign.  Chances of the next
# kind, by the last one, are rounded from licence texts and program sources, with room for what those lack.
SMALL, CAPITAL, CAPITALS, DIGIT, SIGN = range(5)
KIND = dict.fromkeys(LOWER, SMALL) | dict.fromkeys(LOWER.upper(), CAPITAL) | dict.fromkeys(DIGITS, DIGIT) | dict.fromkeys("+/_-", SIGN)
FIRST = [0.55, 0.37, 0, 0.05, 0.03]
NEXT = [[0.94, 0.02, 0, 0.01, 0.03], [0.58, 0, 0.38, 0.02, 0.02], [0.03, 0, 0.93, 0.01, 0.03], [0.05, 0.05, 0, 0.7, 0.2], [0.45, 0.2, 0, 0.15, 0.2]]
# Chance of a character among its kind, and the chance that it repeats an earlier one of the string instead.
AMONG = {c: share / sum(SHARES) for c, share in zip(BY_USE, SHARES, strict=True)}
AMONG |= {c.upper(): share for c, share in AMONG.items()} | dict.fromkeys(DIGITS, 1 / 10) | dict.fromkeys("+/_-", 1 / 4)
REPEATS = 0.1
# The battery rejects randomness below this p-value; finds are false at most at this rate.
NOT_RANDOM = 0.001
FALSE_FINDS = 0.001


def battery(symbols: list[int], size: int) -> float:
    """The least p-value, times three for the three tests, of uniformly random symbols from an alphabet of a size."""
    n = len(symbols)
    bins = max(2, min(size, n // 5))
    edges = [sum(1 for s in range(size) if s * bins // size == b) / size for b in range(bins)]
    counts = [0] * bins
    for s in symbols:
        counts[s * bins // size] += 1
    chi = sum((count - n * share) ** 2 / (n * share) for count, share in zip(counts, edges, strict=True))
    # Wilson and Hilferty: the cube root of chi-squared over its degrees of freedom is nearly normal.
    free = bins - 1
    tails = [0.5 * math.erfc(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)) / math.sqrt(2))]
    high = [2 * s >= size for s in symbols]
    ups = sum(high)
    if 0 < ups < n:
        runs, mean = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False)), 1 + 2 * ups * (n - ups) / n
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        tails.append(math.erfc(abs(runs - mean) / spread / math.sqrt(2)))
    else:
        tails.append(2.0 ** (1 - n))
    middle = (size - 1) / 2
    moment = sum((a - middle) * (b - middle) for a, b in zip(symbols, symbols[1:], strict=False))
    tails.append(math.erfc(abs(moment) / ((size * size - 1) / 12 * math.sqrt(n - 1)) / math.sqrt(2)))
    return min(1.0, 3 * min(tails))


def text_log_chance(string: str) -> float:
    """Log-probability of an unbroken string in ordinary text."""
    total, chances, last = 0.0, FIRST, None
    seen, of_kind = {}, [0] * 5
    for c in string:
        kind = KIND[c]
        own = AMONG[c]
        if of_kind[kind]:
            own += REPEATS * (seen.get(c, 0) / of_kind[kind] - own)
        seen[c] = seen.get(c, 0) + 1
        of_kind[kind] += 1
        last = CAPITALS if kind == CAPITAL and last in (CAPITAL, CAPITALS) else kind
        total += math.log(chances[last] * own)
        chances = NEXT[last]
    return total


def text_p_value(string: str) -> float:
    """Bound on the chance that ordinary text looks at least as random as a string; 1 if it is surely not random.

    The likelihood ratio of randomness to text exceeds x in text with a
    chance of at most 1/x, whatever the length.
    """
    encoding = next(alphabet for alphabet in ENCODINGS if not set(string) - set(alphabet))
    if string.isdigit():
        return 1.0  # plain numbers are no secrets
    p = math.exp(min(0.0, text_log_chance(string) + len(string) * math.log(len(encoding))))
    if p > FALSE_FINDS:
        return p  # never found, whatever the battery says
    ordered = sorted(encoding, key=lambda c: -TEXT[c])
    return 1.0 if battery([ordered.index(c) for c in string], len(ordered)) < NOT_RANDOM else p


# Words come again and again; long strings do not, and would fill the memory.
word_p_value = lru_cache(1 << 16)(text_p_value)


def random_strings(text: str) -> list[tuple[int, int]]:
    """Spans of unbroken strings that are too random for text, at the bounded rate of false finds."""
    strings = UNBROKEN.findall(text)
    chances = {string: (word_p_value if len(string) <= 32 else text_p_value)(string) for string in set(strings)}
    chances = {string: p for string, p in chances.items() if p <= FALSE_FINDS}
    if not chances:
        return []
    tested = sorted((chances[match[0]], *match.span()) for match in UNBROKEN.finditer(text) if match[0] in chances)
    found = max((i for i, (p, _, _) in enumerate(tested, 1) if p <= FALSE_FINDS * i / len(strings)), default=0)
    return [(start, end) for _, start, end in tested[:found]]


def secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every secret, in order; random strings only where no other kind overlaps."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans.sort()
    starts, reached = [start for start, _, _ in spans], list(accumulate((end for _, _, end in spans), max))
    for start, end in random_strings(text):
        before = bisect_left(starts, end)
        if not before or reached[before - 1] <= start:
            spans.append((start, 3, end))
    return sorted(spans)


def find_secrets(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The kept columns and `spans`: kind, start and end of each secret, counted in code points, end exclusive.

    Spans are in order of start, then of KINDS.  A null or empty text has none.
    """
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secrets(text or "")] for text in texts.to_pylist()], kind)]

    return map_texts(docs, "spans array<struct<kind: string, start: long, end: long>>", compute, keep, text)


def masked(text: str, mask: str) -> str:
    """The text with every secret, or run of overlapping secrets, replaced."""
    parts, at = [], 0
    for start, _, end in secrets(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def mask_secrets(docs: DataFrame, mask: str = "[secret]", text: str = "text") -> DataFrame:
    """All rows and columns, with the secrets in a text column masked; null stays null."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([None if value is None else masked(value, mask) for value in texts.to_pylist()], pa.string())]

    return map_texts(docs, f"`{text}` string", compute, docs.columns, text).select(*[F.col(f"`{name}`") for name in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s.kind != "random")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
