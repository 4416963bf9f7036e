"""Rules that reject short, repetitive or incompressible documents.

The compression rules hold the ratio of a text's size to its zstandard size
against a band: too high means repetition, too low means noise.  Longer texts
compress better, so the band depends on length.  The rule looks at the whole
text and at fixed chunks, which finds spam inside otherwise sound text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

from replicant.llm.blocks import map_texts

# Up to so many bytes a text's compression ratio must lie between these limits.
BANDS = [(1 << 10, 1.1, 3.0), (1 << 13, 1.4, 3.6), (1 << 63, 1.5, 4.2)]
CHUNK = 4096
# Share of chunks outside their band from which a text is rejected.
BAD_CHUNKS = 1 / 3
SIGNALS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    numbers = {word: i for i, word in enumerate(set(words))}
    codes = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
    pairs = codes[:-1] * len(numbers) + codes[1:]
    if len(numbers) >= 1 << 21:  # three numbers would not fit in 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, counts = np.unique(pairs[:-1] * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
    again, covered = counts[window] > 1, np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def in_band(text: bytes, compress: zstandard.ZstdCompressor) -> bool:
    ratio = len(text) / len(compress.compress(text))
    return next(least <= ratio <= most for size, least, most in BANDS if len(text) <= size)


def evenly_compressible(text: bytes, compress: zstandard.ZstdCompressor) -> bool:
    """Whether a text and enough of its chunks lie in their bands; a last chunk under half the size joins the one before."""
    if not in_band(text, compress):
        return False
    starts = range(0, max(1, len(text) - CHUNK // 2), CHUNK)
    if len(starts) == 1:
        return True
    chunks = [text[at : at + CHUNK] for at in starts[:-1]] + [text[starts[-1] :]]
    return sum(not in_band(chunk, compress) for chunk in chunks) < BAD_CHUNKS * len(chunks)


def measure(texts: pa.Array) -> list[pa.Array]:
    """The SIGNALS of every text."""
    texts, compress = pc.fill_null(texts, ""), zstandard.ZstdCompressor(level=3)
    rows = []
    for text, chars in zip(texts.cast(pa.binary()).to_pylist(), pc.utf8_length(texts).to_pylist(), strict=True):
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        spaces = len(text) - len(text.translate(None, b" \t\n\v\f\r"))
        repeats = repeated_words(words)
        failed = len(words) < 50 or 100 * repeats > 50 * len(words)
        rows.append((len(words), chars - spaces, sum(map(text.count, b"#*$%&|<>")), len(lines) - len(set(lines)), repeats, failed, not failed and evenly_compressible(text, compress)))
    kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
    return [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]


def quality_signals(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The kept columns beside counts of each text and the verdict, `kept`.

    Words are split at ASCII white space.  A null or empty text has no words
    and is rejected.  Kept columns named like a signal are replaced by it.
    """
    return map_texts(docs, SIGNALS, measure, keep, text)


def sound_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes, with their columns as they are."""
    measured = docs.select("*", docs[f"`{text}`"].alias("text to judge"))
    judged = map_texts(measured, "`passes all rules` boolean", lambda texts: measure(texts)[-1:], docs.columns, "text to judge")
    return judged.filter("`passes all rules`").drop("passes all rules")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality signals and verdict of every document."""
    return quality_signals(spark.read.parquet(f"{data_dir}/documents.parquet"))
