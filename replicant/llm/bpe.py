"""Byte-pair encoding and decoding by SQL inside each partition.

Every distinct word is laid out as rows of token positions.  A recursive
query joins neighbouring tokens with the merge table and contracts each
word's leftmost pair of lowest rank, until no word has a pair left.  Decoding
joins ids with the vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replicant.llm.blocks import map_texts
from replicant.llm.tokens import EMPTY, ColumnEncoder, Memory, Ragged, joined, totals

# How the vocabulary's texts are split before their bytes are paired.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A row is a token of a word; `upto` is the position of the word's next token.
# Each step contracts one pair in every word that still has one: the pair's
# first token takes the merged id, its second token's row is left out.
CONTRACT = """
WITH RECURSIVE state AS (
    SELECT 0 AS step, word, pos, token, upto FROM symbols
    UNION ALL
    SELECT step + 1, s.word, s.pos,
           CASE WHEN s.pos = pair.pos THEN pair.merged ELSE s.token END,
           CASE WHEN s.pos = pair.pos THEN pair.upto ELSE s.upto END
    FROM state s
    JOIN (
        SELECT word, unnest(best) FROM (
            SELECT a.word, arg_min({'pos': a.pos, 'merged': merged, 'gone': b.pos, 'upto': b.upto},
                                   merged::BIGINT * 4294967296 + a.pos) AS best
            FROM state a
            JOIN state b ON b.pos = a.upto
            JOIN merges ON pair = a.token::BIGINT * 4294967296 + b.token
            GROUP BY a.word)
    ) pair USING (word)
    WHERE s.pos <> pair.gone
)
SELECT word, token
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
ORDER BY word, pos
"""

DECODE = """
SELECT text, list(bytes ORDER BY pos) AS bytes
FROM ids JOIN vocabulary USING (token)
GROUP BY text ORDER BY text
"""


class BytePairs(ColumnEncoder):
    """Encodes and decodes by a file of ranks: base64 of a token's bytes, then its id."""

    WORDS = 50_000  # words in one recursive query
    TOKENS = 2_000_000  # ids in one decoding query
    # Longer words would take thousands of steps of one pair each; tiktoken,
    # which contracts in the same order, encodes them.
    LONGEST = 1024

    def __init__(self, path: str):
        super().__init__()
        self.words = Memory(self.encode_words)
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.split = regex.compile(SPLIT)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.long_words = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.sql = duckdb.connect(config={"threads": 1})
        self._table("merges", pa.table({"pair": pa.array([p for p, _ in pairs], pa.int64()), "merged": pa.array([m for _, m in pairs], pa.int32())}))
        self._table("vocabulary", pa.table({"token": pa.array(list(ranks.values()), pa.int32()), "bytes": pa.array(list(ranks), pa.binary())}))

    def _table(self, name: str, rows: pa.Table) -> None:
        self.sql.register("given", rows)
        self.sql.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.sql.unregister("given")

    def _query(self, statement: str, name: str, rows: pa.Table) -> pa.Table:
        self.sql.register(name, rows)
        try:
            return self.sql.sql(statement).to_arrow_table().combine_chunks()
        finally:
            self.sql.unregister(name)

    def contract(self, words: pa.Array) -> Ragged:
        """Ids of distinct words of at most LONGEST bytes, none of them empty."""
        lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        spelt = np.frombuffer(b"".join(words.cast(pa.large_binary()).to_pylist()), dtype=np.uint8)
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        upto = np.arange(1, len(spelt) + 1, dtype=np.int32)
        upto[np.cumsum(lengths) - 1] = -1
        symbols = pa.table({"word": word, "pos": np.arange(len(spelt), dtype=np.int32), "token": self.of_byte[spelt], "upto": upto})
        found = self._query(CONTRACT, "symbols", symbols)
        return Ragged(found.column("token").to_numpy().astype(np.uint32), np.bincount(found.column("word").to_numpy(), minlength=len(words)))

    def encode_words(self, words: pa.Array) -> Ragged:
        """Ids of distinct words, each encoded by itself."""
        long = pc.greater(pc.binary_length(words), self.LONGEST)
        codes = np.zeros(len(words), dtype=np.int64)
        short, rest = words.filter(pc.invert(long)), words.filter(long).to_pylist()
        lists = [np.array(self.long_words.encode_ordinary(word), dtype=np.uint32) for word in rest]
        parts = [self.contract(short[at : at + self.WORDS]) for at in range(0, len(short), self.WORDS)]
        parts += [Ragged(ids, np.array([len(ids)])) for ids in lists]
        long = long.to_numpy(zero_copy_only=False)
        codes[~long], codes[long] = np.arange(len(short)), len(short) + np.arange(len(rest))
        found = joined([EMPTY, *parts])
        return Ragged(found.take(codes), found.lengths[codes])

    def encode_whole(self, texts: pa.Array) -> Ragged:
        split = [self.split.findall(text) for text in texts.to_pylist()]
        words = pa.array(list(chain.from_iterable(split)), pa.large_string()).dictionary_encode()
        codes = self.words.places(words.dictionary)[words.indices.to_numpy(zero_copy_only=False)]
        entries = self.words.entries
        return Ragged(entries.take(codes), totals(entries.lengths[codes], np.array([len(words) for words in split], dtype=np.int64)))

    def encode_spaced(self, pieces: pa.Array) -> Ragged:
        return self.encode_whole(pc.binary_join_element_wise(pa.scalar("", pa.large_string()), pieces, pa.scalar(" ", pa.large_string())))

    def decode(self, packed: pa.Array) -> pa.Array:
        """Bytes of every row's ids, which come as little-endian unsigned 32-bit integers."""
        lengths = pc.fill_null(pc.binary_length(packed), 0).to_numpy(zero_copy_only=False).astype(np.int64) // 4
        decoded, at = [], 0
        ends = np.cumsum(lengths)
        while at < len(packed):
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + self.TOKENS, side="right")))
            ids = np.frombuffer(b"".join(pc.fill_null(packed[at:upto], b"").to_pylist()), dtype="<u4").astype(np.int32)
            rows = pa.table({"text": np.repeat(np.arange(upto - at, dtype=np.int32), lengths[at:upto]), "pos": np.arange(len(ids), dtype=np.int32), "token": ids})
            found = self._query(DECODE, "ids", rows)
            whole = pc.binary_join(found.column("bytes"), b"")
            places = pc.index_in(pa.array(np.arange(upto - at, dtype=np.int32)), value_set=found.column("text"))
            decoded.append(pc.fill_null(whole.combine_chunks().take(places), b""))
            at = upto
        return pa.concat_arrays([pa.array([], pa.binary()), *decoded])


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The encoder of a file of ranks, built once in each worker process."""
    return BytePairs(path)


def encode(docs: DataFrame, ranks: str, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The kept columns and `ids`, each text's token ids as little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  Rows are independent, so repeated rows
    repeat and an empty table gives none; an input column `ids` is replaced.
    """
    return map_texts(docs, "ids binary", lambda texts: [byte_pairs(ranks).encode(texts).packed()], keep, text)


def decode(tokens: DataFrame, ranks: str, keep: tuple[str, ...] = ("doc_id", "ids"), ids: str = "ids") -> DataFrame:
    """The kept columns and `decoded`, the bytes that a column of packed ids stands for; none for null."""
    return map_texts(tokens, "decoded binary", lambda packed: [byte_pairs(ranks).decode(packed)], keep, ids)


def round_trip(docs: DataFrame, ranks: str, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns of encode and decode at once, so that each task holds one encoder."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids = byte_pairs(ranks).encode(texts).packed()
        return [ids, byte_pairs(ranks).decode(ids)]

    return map_texts(docs, "ids binary, decoded binary", compute, keep, text)


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the bytes decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
