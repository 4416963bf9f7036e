"""Token ids of whole Arrow string columns.

Byte-level BPE splits a text before every single space that follows a
non-space, whatever comes around it.  So a column is cut at its spaces, each
distinct piece is encoded once, and the ids are put together again by array
gathers.  Texts where white space precedes a space or ends the text would be
split differently; they are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# Texts that cannot be cut at their spaces.
UNEVEN = rf"{WHITE}(?: |\z)"


def laid_out(sizes: np.ndarray, data: pa.Buffer) -> pa.Array:
    """Binary values of the given sizes that lie end to end in a buffer."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), data]).cast(pa.binary())


class Ragged(NamedTuple):
    """Lists of ids laid end to end: the ids, and each list's length."""

    ids: np.ndarray
    lengths: np.ndarray

    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def take(self, codes: np.ndarray) -> np.ndarray:
        """Ids of the lists named by codes, end to end."""
        lengths = self.lengths[codes]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.arange(total) + np.repeat(self.starts()[codes] - ends + lengths, lengths)]


    def packed(self) -> pa.Array:
        """Each list as binary: its ids as little-endian unsigned 32-bit integers."""
        return laid_out(self.lengths * 4, pa.py_buffer(self.ids.astype("<u4")))


def joined(parts: list[Ragged]) -> Ragged:
    return Ragged(np.concatenate([p.ids for p in parts]), np.concatenate([p.lengths for p in parts]))


def totals(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of lengths over consecutive runs of the given counts, empty runs included."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    upto = np.cumsum(counts)
    return ends[upto] - ends[upto - counts]


EMPTY = Ragged(np.zeros(0, np.uint32), np.zeros(0, np.int64))


class Memory:
    """Ids of distinct strings met before in this process, as a worker's blocks share most words.

    Above LIMIT strings it starts afresh, which costs time and changes no result.
    """

    LIMIT = 1_000_000

    def __init__(self, encode: Callable[[pa.Array], Ragged]):
        self.encode = encode
        self.known, self.entries = pa.array([], pa.large_string()), EMPTY

    def places(self, strings: pa.Array) -> np.ndarray:
        """Positions of distinct strings among the entries, where new ones are added."""
        if len(self.known) + len(strings) > self.LIMIT:
            self.known, self.entries = self.known[:0], EMPTY
        places = pc.index_in(strings, value_set=self.known)
        new = pc.is_null(places)
        fresh = strings.filter(new)
        places = pc.fill_null(places, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        places[new.to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(fresh))
        if len(fresh):
            self.entries = joined([self.entries, self.encode(fresh)])
            self.known = pa.concat_arrays([self.known, fresh])
        return places


class ColumnEncoder:
    """Encodes Arrow string columns; a subclass says how pieces of text are encoded."""

    def __init__(self):
        self.pieces = Memory(self.encode_spaced)

    def encode_spaced(self, pieces: pa.Array) -> Ragged:
        """Ids of pieces, each as if one space stood before it."""
        raise NotImplementedError

    def encode_whole(self, texts: pa.Array) -> Ragged:
        """Ids of texts as they are."""
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> Ragged:
        """Ids of every text; a null text is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not len(texts):
            return EMPTY
        uneven = pc.match_substring_regex(texts, UNEVEN)
        # An uneven text stays one piece.
        lists = pc.split_pattern(pc.if_else(uneven, "", texts), " ")
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        pieces = pc.list_flatten(lists).dictionary_encode()
        first = np.cumsum(counts) - counts
        heads = pc.if_else(uneven, texts, pieces.take(pa.array(first)).cast(pa.large_string())).dictionary_encode()
        codes = self.pieces.places(pieces.dictionary)[pieces.indices.to_numpy(zero_copy_only=False)]
        known = self.pieces.entries
        codes[first] = len(known.lengths) + heads.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        entries = joined([known, self.encode_whole(heads.dictionary)])
        return Ragged(entries.take(codes), totals(entries.lengths[codes], counts))


class TokenizerFile(ColumnEncoder):
    """Encodes with a byte-level tokenizer file of the tokenizers library; no special tokens."""

    PIECES = 16384  # pieces that are encoded as one text

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        # The byte-level alphabet writes a space as this letter.
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def encode_whole(self, texts: pa.Array) -> Ragged:
        lists = [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return Ragged(np.concatenate([EMPTY.ids, *lists]), np.array([len(x) for x in lists], dtype=np.int64))

    def encode_spaced(self, pieces: pa.Array) -> Ragged:
        # A piece that is empty or starts with white space may share a token with the space before the next one.
        apart = pc.match_substring_regex(pieces, rf"\A(?:\z|{WHITE})")
        alone, together = pieces.filter(apart), pieces.filter(pc.invert(apart))
        parts = [EMPTY]
        for at in range(0, len(together), self.PIECES):
            own = together[at : at + self.PIECES]
            text = " " + " ".join(own.to_pylist())
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
            starts = np.flatnonzero(self.opens[ids])
            # Tokens that reach over a space leave fewer starts than pieces.
            parts.append(Ragged(ids, np.diff(np.append(starts, len(ids)))) if len(starts) == len(own) and starts[0] == 0 else self.encode_singly(own))
        found = joined([*parts, self.encode_singly(alone)])
        places, apart = np.zeros(len(pieces), np.int64), apart.to_numpy(zero_copy_only=False)
        places[~apart], places[apart] = np.arange(len(together)), len(together) + np.arange(len(alone))
        return Ragged(found.take(places), found.lengths[places])

    def encode_singly(self, pieces: pa.Array) -> Ragged:
        """Ids of pieces, each encoded as a text of its own with a space before it."""
        return self.encode_whole(pc.binary_join_element_wise(pa.scalar("", pa.large_string()), pieces.cast(pa.large_string()), pa.scalar(" ", pa.large_string())))


@lru_cache(maxsize=2)
def tokenizer_file(path: str) -> TokenizerFile:
    """The tokenizer of a file, loaded once in each worker process."""
    return TokenizerFile(path)
