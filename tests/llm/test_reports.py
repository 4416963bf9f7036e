"""The reports on whole tables, column by column, against plain computations over the same rows."""

import os
import re
import zlib
from collections import Counter
from hashlib import sha1, sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from replicant.llm import archives, bpe, contamination, near_copies, packing, quality, secret_scan, shards, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CAPITALS = {code: code + 32 for code in range(65, 91)}


@pytest.fixture(scope="module")
def folder(odd, tmp_path_factory):
    """The odd tables with one row for each key, so that every row has one right result."""
    made = tmp_path_factory.mktemp("reports")
    for name, key in (("documents", "doc_id"), ("pages", "page_id"), ("benchmark", "item_id")):
        table = pq.read_table(f"{odd}/{name}.parquet")
        rows = {row[key]: row for row in reversed(table.to_pylist()) if row[key] is not None}
        pq.write_table(pa.Table.from_pylist(list(rows.values()), table.schema), made / f"{name}.parquet")
    return str(made)


@pytest.fixture(scope="module")
def texts(folder):
    return {row["doc_id"]: row["text"] or "" for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()}


@pytest.fixture(scope="module")
def token_ids(texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return {doc: tokenizer.encode(text, add_special_tokens=False).ids for doc, text in texts.items()}


def rows_of(frame, *columns):
    return {row[0]: tuple(row[1:]) for row in frame.select(*columns).collect()}


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_fingerprints_and_groups(spark, folder, texts):
    prints = {}
    for doc, text in texts.items():
        words = WORD.findall(text.translate(CAPITALS))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints[doc] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    docs = np.array(sorted(prints))
    values = np.array([prints[doc] for doc in docs.tolist()], np.uint64)
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    group = docs.copy()
    while True:
        least = np.where(close, group[None, :], docs.max()).min(axis=1)
        if (least == group).all():
            break
        group = least
    expected = {doc: (f"{prints[doc]:016x}", first) for doc, first in zip(docs.tolist(), group.tolist(), strict=True)}
    assert rows_of(near_copies.documents_near_copies(spark, folder), "doc_id", "fingerprint", "component_id") == expected


def test_packed_pieces(spark, folder, token_ids):
    pieces = packing.packed_documents(spark, folder).collect()
    filled, starts = {}, Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = [*token_ids[p.doc_id], 1]
        assert p.start == starts[p.doc_id] and p.doc_tokens == len(ids)
        assert p.ids_crc32 == zlib.crc32(packed(ids[p.start : p.start + p.length]))
        starts[p.doc_id] += p.length
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert starts == {doc: len(ids) + 1 for doc, ids in token_ids.items()}
    for own in map(sorted, filled.values()):
        assert [offset for offset, _ in own] == [0, *accumulate(length for _, length in own[:-1])] and sum(own[-1]) <= 2048


def test_secrets_by_form(spark, folder, texts):
    forms = {
        "assign": re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+"),
    }
    expected = {}
    for doc, text in texts.items():
        spans = [(m.start(), order, kind, m.end()) for order, (kind, form) in enumerate(forms.items()) for m in form.finditer(text)
                 if len(m[2] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]]
        counts = Counter(kind for _, _, kind, _ in spans)
        base = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        expected[doc] = (*(counts[kind] for kind in forms), sha256(",".join(base).encode()).hexdigest(), set(base))
    found = rows_of(secret_scan.document_secrets(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assert {doc: row[:4] for doc, row in found.items()} == {doc: row[:4] for doc, row in expected.items()}
    assert all(expected[doc][4] <= set(row[4].split(",")) | {""} for doc, row in found.items())


def test_encoded_and_decoded_digests(spark, folder, texts):
    from tiktoken import Encoding
    from tiktoken.load import load_tiktoken_bpe
    library = Encoding("t", pat_str=bpe.SPLIT, mergeable_ranks=load_tiktoken_bpe(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"), special_tokens={})
    expected = {}
    for doc, text in texts.items():
        ids = library.encode_ordinary(text)
        expected[doc] = (len(ids), sha256(packed(ids)).hexdigest(), sha256(text.encode()).hexdigest())
    assert rows_of(bpe.encoding_round_trip(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_token_file_checksums(spark, folder, token_ids):
    expected, start = {}, 0
    for doc in sorted(token_ids):
        ids = [*token_ids[doc], 0]
        expected[doc] = (start, len(ids), zlib.crc32(packed(ids)))
        start += len(ids)
    assert rows_of(token_files.token_file_checksums(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_quality_counts(spark, folder, texts):
    expected = {}
    for doc, text in texts.items():
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + j for i, window in enumerate(windows) if counts[window] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    found = rows_of(quality.document_quality(spark, folder), "doc_id", *names, "kept")
    assert {doc: row[:6] for doc, row in found.items()} == expected
    assert not any(row[5] and row[6] for row in found.values())


def test_shard_sizes_and_checksums(spark, folder, texts):
    found = shards.document_shards(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in found} == {doc: (len(text.encode()) + 1, zlib.crc32(text.encode())) for doc, text in texts.items()}
    for shard in range(16):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_archived_payloads(spark, folder):
    payloads = {row["page_id"]: (row["html"] or "").encode() for row in pq.read_table(f"{folder}/pages.parquet").to_pylist()}
    last = {payload: page for page, payload in sorted(payloads.items()) if len(payload) >= 1000}
    expected = {}
    for page, payload in payloads.items():
        first = last.get(payload, page)
        expected[page] = (len(payload), sha1(payload).hexdigest(), "response" if first == page else "revisit", None if first == page else first)
    assert rows_of(archives.archived_pages(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_passages_of_items(spark, folder, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for row in pq.read_table(f"{folder}/benchmark.parquet").to_pylist():
        words = word.findall((row["text"] or "").translate(CAPITALS))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(row["item_id"]))
    expected, lengths = {}, {len(window) for window in windows}
    for doc, text in texts.items():
        words = word.findall(text.translate(CAPITALS))
        hit, items = set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if own := windows.get(tuple(words[i : i + length])):
                    hit |= set(range(i, i + length))
                    items |= own
        expected[doc] = (len(words), len(hit), len(items), sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    names = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert rows_of(contamination.document_contamination(spark, folder), "doc_id", *names) == expected
