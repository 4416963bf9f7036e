"""Token ids of columns, packed sequences, token files and pair encoding, against the libraries and by round trip."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tiktoken import Encoding
from tiktoken.load import load_tiktoken_bpe

from replicant.llm import bpe, packing, token_files, tokens

# Made-up texts with odd white space, signs, long words and none at all.
TEXTS = ["", None, " ", "  two  spaces ", "a \n b\n\n c", "tab\tand  space", "we'll see 'd 12 3.5!", "é日本語 ñ", "x" * 5000, "<|endoftext|>", "word " * 3000, "same text", "same text", "end\n"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def plain(folder):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns are named like results.
    rows = [(i, text, "x", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, offset long").repartition(3)


def unpacked(data):
    return np.frombuffer(data, "<u4").tolist()


def test_columns_encode_like_single_texts(folder, plain):
    ids, lengths = tokens.tokenizer_file(f"{folder}/byte_bpe_50k.json").encode(pa.array(TEXTS))
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == plain


def test_pairs_encode_like_the_library_and_decode_to_the_text(spark, docs, folder):
    path = f"{folder}/byte_bpe_50k.tiktoken"
    library = Encoding("t", pat_str=bpe.SPLIT, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    rows = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert unpacked(rows[i].ids) == library.encode_ordinary(text or "")
        assert rows[i].decoded == (text or "").encode()
    assert bpe.round_trip(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("capacity", [16, 2048])
def test_every_token_lies_in_one_place(docs, folder, plain, capacity):
    rows = packing.pack(docs, f"{folder}/byte_bpe_50k.json", capacity).collect()
    found, used = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = unpacked(r.ids)
        assert len(ids) == r.length and r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += ids
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == {i: [*ids, 1] for i, ids in enumerate(plain)}
    for pieces in used.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_windows_are_nearly_full():
    sizes = np.random.default_rng(1).integers(1, 512, 5000)
    window, count = packing.fill(sizes, 2048)
    loads = np.bincount(window, weights=sizes, minlength=count)
    assert loads.max() <= 2048 and sizes.sum() / (count * 2048) > 0.99


def test_token_files_keep_order_and_give_single_sequences(spark, docs, folder, plain, tmp_path):
    files = token_files.write_tokens(docs, f"{folder}/byte_bpe_50k.json", str(tmp_path / "files"), length=32)
    rows = sorted(token_files.read_tokens(files).collect(), key=lambda r: r.doc)
    assert [unpacked(r.ids) for r in rows] == [[*ids, 0] for ids in plain]
    assert [r.start for r in rows] == [0, *np.cumsum([len(ids) + 1 for ids in plain])[:-1]]
    first = files.orderBy("first_doc").first()
    file = token_files.SequenceFile(f"{first.path}.ids.arrow")
    ids, mask = file.sequence((first.tokens - 1) // 32)
    assert len(ids) == len(mask) == 32 and mask.sum() == (first.tokens - 1) % 32 + 1
    assert zlib.crc32(file.span(0, 40).astype("<u4").tobytes()) == zlib.crc32(np.array([t for ids in plain for t in [*ids, 0]][:40], "<u4").tobytes()) or first.tokens < 40
    empty = token_files.write_tokens(docs.limit(0), f"{folder}/byte_bpe_50k.json", str(tmp_path / "none"))
    assert token_files.read_tokens(empty).count() == 0


def test_tokens_over_several_spaces_do_not_shift_ids(folder, tmp_path):
    import json
    from tokenizers import Tokenizer
    spec = json.load(open(f"{folder}/byte_bpe_50k.json"))
    merges, vocabulary = spec["model"]["merges"], spec["model"]["vocab"]
    pair = ["\u0120", "\u0120"] if isinstance(merges[0], list) else "\u0120 \u0120"
    if "\u0120\u0120" not in vocabulary:
        vocabulary["\u0120\u0120"] = max(vocabulary.values()) + 2
        merges.insert(0, pair)
    path = str(tmp_path / "spaces.json")
    json.dump(spec, open(path, "w"))
    texts = [" \nb hello world", "a b c", " x", "hello the \tend", "", " ", "  two  spaces"]
    library = Tokenizer.from_file(path)
    ids, lengths = tokens.TokenizerFile(path).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == [library.encode(t, add_special_tokens=False).ids for t in texts]
