"""Token ids against the public tokenizer libraries, edits against fresh encodings, and the ORC files."""

import hashlib
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicload.llm import bpe, token_files
from civicload.llm.queries import SPLIT_PATTERN, tokenizer_path
from civicload.sources.publish import new_folder

TEXTS = [
    None, "", " ", "  \n\n x", "Hello, World! it's 2024... don't 'tis", "naïve café ÀÉ ß İ! İstanbul ΑΣ", "日本語。テキスト!!",
    "👩‍👩‍👧 🙂!", "a b\x1cc", "<|endoftext|> x<|startoftext|>", "a" * 20_000, "word, " * 5_000, "é́ ab́!", "½ ²³ ⅷ",
]


@pytest.fixture(scope="module")
def ranks():
    with open(tokenizer_path("byte_bpe_50k.tiktoken")) as f:
        return bpe.Ranks.parse(f)


@pytest.fixture(scope="module")
def library(ranks):
    import tiktoken
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.ids, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60))
def test_byte_ids_equal_those_of_the_library(ranks, library, text):
    encoder = bpe.TextEncoder(ranks, SPLIT_PATTERN)
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text)
    assert encoder.decode(encoder.encode(text)) == text.encode()


@settings(max_examples=150, deadline=None)
@given(old=st.text("abeinst hr", min_size=1, max_size=80), new=st.text("abeinst hr", max_size=12), ends=st.tuples(st.integers(0, 80), st.integers(0, 80)))
def test_edits_and_appends_equal_a_fresh_encoding(ranks, old, new, ends):
    start, end = sorted(min(e, len(old)) for e in ends)
    edited = bpe.PrefixEncoding(ranks, old.encode())
    edited.replace(start, end, new.encode())
    edited.append(b" more")
    fresh = bpe.PrefixEncoding(ranks, (old[:start] + new + old[end:] + " more").encode())
    assert (edited.data, edited.last, edited.ids()) == (fresh.data, fresh.last, fresh.ids())


def test_an_edit_works_out_only_what_lies_near(ranks):
    text = bpe.PrefixEncoding(ranks, b"the cat sat on the mat and looked at the other cat. " * 400)
    assert text.replace(100, 103, b"dog") < 2 * ranks.longest + 100


def test_round_trip_digests(spark, library):
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate([*TEXTS, TEXTS[4]])], "doc_id long, text string, ids int")
    args = spark, df, tokenizer_path("byte_bpe_50k.tiktoken"), SPLIT_PATTERN
    got = {r.doc_id: r for r in bpe.round_trip_digests(*args).collect()}
    assert len(got) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        assert got[i][1:] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert {r.doc_id: r.ids for r in bpe.encode_documents(*args).collect()}[1] == b""


def test_token_files_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = [(5 * i - 20, t, "x") for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows[::-1], "doc_id long, text string, part string")
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(df, folder, path, end_id=2)
    files = token_files.read_token_files(spark, folder)
    start = 0
    got = {r.doc_id: r for r in token_files.token_spans(files).collect()}
    for i, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[i][1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)
    assert [r.doc_id for r in files.where("doc_id = 5").collect()] == [5]
    assert "EqualTo(doc_id,5)" in files.where("doc_id = 5")._jdf.queryExecution().toString()
    with pytest.raises(Exception, match="already exists"):
        token_files.write_token_files(df, folder, path, end_id=2)


def test_token_files_of_no_documents_and_of_repeated_ids(spark):
    path = tokenizer_path("word_bpe_49k.json")
    for rows, want in (([], []), ([(1, "b"), (1, "a"), (None, None), (1, "a")], [(None, 0, 1), (1, 1, 2), (1, 3, 2), (1, 5, 2)])):
        folder = new_folder(spark, "tokens")
        token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder, path, end_id=2)
        got = token_files.token_spans(token_files.read_token_files(spark, folder)).collect()
        assert sorted((tuple(r[:3]) for r in got), key=lambda r: r[1]) == want
