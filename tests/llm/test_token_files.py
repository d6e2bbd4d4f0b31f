"""Token files against the tokenizer itself, on texts that the tests build."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tally.llm import token_files
from tally.llm.token_files import WordEncoder, read_token_files, token_offsets, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "  two  spaces ", "a\n b \nc\t d", "it's 12.5% of <|endoftext|> x", "été über 中文 字 🙂 é",
         "  x   y", "a<|endoftext|><|endoftext|> b <|end", "end. end, end\nend.\nend end",
         "one\x1c two \x85three", "word " * 50_000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_ids_equal_the_tokenizers(tokenizer):
    encoder = WordEncoder(PATH)
    for text in TEXTS[1:] * 2:
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("ab'sé9 .\n\t  \x1f") | st.characters(codec="utf-8"), max_size=30))
    def check(text):
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    check()


def test_long_stretches_of_short_lines(tokenizer):
    lines = "\n".join(["word", "été", "中文。", "x1", "end."] * 1000)
    for text in ("list " + lines, "list " + lines + "\n\n" + lines):
        assert np.frombuffer(WordEncoder(PATH).encode(text), np.int32).tolist() == tokenizer.encode(
            text, add_special_tokens=False).ids


def test_the_model_is_fetched_once_and_not_for_every_word():
    coder = WordEncoder(PATH)
    text = " plain words \u00e9t\u00e9 words"
    want = coder._encode(text)
    coder.tokenizer = None
    assert coder.encode(text) == want


def test_words_in_use_stay_encoded_when_the_store_is_full(monkeypatch):
    monkeypatch.setattr(token_files, "KEPT_WORDS", 20)
    coder, seen = WordEncoder(PATH), []
    bpe = coder.bpe
    coder.bpe = lambda unit: seen.append(unit) or bpe(unit)
    for i in range(26):
        text = f" common {chr(97 + i) * 3} {chr(97 + i) * 4}"
        assert coder.encode(text) == coder._encode(text)
        assert len(coder.words) + len(coder.words.earlier) <= 30
    assert seen.count("\u0120common") == 1 and len(seen) == 53


def test_files_hold_every_document_in_order(spark, tokenizer, tmp_path):
    rows = [(i * 7 % 31, TEXTS[i % len(TEXTS)], "x") for i in range(31)]
    path = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string"), path, PATH)
    found = token_offsets(read_token_files(spark, path)).orderBy("doc_id").collect()
    start = 0
    for (key, text, _), row in zip(sorted(rows, key=lambda r: r[0]), found, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert tuple(row) == (key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_repeated_and_null_keys_and_no_rows(spark, tmp_path):
    schema = "doc_id long, text string"
    for name, rows in (("some", [(None, "a"), (1, "b"), (1, "b"), (2, None)]), ("none", [])):
        write_token_files(spark.createDataFrame(rows, schema), str(tmp_path / name), PATH)
        found = token_offsets(read_token_files(spark, str(tmp_path / name))).collect()
        assert sorted(r.start for r in found) == [0, 2, 4, 6][:len(rows)]
