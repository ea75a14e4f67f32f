"""Token files and packing on small rows, against the tokenizers library itself."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import packing, token_files
from tidemark.llm.tokens import text_encoder
from tidemark.session import new_run_dir

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = {name: os.path.join(FOLDER, name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")}
ODD = ["", " ", "\n", "a  b", "a\n\nb", "a \nb", " a", "word. word, Word!!", "don't", "É á̂ ñandú ẞ ΑΣ",
       "<|endoftext|> x", "12.5 a　b c", "a\x1cb\tc\r\nd", "\x85 x", "x" * 5000, "one two " * 3000]


def library_ids(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(FILES[name])
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", 1) for i, text in enumerate(ODD)] + [(99, None, None, None), (7, "again", "x", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, length int").repartition(3)


@pytest.mark.parametrize("name", FILES)
def test_words_encode_as_whole_texts(name):
    encode = text_encoder(FILES[name])
    for text in [*ODD, *ODD]:
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == library_ids(name, text)


def test_token_files_round_trip(spark, docs):
    path = new_run_dir(spark, "token-files-test")
    token_files.write_token_files(docs, path, FILES["word_bpe_49k.json"], end_id=2)
    texts = {(r.doc_id, tuple(library_ids("word_bpe_49k.json", r.text) + [2])) for r in docs.collect()}
    assert {(r.doc_id, tuple(r.ids)) for r in token_files.read_token_files(spark, path).collect()} == texts
    found = sorted(token_files.token_positions(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(d for d, _ in texts)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert {(r.doc_id, r.ids_crc32) for r in found} == {(d, zlib.crc32(np.array(i, "<u4"))) for d, i in texts}
    assert [len(r.ids) for r in token_files.read_token_files(spark, path, [3]).collect()] == [3]


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark, docs):
    packed = packing.pack_documents(docs, new_run_dir(spark, "packed-test"), FILES["byte_bpe_50k.json"], 0,
                                    size=64, open_windows=3).collect()
    whole, sequences = defaultdict(dict), defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length
        if r.doc_id != 7:
            whole[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    expected = {r.doc_id: library_ids("byte_bpe_50k.json", r.text) + [0] for r in docs.collect() if r.doc_id != 7}
    assert {d: sum((p[k] for k in sorted(p)), []) for d, p in whole.items()} == expected
    for pieces in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))]).tolist()
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64


def test_no_documents(spark, docs):
    path = new_run_dir(spark, "empty-test")
    token_files.write_token_files(docs.limit(0), f"{path}/orc", FILES["word_bpe_49k.json"], 2)
    assert token_files.token_positions(spark, f"{path}/orc").count() == 0
    assert packing.pack_documents(docs.limit(0), f"{path}/packed", FILES["byte_bpe_50k.json"], 0).count() == 0
