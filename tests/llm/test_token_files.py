"""Token files and their coder: exact round trips, places and checksums."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from cepdim.llm import entropy, token_files

TEXTS = [None, "", " \n\t ", "one", "é ß 漢字   😀 O'Neill's", "a<|endoftext|>b", "same words " * 3000]


@pytest.mark.parametrize("symbols,n", [(1, 1), (1, 5000), (3, 7), (40000, 300), (40000, 1_500_000)])
def test_blocks_decode_whole_and_from_each_checkpoint(symbols, n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % symbols).astype(np.uint32)
    coder = entropy.Coder(entropy.slots_of(np.bincount(ids, minlength=symbols)))
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    size = entropy.STEPS * block.lanes
    for i in range(len(block.word_counts)):
        assert (coder.decode(block, i, i + 1) == ids[i * size : (i + 1) * size]).all()


def test_damaged_blocks_and_unknown_symbols_are_refused():
    ids = np.arange(5000, dtype=np.uint32) % 50
    coder = entropy.Coder(entropy.slots_of(np.bincount(ids)))
    block = coder.encode(ids)
    block.words = b"\1" + block.words[1:] if block.words[0] != 1 else b"\2" + block.words[1:]
    with pytest.raises(ValueError, match="checksum"):
        coder.decode(block)
    with pytest.raises(ValueError, match="no slot"):
        coder.encode(np.array([50], dtype=np.uint32))


def test_files_give_back_every_document(spark, workdir, monkeypatch):
    # Small blocks, so that documents fill many of them.
    monkeypatch.setattr(token_files, "BLOCK_IDS", 2000)
    rows = [(i * 7 % 31, t, i) for i, t in enumerate(TEXTS * 4)] + [(None, "no id", 0), (3, "one", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long").repartition(5)
    folder = os.path.join(workdir, "tokens")
    token_files.write_tokens(docs, folder, end=1)
    read = token_files.read_tokens(spark, folder).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = sorted(
        (-1 if i is None else i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1])
        for i, t, _ in rows
    )
    found = sorted(read, key=lambda r: r.start)
    ids = [(-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert [i for i, _ in ids] == [i for i, _ in expected]
    assert sorted(ids) == expected
    lengths = np.cumsum([0] + [len(t) for _, t in ids])
    assert [r.start for r in found] == lengths[:-1].tolist()


def test_no_documents(spark, workdir):
    folder = os.path.join(workdir, "tokens")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), folder, end=1)
    assert token_files.read_tokens(spark, folder).collect() == []
