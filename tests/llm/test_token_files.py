"""Token files: exact round trips against encoding each whole text."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kilnflow.llm.token_files import WordEncoder, compress, decompress, read_token_files, read_token_range, write_token_files
from kilnflow.session import new_work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id bigint, text string, start string, block int, ids int"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER)


def odd_text(seed):
    rng = random.Random(seed)
    signs = [*" \t\n\x0b\x0c\r\x1c\x85\xa0́ΣaA'sT1<|>.,!é한²", "<|endoftext|>", "word", "Don't", " ", " "]
    return "".join(rng.choice(signs) for _ in range(rng.randint(0, 40)))


def test_words_encode_as_whole_texts(tokenizer):
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    for text in map(odd_text, range(5000)):
        words = pa.array([w.decode() for w in text.encode().split()], pa.string())
        ids, sizes = encoder.ids(words)
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
        assert len(sizes) == len(words) and sizes.sum() == len(ids)


@pytest.mark.parametrize("size", [0, 1, 2, 17, 5000])
def test_grammar_decodes_any_range(size):
    rng = random.Random(size)
    phrases = [[rng.randrange(50) for _ in range(rng.randint(1, 9))] for _ in range(20)] + [[7] * 40]
    ids = np.array([i for _ in range(size) for i in rng.choice(phrases)][:size], np.uint32)
    sequence, rules, sizes = compress(ids, 50)
    assert size < 1000 or len(sequence) + 2 * len(rules) < size / 2
    assert decompress(sequence, rules, sizes, 50, 0, size).tolist() == ids.tolist()
    for _ in range(200):
        begin = rng.randint(0, size)
        end = rng.randint(begin, size)
        assert decompress(sequence, rules, sizes, 50, begin, end).tolist() == ids[begin:end].tolist()


def test_files_hold_every_document_in_order(spark, tokenizer):
    texts = {k: odd_text(k) for k in range(300)} | {-5: None, 7: "the same words again " * 20_000, 8: "", 9: " \n"}
    rows = [(k, t, None, None, 0) for k, t in texts.items()]
    random.Random(1).shuffle(rows)
    path = new_work_dir(spark, "tokens")
    write_token_files(spark.createDataFrame(rows, DOCS).repartition(5), path, TOKENIZER, end_id=1)
    everything, expect = [], []
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        expect.append((doc_id, len(everything), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        everything += ids
    got = read_token_files(spark, path).collect()
    assert sorted((r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in got) == expect
    for begin, end in ((0, 1), (100, 90_000), (len(everything) - 3, len(everything) + 9), (5, 5)):
        parts = read_token_range(spark, path, begin, end).orderBy("start").collect()
        assert [i for p in parts for i in np.frombuffer(p.ids, "<u4")] == everything[begin:end]


def test_missing_and_repeated_ids_and_no_rows(spark):
    path = new_work_dir(spark, "tokens")
    rows = [(None, "first", None, 1, 1), (4, "twice", None, 1, 1), (4, "twice", None, 1, 1), (4, "other", None, 1, 1)]
    write_token_files(spark.createDataFrame(rows, DOCS), path, TOKENIZER, end_id=1)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 4, 4, 4]
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    path = new_work_dir(spark, "tokens")
    write_token_files(spark.createDataFrame([], DOCS), path, TOKENIZER, end_id=1)
    assert read_token_files(spark, path).count() == 0
