"""Counts, ids, decoded texts and spans against the tokenizer libraries on whole texts."""

import os

import numpy as np
import pytest

from tests.conftest import data_dir
from tidemark.llm import pieces
from tidemark.llm.queries import tokenizer_file
from tidemark.sources.tables import read_table


def samples(spark, odd_docs):
    yield odd_docs
    for folder in ("sf0.001", "odd"):
        yield read_table(spark, data_dir(folder), "documents").select("doc_id", "text")
    yield odd_docs.limit(0)


def test_pieces(spark, odd_docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for docs in samples(spark, odd_docs):
        rows = pieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model")).collect()
        assert len(rows) == docs.count()
        for r in rows:
            text = r.text or ""
            ids = model.encode(text, add_bos=True, add_eos=True)
            assert np.frombuffer(r.ids, "<u4").tolist() == ids
            assert r.decoded == model.decode(ids)
            ends = np.frombuffer(r.piece_ends, "<u4").tolist()
            whole = text.encode()
            assert ends[0] == 0 and ends[-1] == len(whole) and ends == sorted(ends)
            for i, first, end in zip(ids[1:-1], ends[:-2], ends[1:-1], strict=True):
                if not model.is_byte(i):
                    surface = whole[first:end].decode().replace(" ", "▁")
                    assert model.id_to_piece(i) in (surface, "▁" + surface)
