"""SentencePiece encoding with byte spans in the original text, and decoding.

The model's compiled character map rewrites a text by longest prefix and says
where each rewritten character came from; that alignment projects every piece
back to the bytes it stands for. A piece never continues past a word's end (the
vocabulary is checked for it), so words are encoded once per worker and reused.
"""

from __future__ import annotations

import re
import struct
import sys
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow_text import remembered, with_text_columns

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "▁"
"""What the model writes for a space."""
_CUT = re.compile("(?<=[^ ]) (?=[^ ])")


def source_lengths(processor, text: str, pieces: list[str]) -> list[int]:
    """Bytes of ``text`` behind each piece; together they cover the whole text.

    ``pieces`` are the encoded pieces of ``text``; a byte piece such as
    ``<0xE3>`` is one byte of a character that the vocabulary lacks, and the
    character's bytes count with its last byte piece.
    """
    normal, origin = processor.normalize(text, with_offsets=True)
    ends = range(len(text) + 1) if text.isascii() else [0, *accumulate([len(c.encode()) for c in text])]
    taken, at, waiting, out = 0, 0, 0, []
    for piece in pieces:
        if len(piece) == 6 and piece.startswith("<0x"):
            waiting = waiting or len(normal[at].encode())
            waiting -= 1
            at += not waiting
        else:
            at += len(piece)
        end = taken if waiting else ends[origin[at]] if at < len(normal) else ends[-1]
        out.append(end - taken)
        taken = end
    return out


def load_model(path: str):
    """The processor for a model file, and whether words can be encoded one by one."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    inside = re.compile(f"[^{SPACE}]{SPACE}")
    apart = not any(inside.search(processor.id_to_piece(i)) for i in range(processor.get_piece_size()))
    return processor, apart and processor.encode("a a") == processor.encode("a") * 2 and processor.normalize("a  a ") == f"{SPACE}a{SPACE * 2}a{SPACE}"


def encode_texts(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``ids``, ``piece_ends`` and ``decoded`` for each whole text.

    ``ids`` are the library's own for the text, with begin and end ids, packed
    as little-endian 32-bit integers, the layout of token shards;
    ``piece_ends`` packs the same way, for each id, the byte where its piece
    ends in the original text (it starts where the one before it ends; begin
    and end ids are empty spans). ``decoded`` is the library's decoding of the
    ids. A null text counts as empty. Columns of these names are replaced.
    """

    def start():
        processor, apart = load_model(model_path)
        begin, end = processor.bos_id(), processor.eos_id()
        names = processor.id_to_piece(list(range(processor.get_piece_size())))
        sizes = [len(name.encode()) for name in names]

        def encode(words: list[str]) -> Iterator[tuple[bytes, bytes, int]]:
            for word, ids in zip(words, processor.encode(words, num_threads=1), strict=True):
                spelled = [names[i] for i in ids]
                if "".join(spelled) == SPACE + word:  # nothing was rewritten
                    lengths = [sizes[i] for i in ids]
                    lengths[0] -= len(SPACE.encode())
                else:
                    lengths = source_lengths(processor, word, spelled) if ids else []
                layout = f"<{len(ids)}I"
                yield struct.pack(layout, *ids), struct.pack(layout, *lengths), len(ids)

        look_up = remembered(encode)

        def one(value: bytes | None) -> tuple[bytes, bytes, str]:
            whole = (value or b"").decode()
            words = whole.split(" ")
            if not apart or SPACE in whole:
                words = [whole]
            elif "" in words:
                words = _CUT.split(whole)
            found = look_up(words)
            ids = np.frombuffer(b"".join([np.uint32(begin).tobytes(), *(f[0] for f in found), np.uint32(end).tobytes()]), "<u4")
            lengths = np.frombuffer(b"".join([b"\0" * 4, *(f[1] for f in found), b"\0" * 4]), "<u4").copy()
            if len(words) > 1:  # the space before a word belongs to its first piece
                firsts = np.cumsum([f[2] for f in found[:-1]]) + 1
                lengths[firsts] += 1
            return ids.tobytes(), np.cumsum(lengths, dtype="<u4").tobytes(), processor.decode(ids.tolist())

        def work(texts: list) -> tuple:
            done = [one(t) for t in texts]
            return [d[0] for d in done], [d[1] for d in done], [d[2] for d in done]

        return work

    return with_text_columns(docs, text, "ids binary, piece_ends binary, decoded string", start)


def n_ids(packed: str) -> F.Column:
    """How many integers a packed column holds."""
    return (F.octet_length(packed) / 4).cast("long")
