"""Token ids of whole texts from the tokenizer libraries, each different word encoded once.

Neither a byte-level split nor a piece vocabulary without inner word marks ever joins a
letter with a following space, and the former keeps letters and marks apart, so a text can
be cut there: the ids of the parts, one after another, are the ids of the text. Workers keep the ids of the parts they have met.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from lakeloom.llm.words import slices

#: Word parts kept per worker: the first ones met, which are mostly the frequent ones.
CACHE = 400_000
#: Ahead of a space and a word, and between a letter and the comma or full stop behind it.
_BEFORE_WORD = re.compile(r"(?= \S)|(?=[,.])(?<=[a-z])")
_AFTER_WORD = re.compile(r"(?<! )(?= )")


class WordEncoder:
    """``encode_parts`` gives the ids of many parts at once; texts holding one of ``uncut`` are never cut."""

    def __init__(self, encode_parts: Callable[[list[str]], list[list[int]]], cut: re.Pattern | None, uncut: tuple[str, ...] = ()):
        self.encode_parts, self.cut, self.uncut = encode_parts, cut, uncut
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text, as 32-bit integers."""
        out: list[np.ndarray] = []
        for start, end in slices(texts):
            parts = [[t] if self.cut is None or any(s in t for s in self.uncut) else self.cut.split(t) for t in texts[start:end]]
            new = list(set().union(*parts).difference(self.known))
            self.known.update(zip(new, [array("i", ids).tobytes() for ids in self.encode_parts(new)]))
            out += [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32) for own in parts]
            full = len(self.known) > CACHE
            for p in new:
                if full or len(p) > 64:
                    del self.known[p]
        return out


@lru_cache(maxsize=4)
def byte_level(definition: str, special: bool = True) -> tuple[WordEncoder, list[bytes]]:
    """Encoder and bytes of every id for the text of a byte-level tokenizer file; without ``special``, special tokens' strings are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    from tokenizers import Tokenizer

    from lakeloom.llm.bpe import byte_letters

    library = Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()
    library.encode_special_tokens = not special
    spec = json.loads(definition)
    split = spec.get("pre_tokenizer") or {}
    simple = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space") and not spec.get("normalizer")
    letters = {c: b for b, c in enumerate(byte_letters())}
    names = {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
    table = [names.get(i) or bytes(letters[c] for c in library.id_to_token(i)) for i in range(library.get_vocab_size())]
    encoder = WordEncoder(
        lambda parts: [e.ids for e in library.encode_batch_fast(parts, add_special_tokens=False)],
        _BEFORE_WORD if simple else None, tuple(n.decode() for n in names.values()) if special else ())
    return encoder, table


@lru_cache(maxsize=2)
def pieces(model: bytes) -> tuple[WordEncoder, list[bytes]]:
    """Encoder and bytes of every id for a piece model that puts a space ahead of each text. Texts are passed with that space."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    table = [bytes([int(n[3:5], 16)]) if library.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    joined = any(re.search("[^▁]▁", n) for n in names)  # a piece that reaches over a word's end
    alone = [library.piece_to_id("▁")]  # the library gives an empty text no space

    def encode(parts: list[str]) -> list[list[int]]:
        return [alone if p == " " else ids for p, ids in zip(parts, library.encode([p[1:] for p in parts], num_threads=1))]

    return WordEncoder(encode, None if joined else _AFTER_WORD), table
