"""Byte-pair encoding of whole texts with a tokenization automaton.

The automaton reads tokens. Its states stand for the last token read, and an arc
labelled ``t`` leaves state ``s`` exactly when ``s, t`` may stand side by side in a
correct encoding, so each word spells one accepted path: its encoding. It is built
merge by merge. At first every symbol may follow every symbol. The gadget of merge
``u v -> w`` takes arc ``v`` out of the state of ``u``, gives ``w`` the arcs that the
state of ``v`` has at that time, and adds an arc ``w`` wherever an arc ``u`` leaves
at that time. A gadget is stored as what it changed (its rank, ``u`` and ``v``): all
arcs together would fill a table of tokens times tokens.

Words are read letter by letter through a second table, compiled from the vocabulary: its
state after a letter says which tokens can end there, longest first. The one that an arc
joins to the tokens before it is the last token of the encoding so far.

Decoding writes the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame

from lakeloom.llm.tables import with_results

#: Unicode white space; ``str.split()`` also splits at four control characters.
_SPACES = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
_CONTROLS = "\x1c\x1d\x1e\x1f"
#: Encoded words kept per task: the first ones met, which are mostly the frequent ones.
WORDS = 250_000
#: Arcs, and beginnings of words, kept per task; a full table starts anew, which costs time but changes nothing.
CACHE = 150_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class MergeAutomaton:
    """The automaton of an ordered list of merges over a vocabulary."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.vocab, self.word_end = vocab, word_end
        self.born = dict.fromkeys(vocab.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.taken: dict[tuple[int, int], int] = {}
        self.arcs: dict[int, bool] = {}
        made = {u + v for u, v in merges}
        self.reached = {i for t, i in vocab.items() if t not in made}
        for rank, (u, v) in enumerate(merges):
            left, right, whole = vocab[u], vocab[v], vocab[u + v]
            if whole not in self.reached and {left, right} <= self.reached and self._follow(left, right, rank):
                self.reached.add(whole)  # else earlier merges never leave this pair side by side
                self.parts[whole], self.born[whole] = (left, right), rank
            self.taken.setdefault((left, right), rank)
        self.merges = len(merges)
        self._compile()

    def _compile(self) -> None:
        """The letter table: ``moves`` from a state by a letter, and per state the tokens that end there with their lengths.

        A state is the longest end of the text that begins some token. Where no token goes on
        with a letter, the state's ``shorter`` end is tried.
        """
        self.moves: dict[int, int] = {}
        self.ends: list[tuple[tuple[int, int], ...]] = [()]
        self.shorter = [0]
        above = [0]
        for text, token in self.vocab.items():
            if token not in self.reached:
                continue
            last = bool(self.word_end) and text.endswith(self.word_end)
            letters = text.removesuffix(self.word_end) if last else text
            state = 0
            for i, c in enumerate(letters, 1):
                key = state << 22 | (last and i == len(letters)) << 21 | ord(c)
                if (to := self.moves.get(key)) is None:
                    to = self.moves[key] = len(self.ends)
                    self.ends.append(())
                    above.append(key)
                state = to
            self.ends[state] = ((token, len(letters)),)
        self.shorter = [0] * len(self.ends)
        depth = [0] * len(self.ends)
        for state in range(1, len(self.ends)):  # a state is numbered after the one above it
            depth[state] = depth[above[state] >> 22] + 1
        for state in sorted(range(1, len(self.ends)), key=depth.__getitem__):
            if depth[state] > 1:
                self.shorter[state] = self._move(self.shorter[above[state] >> 22], above[state] & (1 << 22) - 1)
            self.ends[state] += self.ends[self.shorter[state]]
        self._forget()

    def _move(self, state: int, letter: int) -> int:
        """The state after ``letter``, by way of ever shorter ends."""
        while (to := self.moves.get(state << 22 | letter)) is None and state:
            state = self.shorter[state]
        return to or 0

    def arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state`` once all gadgets are in place."""
        if (found := self.arcs.get(state << 32 | token)) is None:
            if len(self.arcs) >= CACHE:
                self.arcs.clear()
            found = self.arcs[state << 32 | token] = self._follow(state, token, self.merges)
        return found

    def _follow(self, state: int, token: int, before: int) -> bool:
        """Whether the arc exists ahead of merge ``before``: undo the gadgets that made the two sides, latest first, looking for one that took it away."""
        while self.taken.get((state, token), before) >= before:
            made, other = self.born[state], self.born[token]
            if made < 0 and other < 0:
                return True
            if made >= other:
                before, state = made, self.parts[state][1]
            else:  # a merge of equal rank further left comes first
                before, token = min(before, other + 1), self.parts[token][0]
        return False

    def encode(self, text: str) -> list[int]:
        """Token ids of one word, a letter being a symbol.

        Beginnings of words are kept as nodes of a tree, each with the last token of its
        encoding and the node where that token starts: a word pays for its new letters only.
        """
        if len(self.token) > CACHE:
            self._forget()
        node, path, child = 0, [0], self.child.get
        letters = [*map(ord, text)]
        last = letters.pop()
        for letter in letters:
            to = child(node << 22 | letter)
            node = self._grow(node, letter, path) if to is None else to
            path.append(node)
        _, token, node = self._read(node, last | bool(self.word_end) << 21, path)
        ids = [token]
        while node:
            ids.append(self.token[node])
            node = self.start[node]
        return ids[::-1]

    def _forget(self) -> None:
        self.child: dict[int, int] = {}
        self.token, self.start, self.state = [-1], [0], [0]

    def _read(self, node: int, letter: int, path: list[int]) -> tuple[int, int, int]:
        """After one more letter: the letter table's state, the last token, and the node where it starts."""
        state = self._move(self.state[node], letter)
        for token, length in self.ends[state]:
            before = path[-length]
            if not before or self.arc(self.token[before], token):
                return state, token, before
        raise ValueError(f"no token for {chr(letter & (1 << 21) - 1)!r}")

    def _grow(self, node: int, letter: int, path: list[int]) -> int:
        state, token, start = self._read(node, letter, path)
        new = self.child[node << 22 | letter] = len(self.token)
        self.state.append(state)
        self.token.append(token)
        self.start.append(start)
        return new


class Tokenizer:
    """Reads a tokenizer file (lower-casing, byte-level BPE with word ends) and encodes and decodes texts."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.labels = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(pattern)
        self.letters = byte_letters()
        self.chunks: dict[str, tuple[bytes, str]] = {}
        self.words: dict[str, tuple[bytes, str]] = {}

    def _word(self, word: str) -> tuple[bytes, str]:
        ids = self.automaton.encode(word if word.isalpha() and word.isascii() else "".join([self.letters[b] for b in word.encode("utf-8", "replace")]))
        found = b"".join(i.to_bytes(4, "little") for i in ids), " ".join(self.labels[i] for i in ids)
        if len(word) <= 64 and len(self.words) < WORDS:
            self.words[word] = found
        return found

    def _chunk(self, chunk: str) -> tuple[bytes, str]:
        """Ids (little-endian) and labels of a text without white space."""
        plain = "".join(c.lower() for c in unicodedata.normalize("NFC", chunk)) if not chunk.isascii() else chunk.lower()
        parts = [self.words.get(w) or self._word(w) for w in self.pattern.findall(plain)]
        found = parts[0] if len(parts) == 1 else (b"".join(p[0] for p in parts), " ".join(p[1] for p in parts))
        if len(chunk) <= 64 and len(self.chunks) < WORDS:
            self.chunks[chunk] = found
        return found

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids of a whole text as little-endian 32-bit integers, and the decoded text."""
        ids: list[bytes] = []
        labels: list[str] = []
        for k, part in enumerate(self.specials.split(text) if self.specials else [text]):
            if k % 2:
                ids.append(self.special[part].to_bytes(4, "little"))
                labels.append(part)
                continue
            plain = not any(c in part for c in _CONTROLS)
            known = self.chunks
            for chunk in part.split() if plain else filter(None, _SPACES.split(part)):
                found = known.get(chunk) or self._chunk(chunk)
                if found[0]:
                    ids.append(found[0])
                    labels.append(found[1])
        return b"".join(ids), " ".join(labels)

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs with these ids, joined as the tokenizer file's missing decoder asks."""
        return " ".join(self.labels[i] for i in ids)


@lru_cache(maxsize=2)
def _compiled(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``result``: n_tokens, ids_sha256 and decoded_sha256 of every whole text, and the ids themselves (``ids``, little-endian).

    A missing or blank text has no tokens. The tokenizer file is read once, by the
    driver, and sent to the tasks: its size is that of its vocabulary.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(texts: pd.Series) -> pd.DataFrame:
        tokenizer = _compiled(shared.value)
        rows = []
        for t in texts:
            ids, decoded = tokenizer.encode(t if isinstance(t, str) else "")
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode("utf-8", "replace")).hexdigest(), ids))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "ids"])

    return with_results(docs, [text], encode, "n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary")
