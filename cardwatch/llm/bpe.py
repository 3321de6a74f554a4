"""Byte-pair encoding with exact merges in linear time, and decoding by an offset table.

An Aho-Corasick automaton over the vocabulary gives the longest token that starts at
each place of a word. The encoder takes the longest token, checks it against its left
neighbour, and falls back to shorter tokens, or back over the neighbour, until every
neighbouring pair is one that the merge rules would leave apart. That sequence is the
one that applying the merges in order would give.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import map_texts

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
# The splitting pattern of the vocabulary file; the white space is Unicode's.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"

# Distinct words whose codes a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000

ENCODED = "doc_id bigint, n_tokens bigint, ids binary, decoded string"
DIGESTS = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable Latin-1
    characters stand for themselves, the other bytes for letters from U+0100 on."""
    letters, spare = {}, 256
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            letters[chr(b)] = b
        else:
            letters[chr(spare)] = b
            spare += 1
    return letters


class WordBpe:
    """Encoder and decoder for a vocabulary file with word ends.

    Inside, a token is a string of symbols: U+0000-U+00FF for a byte within a word,
    256 higher for the last byte of a word.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = byte_letters()
        model = spec["model"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in [*model["vocab"].items(), *self.added.items()]}

        def symbols(token: str) -> str:
            ends = token.endswith(WORD_END)
            raw = [letters[c] for c in (token[: -len(WORD_END)] if ends else token)]
            return "".join(map(chr, raw[:-1])) + chr(raw[-1] + 256 * ends)

        self.length = {}
        self.matcher = ahocorasick.Automaton()
        by_symbols = {}
        for token, i in model["vocab"].items():
            s = symbols(token)
            by_symbols[s] = i
            self.length[i] = len(s)
            self.matcher.add_word(s, i)
        self.matcher.make_automaton()
        # For each merged token its rank and two halves; for each pair the merged token.
        self.merged: dict[tuple[int, int], int] = {}
        self.rank: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = model["vocab"][left], model["vocab"][right]
            whole = model["vocab"][left + right]
            self.merged[pair] = whole
            if whole not in self.rank:
                self.rank[whole], self.halves[whole] = rank, pair
        # The longest token that is a proper prefix of each token.
        self.shorter = {
            i: next((by_symbols[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in by_symbols), None)
            for s, i in by_symbols.items()
        }
        self.compatible: dict[tuple[int, int], bool] = {}
        # Decoding joins the tokens' names by spaces: one buffer of names, and where each starts.
        raw = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.buffer = np.frombuffer(b"".join(raw), np.uint8)
        self.sizes = np.array([len(x) for x in raw], np.int64)
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.codes: dict[str, bytes] = {}
        self.split = regex.compile(PIECES).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether the merges leave `left` and `right` as neighbours.

        They would not if some merge across the border came before the merges that
        built the two sides there. Undoing those merges from the last one back shows
        every pair that ever met at the border.
        """
        known = self.compatible.get((left, right))
        if known is not None:
            return known
        a, b, before, apart = left, right, (1 << 60, 0), True
        while True:
            whole = self.merged.get((a, b))
            # Equal merges run from left to right, so one inside the left token wins a tie.
            if whole is not None and (self.rank[whole], 1) < before:
                apart = False
                break
            ra, rb = self.rank.get(a, -1), self.rank.get(b, -1)
            if ra < 0 and rb < 0:
                break
            if ra > rb:
                before, a = (ra, 0), self.halves[a][1]
            else:
                before, b = (rb, 2), self.halves[b][0]
        self.compatible[left, right] = apart
        return apart

    def encode_word(self, word: str) -> list[int]:
        raw = word.encode()
        text = raw[:-1].decode("latin-1") + chr(raw[-1] + 256)
        longest: list[int | None] = [None] * len(text)
        length = self.length
        for end, token in self.matcher.iter(text):
            longest[end + 1 - length[token]] = token  # later ends are longer tokens
        tokens: list[int] = []
        open_ends = [True] * (len(text) + 1)  # places from which the rest may still be encoded
        at, token = 0, longest[0]
        while at < len(text):
            while token is not None:
                end = at + length[token]
                if open_ends[end] and (not tokens or self.stays_apart(tokens[-1], token)):
                    break
                token = self.shorter[token]
            if token is None:
                open_ends[at] = False
                token = tokens.pop()
                at -= length[token]
            else:
                tokens.append(token)
                at = end
                token = longest[at] if at < len(text) else None
        return tokens

    def code(self, word: str) -> bytes:
        if len(self.codes) >= REMEMBERED_WORDS:
            self.codes.clear()
        code = self.codes[word] = np.array(self.encode_word(word), "<u4").tobytes()
        return code

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        parts = self.specials.split(text) if self.specials else [text]
        out = []
        for part in parts:
            if part in self.added:
                out.append(self.added[part].to_bytes(4, "little"))
                continue
            if not part.isascii():
                # Letter by letter: no special form for a final sigma.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            known = self.codes
            for word in self.split(part.lower()):
                out.append(known.get(word) or self.code(word))
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The tokens' names joined by spaces, in UTF-8."""
        tokens = np.frombuffer(ids, "<u4")
        if not len(tokens):
            return b""
        sizes = self.sizes[tokens]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.offsets[tokens] - ends + sizes, sizes)
        return self.buffer[places[:-1]].tobytes()


def _read(tokenizer_dir: str | None) -> str:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def _mapped(docs: DataFrame, tokenizer_dir: str | None, schema: str, finish) -> DataFrame:
    # The vocabulary file has a fixed size of about 2 MB.
    vocabulary = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_dir))

    def start():
        bpe = WordBpe(vocabulary.value)

        def each(doc_id, text):
            ids = bpe.encode(text or "")
            return (doc_id, len(ids) // 4, *finish(ids, bpe.decode(ids)))

        return each

    return map_texts(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), schema, start)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode whole texts: doc_id, n_tokens, ids (little-endian unsigned 32-bit), decoded.

    One row per input row, repeated rows included; a null or empty text has no tokens.
    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR. Other columns
    are ignored.
    """
    return _mapped(docs, tokenizer_dir, ENCODED, lambda ids, text: (ids, text.decode()))


def encoding_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """`encode_documents` with SHA-256 digests in place of the ids and the decoded text."""
    return _mapped(
        docs, tokenizer_dir, DIGESTS,
        lambda ids, text: (hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()),
    )
