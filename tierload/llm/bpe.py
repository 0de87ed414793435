"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

Each word is merged with a priority queue of merge ranks over a doubly linked list of symbols; entries that
an earlier merge made stale are skipped. Words repeat, so each worker keeps a bounded memo of encoded words.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from functools import cached_property, lru_cache
from hashlib import sha256
from string import punctuation
from unicodedata import is_normalized

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tierload.llm.common import WordTable, map_rows, read_table

VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_alphabet() -> list[str]:
    """The character that stands for each byte: printable Latin-1 characters for themselves, the others counted on from 256."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def merge_symbols(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Apply the merges of lowest rank first, leftmost first among equals, until none applies."""
    n = len(symbols)
    if n < 2:
        return symbols
    symbols = list(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    queue = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := (symbols[i], symbols[i + 1])) in ranks]
    heapq.heapify(queue)
    while queue:
        _, i, (left, right) = heapq.heappop(queue)
        j = after[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue  # one of the two symbols has been merged since
        symbols[i], symbols[j] = left + right, ""
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (pair := (symbols[i], symbols[k])) in ranks:
                heapq.heappush(queue, (ranks[pair], i, pair))
        if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
            heapq.heappush(queue, (ranks[pair], h, pair))
    return [s for s in symbols if s]


class Codec:
    """Encoder and decoder of one vocabulary file whose words end in a marker and whose texts lose their white space.

    With ``library`` the tokenizers library merges the words; the ids are the same, and it is faster.
    """

    def __init__(self, path: str, memo: int = 600_000, library: bool = False):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        merges = () if library else model["merges"]
        self.ranks = {tuple(pair if isinstance(pair, list) else pair.split(" ")): r for r, pair in enumerate(merges)}
        self.packed = {s: i.to_bytes(4, "little") for s, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.mark = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.marks = tuple(s.encode() for s in self.special)
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter, self.model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model if library else None
        self.byte_letters = {i: text for i, text in enumerate(byte_alphabet()) if i >= 128}
        # Letters whose lower case depends on their neighbours or on the version of Unicode.
        self.own_lower = re.compile("[^\\x00-\\u024f]|\u0130").search
        self.words = WordTable(self._word, memo)
        self.chunks = WordTable(self._chunk, memo)

    @cached_property
    def text_of(self) -> dict[int, str]:
        """The vocabulary string of each id; only decoding needs it."""
        return {int.from_bytes(i, "little"): s for s, i in self.packed.items()} | {i: s for s, i in self.special.items()}

    def _word(self, word: str) -> bytes:
        """Ids of one word as little-endian 32-bit integers."""
        if self.model:
            return b"".join([self.packed[t.value] for t in self.model.tokenize(word)])
        symbols = merge_symbols([*word[:-1], word[-1] + self.end], self.ranks)
        return b"".join([self.packed[s] for s in symbols if s in self.packed])

    def _chunk(self, chunk: bytes) -> bytes:
        """As ``_word`` for a stretch of text without ASCII white space."""
        text = chunk.decode()
        word = text.rstrip(punctuation)
        if word.isalpha() and is_normalized("NFC", text) and not self.own_lower(word):
            # Letters and perhaps a run of punctuation after them: two words of the file's split pattern.
            lower = word.lower()
            own = self.words[lower if lower.isascii() else lower.encode().decode("latin-1").translate(self.byte_letters)]
            return own if len(word) == len(text) else own + self.words[text[len(word) :]]
        return b"".join([self.words[w] for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))])

    def _pieces(self, text: str | None) -> list[bytes]:
        data = (text or "").encode("utf-8", "replace")
        if not any(m in data for m in self.marks):
            return [*map(self.chunks.__getitem__, data.split())]
        out = []
        for part in self.mark.split(text):
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            else:
                out += map(self.chunks.__getitem__, part.encode("utf-8", "replace").split())
        return out

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, each a little-endian unsigned 32-bit integer."""
        return b"".join(self._pieces(text))

    def decode(self, ids: bytes) -> str:
        """Vocabulary strings of the ids joined by spaces; the vocabulary names no other decoder."""
        text_of = self.text_of
        return " ".join([text_of[i] for i in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=1)
def codec(path: str, library: bool = False) -> Codec:
    """One codec per worker process."""
    return Codec(path, library=library)


def encode_texts(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, ids): the token ids of each whole text as a binary column of 32-bit integers.

    Null and empty texts have no ids. Repeated keys give repeated rows.
    """

    def run(keys, texts):
        yield keys, map_list(codec(path).encode, texts)

    kind = dict(docs.dtypes)[key]
    return map_rows(docs.select(key, text), run, f"{key} {kind}, ids binary")


def decode_ids(encoded: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """Rows (key, text): each row's ids turned back into text; null ids give an empty text."""

    def run(keys, ids):
        yield keys, map_list(lambda b: codec(path).decode(b or b""), ids)

    kind = dict(encoded.dtypes)[key]
    return map_rows(encoded.select(key, "ids"), run, f"{key} {kind}, text string")


def map_list(fn, values) -> list:
    return [fn(v) for v in values]


def round_trip_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the number of tokens, a digest of the ids and a digest of the text decoded from them."""
    path = vocabulary_path()

    def run(doc_ids, texts):
        coder = codec(path)
        encoded = [coder.encode(t) for t in texts]
        yield (
            doc_ids,
            [len(ids) // 4 for ids in encoded],
            [sha256(ids).hexdigest() for ids in encoded],
            [sha256(coder.decode(ids).encode()).hexdigest() for ids in encoded],
        )

    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return map_rows(docs, run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
