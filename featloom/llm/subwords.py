"""Exact, fast use of a tokenizer file whose words encode independently.

The tokenizers library spends most of its time on words it has seen before.
`WordEncoder` keeps the ids of each distinct word, so a text costs one lookup a
word.  New words of Latin letters, digits and punctuation are merged in bulk by
tiktoken with ranks taken from the same file; all others go to the tokenizers
library itself.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# Bytes of words and ids kept per Python worker, and what each entry costs besides.
BYTES_KEPT = 48 << 20
ENTRY_BYTES = 130
WORD_END = "</w>"
# Latin-1 characters other than controls and white space.
_PLAIN = regex.compile(r"[!-~\xa1-\xff]+")
_NOT_PLAIN = "[^!-~\xa1-\xff]|<\\|"
_PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
_PIECES = regex.compile(_PIECE_PATTERN)
_SPLIT = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"


def _byte_of_letter() -> dict[str, int]:
    """Byte-level alphabets write printable bytes as themselves and the others,
    in order, as the characters from 256 on."""
    shown = {b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordEncoder:
    """Encodes white-space separated words with one tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        sample = ["word's", "Ab12", "<tag>", "\u00e9t\u00e9!"]
        apart = [i for w in sample for i in self._library([w])[0]]
        if apart != self.tokenizer.encode(" \n".join(sample), add_special_tokens=False).ids:
            raise ValueError(f"words do not encode independently in {path}")
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.bulk = self._merger(settings)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.known: dict[bytes, bytes] = {}
        self.bytes_known = 0

    def _merger(self, settings: dict) -> tiktoken.Encoding | None:
        """The same merges for tiktoken; the byte 1 stands for a word's end."""
        splitters = (settings.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        if settings["model"].get("end_of_word_suffix") != WORD_END or \
                splitters[0].get("pattern") != {"Regex": _SPLIT}:
            return None
        code, ranks = _byte_of_letter(), {}
        added = {t["id"] for t in settings["added_tokens"]}
        for token, rank in settings["model"]["vocab"].items():
            if rank not in added:
                ended = token.endswith(WORD_END)
                letters = token[:-len(WORD_END)] if ended else token
                ranks[bytes(code[x] for x in letters) + b"\x01" * ended] = rank
        self.newline = ranks[b"\n"]
        return tiktoken.Encoding("words", pat_str=r"[^\x01\n]+\x01|\n", mergeable_ranks=ranks, special_tokens={})

    def _library(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def learn(self, words: set[bytes]) -> None:
        """Encode the words that are not known yet."""
        if self.bytes_known > BYTES_KEPT:
            self.known.clear()
            self.bytes_known = 0
        new = [w for w in words if w not in self.known]
        plain, other = [], []
        for word in new:
            text = word.decode("utf-8", "replace")
            ok = self.bulk is not None and _PLAIN.fullmatch(text) and "<|" not in text
            (plain if ok else other).append((word, text))
        if plain:
            text = _PIECES.sub("\\g<0>\x01", "\n".join(t for _, t in plain).lower())
            ids = np.array(self.bulk.encode_ordinary(text), np.int32)
            ends = np.flatnonzero(ids == self.newline).tolist() + [len(ids)]
            start = 0
            for (word, _), end in zip(plain, ends, strict=True):
                self.known[word] = ids[start:end].tobytes()
                start = end + 1
        for start in range(0, len(other), 1000):
            part = other[start:start + 1000]
            for (word, _), ids in zip(part, self._library([t for _, t in part]), strict=True):
                self.known[word] = np.array(ids, np.int32).tobytes()
        self.bytes_known += sum(len(w) + len(self.known[w]) + ENTRY_BYTES for w in new)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end and the n + 1 offsets; null is empty.

        Each distinct word is encoded once, so many texts at a time cost less."""
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        placed = words.flatten().dictionary_encode()
        distinct = placed.dictionary
        other = pc.match_substring_regex(distinct, _NOT_PLAIN).to_numpy(zero_copy_only=False) | (self.bulk is None)
        plain, rest = distinct.filter(pa.array(~other)), distinct.filter(pa.array(other)).to_pylist()
        ids, ends = np.zeros(0, np.int32), np.zeros(0, np.int64)
        if len(plain):
            ended = pc.replace_substring_regex(pc.utf8_lower(plain.cast(pa.string())), _PIECE_PATTERN, "\\0\x01")
            text = pc.binary_join(pa.ListArray.from_arrays([0, len(ended)], ended), "\n")[0].as_py()
            ids = self.bulk.encode_to_numpy(text).astype(np.int32)
            breaks = np.flatnonzero(ids == self.newline)
            ids, ends = np.delete(ids, breaks), np.append(breaks - np.arange(len(breaks)), len(ids) - len(breaks))
        if rest:
            rest = [w.encode() for w in rest]
            self.learn({w for w in rest if w})
            coded = [self.known[w] if w else b"" for w in rest]
            ends = np.append(ends, len(ids) + np.cumsum([len(c) // 4 for c in coded]))
            ids = np.append(ids, np.frombuffer(b"".join(coded), np.int32))
        lists = pa.LargeListArray.from_arrays(pa.array(np.append(0, ends), pa.int64()), pa.array(ids))
        place = np.empty(len(distinct), np.int64)
        place[np.append(np.flatnonzero(~other), np.flatnonzero(other))] = np.arange(len(distinct))
        lists = lists.take(pa.array(place[placed.indices.to_numpy()]))
        bounds = words.offsets.to_numpy()
        return lists.flatten().to_numpy(), lists.offsets.to_numpy()[bounds - bounds[0]]

    def decode(self, ids: np.ndarray) -> str:
        """The library's decode(ids, skip_special_tokens=False)."""
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per file and Python worker."""
    return WordEncoder(path)
