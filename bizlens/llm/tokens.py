"""Token ids of whole text columns.

Most of a corpus is the same words over and over. Where a vocabulary never
joins text across certain borders, the texts of a batch are cut there, every
distinct part is tokenised once, and the ids are gathered from one array.
The ids are those that the tokenizer gives for the whole text.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bizlens.llm import hashing

# Both patterns end a token wherever a letter, a digit or a symbol is followed
# by white space, or a letter by a symbol.
_KEEPS_SPACE = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
_DROPS_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# White space beyond ASCII, and controls that count as white space in part of
# the regular expression engines: texts that hold them are tokenised whole.
_OTHER_SPACE = "[\x1c-\x1f\x85\xa0  -     　]"
_KNOWN_PARTS, _KNOWN_IDS = 600_000, 10_000_000
_BATCH_BYTES = 32 << 20
_PLAIN_PART = re.compile(r" ?[^\s\x01]{1,99}").fullmatch


class TokenIds:
    """Tokenises Arrow text columns with the vocabulary in a file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        splits = spec.get("pre_tokenizer") or {}
        first = (splits.get("pretokenizers") or [{}])[0]
        if splits == _KEEPS_SPACE and not spec.get("normalizer"):
            self.border = "\n"
        elif first.get("pattern") == {"Regex": _DROPS_SPACE}:
            self.border = " \x01 "
        else:
            self.border = None
        if self.border:
            ((self.border_id,),) = self._ids([self.border])
        special = [pc_escape(t["content"]) for t in spec.get("added_tokens", [])]
        self.whole = "|".join([_OTHER_SPACE, *special])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _parts(self, raw: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Where the parts of some texts begin; parts never cross texts."""
        if not self.border:
            return np.unique(offsets[:-1][np.diff(offsets) > 0])
        letter = ((raw | 32) - np.uint8(97)) < 26
        space = (raw == 32) | ((raw - np.uint8(9)) < 5)
        starts = np.zeros(len(raw), bool)
        starts[1:] = (space[1:] & ~space[:-1]) | (letter[:-1] & ~letter[1:] & (raw[1:] < 128))
        for k in np.flatnonzero(whole):
            starts[offsets[k] : offsets[k + 1]] = False
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(starts)

    def _learn(self, parts: list[bytes]) -> None:
        """Tokenise parts: plain words joined by borders, others one by one."""
        texts = [p.decode() for p in parts]
        plain = [bool(self.border and _PLAIN_PART(t)) for t in texts]
        joined, others = ([k for k, p in enumerate(plain) if p is wanted] for wanted in (True, False))
        found: list = [None] * len(texts)
        for at in range(0, len(joined), 2000):
            some = joined[at : at + 2000]
            ids = np.array(self._ids([self.border + self.border.join(texts[k] for k in some) + self.border])[0], np.uint32)
            cuts = np.flatnonzero(ids == self.border_id)
            for k, a, b in zip(some, (cuts[:-1] + 1).tolist(), cuts[1:].tolist(), strict=True):
                found[k] = ids[a:b]
        for k, ids in zip(others, self._ids([texts[k] for k in others]), strict=True):
            found[k] = np.array(ids, np.uint32)
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts)), strict=True))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, *found])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row (unsigned 32-bit), and where each
        text's begin in them, with the total at the end. NULL is empty."""
        raw, offsets = hashing.text_bytes(column)
        whole = pc.match_substring_regex(column.fill_null(""), self.whole).to_numpy(zero_copy_only=False).astype(bool)
        ids, before = [np.empty(0, np.uint32)], [np.zeros(1, np.int64)]
        for a, b in hashing.chunks(offsets, _BATCH_BYTES):
            part = offsets[a : b + 1] - offsets[a]
            found, begin = self._encode(raw[offsets[a] : offsets[b]], part, whole[a:b])
            before.append(before[-1][-1] + begin)
            ids.append(found)
        return np.concatenate(ids), np.concatenate(before)

    def _encode(self, raw: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(raw):
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        if len(self.known) > _KNOWN_PARTS or len(self.ids) > _KNOWN_IDS:
            self._forget()
        begin = self._parts(raw, offsets, whole)
        buffers = [None, pa.py_buffer(np.append(begin, len(raw)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(raw))]
        coded = pa.Array.from_buffers(pa.large_binary(), len(begin), buffers).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn([p for p in distinct if p not in self.known])
        known = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        first = self.ends[known]
        size = self.ends[known + 1] - first
        end = np.cumsum(size)
        ids = self.ids[np.arange(end[-1]) + np.repeat(first - end + size, size)]
        return ids, np.concatenate([[0], end])[np.searchsorted(begin, offsets[1:])]


def pc_escape(text: str) -> str:
    """`text` as a regular expression that matches it literally."""
    return "".join(c if c.isalnum() else f"\\{c}" for c in text)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_LOADED: dict[str, TokenIds] = {}


def token_ids(path: str) -> TokenIds:
    """The tokenizer of a file, loaded once per Python process."""
    if path not in _LOADED:
        _LOADED[path] = TokenIds(path)
    return _LOADED[path]
