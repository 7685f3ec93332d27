"""Fast exact encoding of text columns with a public tokenizer file.

Natural text repeats its words, and a token never spans the step from a
non-space character to a space.  A text can therefore be cut at those steps,
every distinct unit encoded once by the ``tokenizers`` library, and the ids put
together again by array gathers.  The result equals the library's own for the
whole text, at a fraction of its cost.  That holds for the two kinds of tokenizer
files named below; with any other file the library encodes whole texts.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Unicode white space, as the tokenizers' patterns read it.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACED_UNIT = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
#: Units of plain words, marks and single line ends.  Their letter runs, mark runs and line ends are
#: pieces of their own in the tokenizers' split.  No apostrophe (contractions) or "<" (special tokens).
LETTERS, MARKS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff", re.escape("!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~")
PLAIN_UNIT = re.compile(f"(?:\n? ?[{LETTERS}]+[{MARKS}]*)+")
PLAIN_PIECE = re.compile(f" ?[{LETTERS}]+|[{MARKS}]+|\n")
#: Byte-level vocabularies write printable bytes as themselves and the rest from code point 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
#: (normalizer, pre-tokenizer) of byte-level files that keep white space ...
SPACED = (None, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True})
#: ... and of those that lower-case words and drop white space.
LOWER_CASED = (
    {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "behavior": "Removed", "invert": True, "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]})
#: Bytes of cached units: a worker keeps about ten times as much in all.
CACHED_BYTES = 16 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def encoder(path: str) -> UnitEncoder:
    """One encoder, with its cache, for all tasks that a Python worker runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return UnitEncoder(path)


class UnitEncoder:
    """Encodes columns of texts; null counts as empty text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        kind = settings["normalizer"], settings["pre_tokenizer"]
        self.spaced, self.in_units = kind == SPACED, kind in (SPACED, LOWER_CASED)
        self.tokenize_piece = self.tokenizer.model.tokenize
        self.marks = lru_cache(maxsize=4096)(lambda piece: self._piece(piece))
        self.byte_lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.byte_lengths[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another (uint32), and how many each text has.

        ``end_id`` is appended to every text's ids if given.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        ids, counts = self._by_units(texts) if self.in_units else self._whole(texts)
        if end_id is not None:
            ids = np.insert(ids, np.cumsum(counts), np.uint32(end_id))
            counts = counts + 1
        return ids, counts

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in texts.to_pylist()]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, counts.sum()), counts

    def _by_units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.known.nbytes > CACHED_BYTES:
            self._forget()
        odd = np.zeros(len(texts), bool)
        if self.spaced:
            # the cut before a space is safe only after a character that is no white space
            odd = pc.match_substring_regex(texts, f"[{WHITE_SPACE}] ").to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(odd), "", texts) if odd.any() else texts
        parts = pc.split_pattern(plain, " ")
        bounds = parts.offsets.to_numpy().astype(np.int64)
        words = parts.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
        bounds = bounds - bounds[0]
        codes, known = words.indices.to_numpy(), words.dictionary
        if self.spaced:
            opening, first = np.unique(codes[bounds[:-1]], return_inverse=True)
            table = self._lookup(pa.concat_arrays([
                pc.binary_join_element_wise(pa.scalar("", known.type), known, pa.scalar(" ", known.type)), known.take(pa.array(opening))]))
            units = table[codes]
            units[bounds[:-1]] = table[len(known) + first]
        else:
            units = self._lookup(known)[codes]
        per_unit = self.lengths[units]
        counts = np.add.reduceat(np.append(per_unit, 0), bounds[:-1]) if len(texts) else np.zeros(0, np.int64)
        ids = self._gather(units)
        if odd.any():
            ids, counts = self._with_odd(texts, odd, ids, counts)
        return ids, counts

    def _with_odd(self, texts, odd, ids, counts):
        """Put in the ids of texts whose white space comes in runs, cut at the safe steps only."""
        found = np.split(ids, np.cumsum(counts)[:-1])
        for i in np.flatnonzero(odd):
            found[i] = self._gather(self._lookup(pa.array(SPACED_UNIT.findall(texts[i].as_py()), pa.large_string())))
        return np.concatenate(found), np.array([len(x) for x in found], np.int64)

    def _gather(self, units: np.ndarray) -> np.ndarray:
        lengths = self.lengths[units]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.flat[np.repeat(self.starts[units] - ends + lengths, lengths) + np.arange(total)]

    def _lookup(self, units: pa.Array) -> np.ndarray:
        """Places of the units in the cache, encoding those that are new."""
        places = pc.index_in(units, value_set=self.known)
        if places.null_count:
            new = units.filter(places.is_null()).unique()
            ids = [self._encode_unit(u) for u in new.to_pylist()]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            self.starts = np.append(self.starts, len(self.flat) + np.cumsum(lengths) - lengths)
            self.lengths = np.append(self.lengths, lengths)
            self.flat = np.append(self.flat, np.fromiter(chain.from_iterable(ids), np.uint32, lengths.sum()))
            places = pc.coalesce(places, pc.add(pc.index_in(units, value_set=new), len(self.known)).cast(pa.int32()))
            self.known = pa.concat_arrays([self.known, new])
        return places.to_numpy(zero_copy_only=False).astype(np.int64)

    def _encode_unit(self, unit: str) -> list[int]:
        """Ids of one unit; the pieces of plain words go straight to the library's BPE model."""
        if unit.isascii() and unit.removeprefix(" ").isalpha():
            return self._piece(unit)
        if not PLAIN_UNIT.fullmatch(unit):
            return self.tokenizer.encode(unit, add_special_tokens=False).ids
        ids = []
        for piece in PLAIN_PIECE.findall(unit):
            ids += self._piece(piece) if piece[-1].isalpha() else self.marks(piece)
        return ids

    def _piece(self, piece: str) -> list[int]:
        if not self.spaced:
            piece = piece.strip().lower()
        if not piece.isascii():
            piece = piece.encode().decode("latin-1")
        if not (piece.isascii() and piece.isalpha()):
            piece = piece.translate(BYTE_CHARS)
        return [t.id for t in self.tokenize_piece(piece)] if piece else []
