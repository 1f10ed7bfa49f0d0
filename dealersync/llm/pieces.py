"""Token ids of whole texts, put together from the ids of their pieces.

Byte-level tokenizers first split a text by a pattern in which a single space
between two other characters always starts a new match. Texts can therefore be
cut at such spaces, and each distinct piece needs to be encoded only once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space that touches other white space belongs to a longer match.
_SPACES = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_TOUCHING = f" {_SPACES}|{_SPACES} "
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_KEPT_CHARS = 3 << 20
_LONGEST_KEPT = 64


def cut(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts one after another, without their leading space, and
    where each text's pieces start, with the end. A text's first piece, which has
    no leading space, is marked by an extra space instead."""
    whole = pc.fill_null(texts, "")
    touching = pc.match_substring_regex(whole, _TOUCHING)
    apart = pa.array([_LONE_SPACE.split(t) for t in whole.filter(touching).to_pylist()], pa.list_(pa.string()))
    parts = pa.concat_arrays([pc.split_pattern(whole.filter(pc.invert(touching)), " "), apart]).take(
        pa.array(np.argsort(np.argsort(touching.to_numpy(zero_copy_only=False), kind="stable"))))
    starts = np.cumsum([0, *pc.list_value_length(parts).to_pylist()])
    pieces = parts.flatten()
    first = np.zeros(len(pieces), bool)
    first[starts[:-1]] = True
    marked = pc.binary_join_element_wise("", pieces.filter(pa.array(first)), " ")
    return pc.replace_with_mask(pieces, pa.array(first), marked).dictionary_encode(), starts


def _spelled(piece: str) -> str:
    return piece[1:] if piece.startswith(" ") else " " + piece


class PieceEncoder:
    """Encodes texts with ``encode``, which maps strings to their ids as int32 bytes.

    The ids of short pieces are remembered up to a fixed amount of characters.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self._encode = encode
        self._known: dict[str, bytes] = {}
        self._chars = 0

    def ids(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another (int32) and where each text's ids start, with the end."""
        coded, starts = cut(pa.array(texts, pa.string()))
        joined = self.piece_ids(coded.dictionary)
        ends = np.r_[0, np.cumsum(pc.binary_length(joined).to_numpy()[coded.indices.to_numpy()] // 4)]
        every = joined.take(coded.indices)
        return np.frombuffer(every.buffers()[2] or b"", np.int32, ends[-1]), ends[starts]

    def piece_ids(self, pieces: pa.Array) -> pa.Array:
        """The ids of each distinct piece, as ``cut`` returns them, in int32 bytes."""
        known, wanted = self._known, pieces.to_pylist()
        new = [p for p in wanted if p not in known]
        known.update(zip(new, self._encode([_spelled(p) for p in new]), strict=True))
        found = pa.array([known[p] for p in wanted], pa.binary())
        for piece in new:
            if len(piece) > _LONGEST_KEPT:
                del known[piece]
            else:
                self._chars += len(piece)
        if self._chars > _KEPT_CHARS:
            known.clear()
            self._chars = 0
        return found
