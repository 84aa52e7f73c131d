"""Text normalisation as a SentencePiece model defines it, with the source of every character.

A model may hold a compiled character map: a trie of UTF-8 prefixes whose leaves point to replacements. At each place of
a text the longest prefix wins. White space is then trimmed, prefixed and escaped as the model asks.
"""

from __future__ import annotations

import re

import numpy as np

#: The character that stands for a space inside pieces.
SPACE_MARK = "▁"


class CharacterMap:
    """The map's trie in its stored form: a double array of 32-bit units, then the replacements, each closed by a zero.

    A unit holds its byte in bits 0 to 7, whether a leaf follows in bit 8, and the distance to its children from bit 10
    on, in steps of 256 when bit 9 is set. A leaf holds the replacement's place in bits 0 to 30.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.replacements = compiled[4 + size :]
        calm = "".join(chr(c) for c in range(128) if self._alone(c))
        # A run of characters that start no prefix within ASCII stays as it is, up to the last one before other text.
        self.unchanged = re.compile(f"[{re.escape(calm)}]+(?![^\\x00-\\x7f])") if calm else None

    def _child(self, node: int, byte: int) -> int | None:
        """The place of a node's children after one more byte."""
        at = node ^ byte
        unit = self.units[at] if at < len(self.units) else 0x80000000
        return at ^ self._children(unit) if unit & 0x800000FF == byte else None

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << (8 if unit & 0x200 else 0)

    def _leaf(self, node: int, byte: int) -> bool:
        return bool(self.units[node ^ byte] & 0x100)

    def _alone(self, char: int) -> bool:
        """Whether no prefix is this ASCII character or starts with it and another one."""
        root = self._children(self.units[0])
        node = self._child(root, char)
        return node is None or not (self._leaf(root, char) or any(self._child(node, c) is not None for c in range(128)))

    def longest_prefix(self, data: bytes, start: int) -> tuple[int, str] | None:
        """Length in bytes and replacement of the longest prefix that the text has at a place."""
        node, found = self._children(self.units[0]), None
        for at in range(start, len(data)):
            below = self._child(node, data[at])
            if below is None:
                break
            if self._leaf(node, data[at]):
                found = at + 1 - start, self.units[below] & 0x7FFFFFFF
            node = below
        if found is None:
            return None
        length, place = found
        return length, self.replacements[place : self.replacements.index(b"\0", place)].decode()


class Normalizer:
    """Normalised texts, with the span of the original's UTF-8 bytes behind each of their characters."""

    def __init__(self, spec):
        """``spec``: the normaliser's settings in a model file."""
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.trims, self.prefixes, self.escapes = spec.remove_extra_whitespaces, spec.add_dummy_prefix, spec.escape_whitespaces

    def _mapped(self, text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
        data, parts, first, last, at = text.encode(), [], [], [], 0
        while at < len(text):
            run = self.map.unchanged and self.map.unchanged.match(text, at)
            if run:
                parts.append(run[0])
                first.extend(range(at, run.end()))
                last.extend(range(at, run.end()))
                at = run.end()
                continue
            found = self.map.longest_prefix(data, int(starts[at]))
            length, new = found or (int(ends[at] - starts[at]), text[at])
            final = int(np.searchsorted(ends, starts[at] + length))
            parts.append(new)
            first.extend([at] * len(new))
            last.extend([final] * len(new))
            at = final + 1
        return "".join(parts), starts[np.array(first, dtype=np.int64)], ends[np.array(last, dtype=np.int64)]

    def normalize(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text, and start and end in the original's bytes of each of its characters."""
        if not text:
            return "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        ends = np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))
        starts = np.concatenate([[0], ends[:-1]])
        if self.map:
            text, starts, ends = self._mapped(text, starts, ends)
        if self.trims and text:
            spaces = np.frombuffer(text.encode("utf-32-le"), dtype="<u4") == 0x20
            kept = ~spaces | ~np.concatenate([[True], spaces[:-1]])
            text, starts, ends = re.sub(" +", " ", text).lstrip(" "), starts[kept], ends[kept]
        if self.prefixes and text:
            text, starts, ends = " " + text, np.concatenate([starts[:1], starts]), np.concatenate([starts[:1], ends])
        if self.escapes:
            text = text.replace(" ", SPACE_MARK)
        if self.trims:  # The text's own space marks count as well.
            text = text.rstrip(SPACE_MARK if self.escapes else " ")
        return text, starts[: len(text)], ends[: len(text)]
