"""SentencePiece normalisation that tracks the source offset of every output byte."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SPACE = ord(" ")
SPACE_MARK = "▁".encode()


class AlignedBytes(NamedTuple):
    """A byte string with one source offset per byte, plus a trailing end offset."""

    text: bytes
    sources: np.ndarray


class CharacterMap:
    """Precompiled character map: a double-array trie from byte strings to their replacements."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        # Each unit packs a node's label, its end-of-key flag and the offset to its children.
        self._labels = units & 0x800000FF
        self._ends_key = units & 0x100 > 0
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self._replacements = charsmap[4 + trie_size :]

    def longest_matches(self, source: bytes) -> dict[int, tuple[int, bytes]]:
        """Map each matching start offset to the (end offset, replacement) of its longest match.

        Trie traversal is vectorised over all start offsets and advances one byte per iteration.
        """
        matches = {}
        if not len(self._labels):
            return matches
        codes = np.frombuffer(source, np.uint8)
        starts = np.flatnonzero(codes & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._offsets[0])
        depth = 0
        while len(starts):
            labels = codes[starts + depth]
            nodes, depth = nodes ^ labels, depth + 1
            has_child = self._labels[nodes] == labels
            starts = starts[has_child]
            nodes = nodes[has_child]
            is_terminal = self._ends_key[nodes]
            nodes = nodes ^ self._offsets[nodes]
            for start, pos in zip(
                starts[is_terminal].tolist(), self._values[nodes[is_terminal]].tolist()
            ):
                replacement = self._replacements[pos : self._replacements.index(0, pos)]
                matches[start] = start + depth, replacement
            in_bounds = starts + depth < len(codes)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return matches


@dataclass(frozen=True)
class Normaliser:
    """A model's normalisation rules. User-defined pieces (``protected``) are never rewritten."""

    character_map: CharacterMap
    protected: tuple[bytes, ...]
    adds_prefix: bool
    removes_extra_spaces: bool

    def normalise(self, source: bytes) -> AlignedBytes:
        """Normalise valid UTF-8, aligning each output byte to the start of its source span."""
        text, offsets = self.rewrite(source)
        codes = np.frombuffer(text, np.uint8)
        if self.removes_extra_spaces:
            is_space = codes == SPACE
            keep_mask = ~(is_space & np.append(True, is_space[:-1]))
            codes = codes[keep_mask]
            offsets = offsets[np.append(keep_mask, True)]
        if self.adds_prefix and source:
            codes = np.append(np.uint8(SPACE), codes)
            offsets = np.append(offsets[0], offsets)

        widths = np.append(np.where(codes == SPACE, len(SPACE_MARK), 1), 1)
        text = codes.tobytes().replace(b" ", SPACE_MARK)
        offsets = offsets.repeat(widths)
        if self.removes_extra_spaces:
            text = text.decode().rstrip(SPACE_MARK.decode()).encode()
        return AlignedBytes(text, offsets[: len(text) + 1])

    def rewrite(self, source: bytes) -> AlignedBytes:
        """Apply leftmost-longest replacements, leaving unmatched characters unchanged."""
        is_char_start = np.frombuffer(source + b"\0", np.uint8) & 0xC0 != 0x80
        char_starts = np.maximum.accumulate(
            np.arange(len(is_char_start), dtype=np.int32) * is_char_start
        )
        matches = self.character_map.longest_matches(source)
        for piece in sorted(self.protected, key=len):
            start = -1
            while (start := source.find(piece, start + 1)) >= 0:
                matches[start] = start + len(piece), piece
        if not matches:
            return AlignedBytes(source, char_starts)

        chunks = []
        widths = np.ones(len(char_starts), np.int64)
        prev_end = 0
        for start, (end, replacement) in sorted(matches.items()):
            if start >= prev_end:
                chunks += [source[prev_end:start], replacement]
                widths[start:end], widths[start], prev_end = 0, len(replacement), end
        return AlignedBytes(
            b"".join([*chunks, source[prev_end:]]), char_starts.repeat(widths)
        )
