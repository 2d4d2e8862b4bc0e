"""SentencePiece text normalization that tracks the source offset of each output byte."""

from collections.abc import Sequence

import numpy as np

# The symbol that represents a space in a SentencePiece vocabulary.
SPACE_MARK = "▁".encode()

# Maps a byte offset to (match length in bytes, replacement).
Matches = dict[int, tuple[int, bytes]]

_SPACE = ord(" ")


class CharacterMap:
    """Precompiled normalization rules: a double-array trie of byte strings, then their replacements."""

    def __init__(self, charsmap: bytes) -> None:
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._labels = units & (1 << 31 | 0xFF)
        self._offsets = units >> 10 << ((units & 1 << 9) >> 6)
        self._ends_rule = (units & 1 << 8) > 0
        self._values = units & (1 << 31) - 1
        self._replacements = charsmap[4 + trie_size :]

    def longest_prefixes(self, data: np.ndarray) -> Matches:
        """Find the longest matching rule starting at each position of `data`.

        Trie traversal is vectorized across all positions, advancing one byte per step.
        """
        if not len(self._labels):
            return {}
        lengths, values = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        nodes = np.full(len(data), self._offsets[0])
        depth = 0
        while len(starts):
            label = data[starts + depth]
            is_match = self._labels[nodes ^ label] == label
            starts = starts[is_match]
            units = (nodes ^ label)[is_match]
            nodes = units ^ self._offsets[units]
            depth = depth + 1
            is_terminal = self._ends_rule[units]
            lengths[starts[is_terminal]], values[starts[is_terminal]] = (
                depth,
                self._values[nodes[is_terminal]],
            )
            in_bounds = starts + depth < len(data)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        match_starts = np.flatnonzero(lengths)
        replacements = self._replacements
        return {
            start: (length, replacements[value : replacements.index(0, value)])
            for start, length, value in np.array(
                [match_starts, lengths[match_starts], values[match_starts]]
            ).T.tolist()
        }


class Normalizer:
    """Applies a model's character map and whitespace settings. `symbols` are never rewritten."""

    def __init__(
        self,
        charsmap: bytes,
        add_prefix: bool,
        squeeze_spaces: bool,
        symbols: Sequence[bytes] = (),
    ) -> None:
        self._map = CharacterMap(charsmap)
        self._add_prefix = add_prefix
        self._squeeze_spaces = squeeze_spaces
        self._symbols = sorted(symbols, key=len)

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Normalize valid UTF-8 and return the output bytes and their alignment.

        The alignment maps each output byte to the offset in `text` of its source character or rule
        match, followed by the end offset of the last one. Spaces are not escaped, and space marks
        in the input are converted to spaces because the model cannot distinguish the two.
        """
        matches = self._matches(text)
        data, alignment = _apply_replacements(text, matches)
        start, end = 0, len(text)
        if self._squeeze_spaces:
            while (match := matches.get(start, (1, text[start : start + 1])))[
                1
            ] == b" ":
                start += match[0]
            is_space = data == _SPACE
            keep_mask = ~(is_space & np.append(True, is_space[:-1]))
            data = data[keep_mask]
            alignment = alignment[keep_mask]
        if SPACE_MARK in data.tobytes():
            data, alignment = _replace_space_marks(data, alignment)
        if self._add_prefix and start < end:
            data = np.append(np.uint8(_SPACE), data)
            alignment = np.append(np.int32(start), alignment)
        if self._squeeze_spaces and (length := len(data.tobytes().rstrip(b" "))) < len(
            data
        ):
            data, alignment, end = data[:length], alignment[:length], alignment[length]
        return data, np.append(alignment, np.int32(end))

    def _matches(self, text: bytes) -> Matches:
        matches = self._map.longest_prefixes(np.frombuffer(text, np.uint8))
        for symbol in self._symbols if matches else ():
            start = -1
            while (start := text.find(symbol, start + 1)) >= 0:
                matches[start] = len(symbol), symbol
        return matches


def _apply_replacements(text: bytes, matches: Matches) -> tuple[np.ndarray, np.ndarray]:
    """Apply replacements from left to right, skipping matches that overlap one already applied."""
    data = np.frombuffer(text, np.uint8)
    alignment = np.arange(len(data), dtype=np.int32)
    if not text.isascii():
        alignment = np.maximum.accumulate(alignment * (data & 0xC0 != 0x80))
    if not matches:
        return data, alignment

    text_parts, alignment_parts, cursor = [], [], 0
    for start, (length, replacement) in sorted(matches.items()):
        if start >= cursor:
            text_parts += [text[cursor:start], replacement]
            alignment_parts += [
                alignment[cursor:start],
                np.full(len(replacement), start, np.int32),
            ]
            cursor = start + length
    rewritten = np.frombuffer(b"".join([*text_parts, text[cursor:]]), np.uint8)
    return rewritten, np.concatenate([*alignment_parts, alignment[cursor:]])


def _replace_space_marks(
    data: np.ndarray, alignment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first, second, third = SPACE_MARK
    mark_starts = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    data = data.copy()
    data[mark_starts] = _SPACE
    continuation_indices = np.concatenate([mark_starts + 1, mark_starts + 2])
    return np.delete(data, continuation_indices), np.delete(
        alignment, continuation_indices
    )
