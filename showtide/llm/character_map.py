"""SentencePiece text normalisation that tracks the source offset of every normalised byte."""

import re
from dataclasses import dataclass

import numpy as np

SPACE_SYMBOL = "▁".encode()

# Maps the start offset of each match to the end offset and replacement of the longest matching rule.
Rules = dict[int, tuple[int, bytes]]


class CharacterMap:
    """A model's precompiled normalisation rules: a double-array trie over UTF-8 bytes, followed by the replacements.

    A trie unit stores its label in the low byte, an end-of-rule flag in bit 8, and its child offset in bits 10 and
    up. Bit 9 scales that offset by 256. Units that store a replacement's offset have the top bit set.
    """

    def __init__(self, charsmap: bytes) -> None:
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._ends_rule = (units & 0x100) > 0
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self._replacements = charsmap[4 + trie_size :]

    def longest_rules(self, data: np.ndarray) -> Rules:
        """Find the longest matching rule at each character of `data`.

        The trie traversal is vectorised over all start offsets and advances one byte per iteration.
        """
        matches: Rules = {}
        if not len(self._labels):
            return matches
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._offsets[0])
        depth = 0
        while len(starts):
            labels = data[starts + depth]
            nodes ^= labels
            is_match = self._labels[nodes] == labels
            starts = starts[is_match]
            nodes = nodes[is_match]
            depth = depth + 1
            is_terminal = self._ends_rule[nodes]
            nodes ^= self._offsets[nodes]
            for start, offset in zip(
                starts[is_terminal].tolist(), self._values[nodes[is_terminal]].tolist()
            ):
                matches[start] = (
                    start + depth,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
            in_bounds = starts + depth < len(data)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return matches


@dataclass(frozen=True)
class Normalizer:
    """Normalises text using a model's character map and whitespace settings. Protected symbols bypass the map."""

    rules: CharacterMap
    protected: re.Pattern[bytes] | None
    adds_blank: bool
    blank_is_suffix: bool
    squeezes_blanks: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset in `text` of each output byte, plus the end offset."""
        rules = self.rules.longest_rules(np.frombuffer(text, np.uint8))
        if self.protected:
            rules |= {
                match.start(): (match.end(), match[0])
                for match in self.protected.finditer(text)
            }
        start = _skip_leading_spaces(text, rules) if self.squeezes_blanks else 0
        add_dummy_space = self.adds_blank and start < len(text)

        text, sources = _apply_rules(text, rules)
        if self.squeezes_blanks:
            text, sources = _collapse_spaces(text, sources)
        if add_dummy_space and not self.blank_is_suffix:
            text, sources = b" " + text, np.concatenate(
                [[start], sources], dtype=np.int32
            )
        widths = np.ones(len(sources), np.intp)
        widths[np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)] = len(
            SPACE_SYMBOL
        )
        text, sources = text.replace(b" ", SPACE_SYMBOL), np.repeat(sources, widths)
        if self.squeezes_blanks:
            text = text.decode().rstrip(SPACE_SYMBOL.decode()).encode()
            sources = sources[: len(text) + 1]
        if add_dummy_space and self.blank_is_suffix:
            text, sources = text + SPACE_SYMBOL, np.pad(
                sources, (0, len(SPACE_SYMBOL)), "edge"
            )
        return text, sources


def _skip_leading_spaces(text: bytes, rules: Rules) -> int:
    start = 0
    while (rule := rules.get(start, (start + 1, text[start : start + 1])))[1] == b" ":
        start = rule[0]
    return start


def _apply_rules(text: bytes, rules: Rules) -> tuple[bytes, np.ndarray]:
    """Apply rules from left to right, skipping overlapping matches, and return the text and its source offsets."""
    character_starts = np.arange(len(text) + 1, dtype=np.int32)
    character_starts[:-1] *= np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    np.maximum.accumulate(character_starts, out=character_starts)
    parts, sources, cursor = [], [], 0
    for start, (end, replacement) in sorted(rules.items()):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
            sources += [
                character_starts[cursor:start],
                np.full(len(replacement), start, np.int32),
            ]
            cursor = end
    return b"".join([*parts, text[cursor:]]), np.concatenate(
        [*sources, character_starts[cursor:]]
    )


def _collapse_spaces(text: bytes, sources: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces and collapse repeated spaces, except those in the middle of a single replacement."""
    data = np.frombuffer(text, np.uint8)
    positions = np.arange(len(data))
    last_non_space = np.maximum.accumulate(np.where(data != 0x20, positions, -1))
    keep_mask = (last_non_space >= 0) & (
        (positions - last_non_space <= 1) | (sources[last_non_space] == sources[:-1])
    )
    return data[keep_mask].tobytes(), sources[np.append(keep_mask, True)]
