"""A subword vocabulary with piece scores, and the best ways to split text into its pieces.

The vocabulary comes from a SentencePiece model file; its pieces and scores are read as a unigram
model, in which the best split of a text has the greatest sum of scores. Of equally good splits the
one with the longer last piece wins, at every position, as in that library. Sums are exact here;
the library adds 32-bit floats, so the two differ where scores of very unequal size meet (a file may
give some pieces -1e9) or sums grow beyond their precision.

No piece runs on over a word boundary, so a text is split into units (a word with the space before
it) that are solved on their own. Each worker process remembers the units it has met, up to a fixed
number.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable

import ahocorasick
import sentencepiece

SPACE = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
#: Least score minus this is the score of a character that is in no piece.
UNKNOWN_PENALTY = 10.0
REMEMBERED_UNITS = 500_000


def default_model_path() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


class Remembered(dict):
    """Results of ``solve`` by unit. When half of ``most`` are new, older ones not used since go."""

    def __init__(self, solve: Callable[[str], object], most: int = REMEMBERED_UNITS):
        super().__init__()
        self.solve, self.most, self.older = solve, most, {}

    def __missing__(self, unit: str) -> object:
        if len(self) >= self.most // 2:
            self.older = dict(self)
            self.clear()
        found = self.older.get(unit)
        if found is None:
            found = self.solve(unit)
        self[unit] = found
        return found


class Vocabulary:
    """The pieces of a model with byte fallback, in an automaton that finds all that end at a character."""

    def __init__(self, model: bytes):
        self.processor = processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.bytes = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not processor.is_byte(self.bytes[0]):
            raise ValueError("the model has no pieces for single bytes")
        plain = {processor.id_to_piece(i): (processor.get_score(i), i) for i in ids
                 if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))}
        if any(SPACE in piece.lstrip(SPACE) for piece in plain):
            raise ValueError("the model has pieces that run on over a space")
        self.unknown = min(score for score, _ in plain.values()) - UNKNOWN_PENALTY
        characters = {c for piece in plain for c in piece}
        self.automaton = ahocorasick.Automaton()
        for piece, (score, i) in plain.items():
            self.automaton.add_word(piece, (len(piece), score, i))
        for c in characters - plain.keys():
            self.automaton.add_word(c, (1, self.unknown, -1))
        self.automaton.make_automaton()
        inside = "".join(re.escape(c) for c in sorted(characters - {SPACE}))
        self.units = re.compile(f"{SPACE}*[{inside}]+|{SPACE}+|.", re.DOTALL).findall
        self.text = [bytes([self.bytes.index(i)]) if processor.is_byte(i) else b"" if processor.is_control(i)
                     else processor.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]

    def split(self, text: str | None) -> list[str]:
        """The units of a text, in which spaces are marked as in pieces."""
        return self.units(self.processor.normalize(text)) if text else []

    def spelled(self, characters: str) -> list[int]:
        return [self.bytes[b] for b in characters.encode()]

    def count(self, unit: str) -> int:
        """How many pieces the best split has, without building it."""
        best, pieces = [0.0] + [float("-inf")] * len(unit), [0] * (len(unit) + 1)
        for last, (length, score, i) in self.automaton.iter(unit):
            score += best[last + 1 - length]
            if score > best[last + 1]:
                best[last + 1] = score
                pieces[last + 1] = pieces[last + 1 - length] + (1 if i >= 0 else len(unit[last].encode()))
        return pieces[-1] or len(unit.encode())

    def best(self, unit: str) -> tuple[list[int], float, float]:
        """The best split, its score, and by how much the second best one is worse."""
        least = float("-inf")
        best, second, back = [0.0] + [least] * len(unit), [least] * (len(unit) + 1), [None] * (len(unit) + 1)
        for last, (length, own, i) in self.automaton.iter(unit):
            start, end = last + 1 - length, last + 1
            score = best[start] + own
            if score > best[end]:
                second[end] = max(best[end], second[start] + own)
                best[end], back[end] = score, (start, i)
            elif score > second[end]:
                second[end] = score
        if back[-1] is None:
            return self.spelled(unit), self.unknown, float("inf")
        ids, at = [], len(unit)
        while at:
            at, i = back[at]
            ids[:0] = [i] if i >= 0 else self.spelled(unit[at])
        return ids, best[-1], best[-1] - second[-1]

    def n_best(self, unit: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best splits with their scores, best first.

        A forward pass gives the best score from the start to every character. The search then
        goes backward from the end: what a partial split has, plus that score, is exactly what its
        best completion will have, so splits are completed in order. Among equals the newest entry
        goes on first, and of those the longest piece.
        """
        ending: list[list[tuple[float, int, float, int]]] = [[] for _ in range(len(unit) + 1)]
        best = [0.0] + [float("-inf")] * len(unit)
        for last, (length, own, i) in self.automaton.iter(unit):
            start = last + 1 - length
            score = best[start] + own
            ending[last + 1].append((score, start, own, i))
            if score > best[last + 1]:
                best[last + 1] = score
        if not ending[-1]:
            return [(self.unknown, self.spelled(unit))]
        agenda, order, found = [(-best[-1], 0, len(unit), 0.0, None)], 0, []
        push, pop = heapq.heappush, heapq.heappop
        while agenda:
            total, _, at, score, later = pop(agenda)
            if at:
                for reached, start, own, i in reversed(ending[at]):
                    order -= 1
                    push(agenda, (-(score + reached), order, start, score + own, (start, i, later)))
                continue
            ids = []
            while later:
                start, i, later = later
                ids += [i] if i >= 0 else self.spelled(unit[start])
            found.append((-total, ids))
            if len(found) == n:
                break
        return found

    def decode(self, ids: list[int]) -> str:
        """The text that pieces spell; bytes that are no UTF-8 become replacement characters."""
        text = b"".join([self.text[i] for i in ids]).decode("utf-8", "replace")
        return text.removeprefix(" ")


_OPEN: dict[bytes, Vocabulary] = {}


def opened(model: bytes) -> Vocabulary:
    """The vocabulary of a model, built once in each worker process."""
    if model not in _OPEN:
        _OPEN.clear()
        _OPEN[model] = Vocabulary(model)
    return _OPEN[model]
