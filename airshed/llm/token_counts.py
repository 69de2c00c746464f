"""Count tokens per document under a unigram model, sharing work between words.

Texts fall into pre-tokens (a word with the space before it, or a single white
space). The distinct new pre-tokens of some texts form a trie. A node holds the
best score of splitting its prefix into vocabulary pieces and the number of
pieces used, so the scores of a shared prefix are computed once. All nodes of one
depth are scored together in numpy. A task keeps the counts of the words it has
met, and a known word costs one lookup. Counting needs no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
PRE_TOKEN = re.compile(r" ?\S+|\s")
#: Characters of distinct words whose counts a task keeps (some hundred bytes a word); beyond, it forgets them, which changes no count.
MAX_CHARACTERS = 2_000_000
#: Characters of texts whose new words are scored together.
TEXTS_AT_ONCE = 2_000_000
#: Longer words are scored one by one, as they share no useful prefixes.
LONGEST_IN_TRIE = 64


def load_pieces(model_file: str) -> dict[str, float]:
    """The ordinary pieces of a SentencePiece vocabulary, written with plain spaces, with unigram scores.

    A merge vocabulary stores ranks in place of probabilities; the score is then
    the log of a Zipf law over the ranks.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ordinary = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ordered = sorted(ordinary, key=lambda i: -model.get_score(i))
    total = math.log(sum(1 / (rank + 3) for rank in range(len(ordered))))
    return {model.id_to_piece(i).replace(SPACE, " "): -math.log(rank + 3) - total for rank, i in enumerate(ordered)}


class PieceEndings:
    """The pieces by their letters from the last to the first, as a sorted table of steps.

    A state stands for the last letters of one or more pieces. State 0 is the start,
    and the step at position ``i`` of the table leads to state ``i + 1``.
    """

    def __init__(self, pieces: dict[str, float]):
        endings = sorted({piece[i:][::-1] for piece in pieces for i in range(len(piece))}, key=lambda e: (len(e), e))
        numbers = {"": 0} | {ending: i + 1 for i, ending in enumerate(endings)}
        steps = np.array([numbers[e[:-1]] << 21 | ord(e[-1]) for e in endings], np.int64)
        # Shorter endings come first and, within a length, those of smaller states, so the steps are sorted already.
        self.steps = steps
        self.scores = np.array([-np.inf, *(pieces.get(e[::-1], -np.inf) for e in endings)])

    def step(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The states after one more letter to the left; 0 where no piece goes on."""
        wanted = states << 21 | letters
        at = np.searchsorted(self.steps, wanted)
        at[at == len(self.steps)] = 0
        return np.where(self.steps[at] == wanted, at + 1, 0) if len(self.steps) else np.zeros_like(states)


class UnigramCounts:
    """Token counts of words in their best split into pieces; the longest last piece wins among equals."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10  # for each byte of a character that no piece covers
        self.endings = PieceEndings(pieces)
        self.known: dict[str, int] = {}
        self.held = 0

    def learn(self, words: set[str]) -> None:
        """Make sure that ``known`` holds the counts of ``words``."""
        new = words - self.known.keys()
        self.held += sum(map(len, new))
        if self.held > MAX_CHARACTERS:
            self.known, new = {}, words
            self.held = sum(map(len, new))
        short = sorted(w for w in new if len(w) <= LONGEST_IN_TRIE)
        self.known.update(zip(short, self._count_in_trie(short)))
        self.known.update((w, self._count_alone(w)) for w in new if len(w) > LONGEST_IN_TRIE)

    def _count_in_trie(self, words: list[str]) -> list[int]:
        """Counts of sorted words, scored once per shared prefix."""
        if not words:
            return []
        lengths = np.array([len(w) for w in words])
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        counts = np.zeros(len(words), np.int64)
        # Per depth: the parents of the nodes, their letters, their best scores and the pieces used.
        levels = [(None, None, np.zeros(1), np.zeros(1, np.int64))]
        going, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        for depth in range(lengths.max()):
            letter = letters[starts[going] + depth]
            # Words are sorted, so those with a prefix in common are neighbours.
            is_new = np.r_[True, (node[1:] != node[:-1]) | (letter[1:] != letter[:-1])]
            levels.append(self._score(levels, node[is_new], letter[is_new]))
            node = np.cumsum(is_new) - 1
            ends = lengths[going] == depth + 1
            counts[going[ends]] = levels[-1][3][node[ends]]
            going, node = going[~ends], node[~ends]
        return counts.tolist()

    def _score(self, levels: list[tuple], parents: np.ndarray, letters: np.ndarray) -> tuple:
        """The next level: nodes with the given parents and letters, each the best over all pieces that end there."""
        best, used = np.full(len(parents), -np.inf), np.zeros(len(parents), np.int64)
        rows, up, letter = np.arange(len(parents)), parents, letters
        states = np.zeros(len(parents), np.int64)
        for _, (next_parents, next_letters, before, pieces_before) in zip(range(self.longest), reversed(levels)):
            states = self.endings.step(states, letter)
            if before is levels[-1][2]:
                size = 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)
                bare = self.endings.scores[states] == -np.inf
                best[bare], used[bare] = (before[up] + size * self.unknown)[bare], (pieces_before[up] + size)[bare]
            on = states > 0
            rows, up, states = rows[on], up[on], states[on]
            total = before[up] + self.endings.scores[states]
            better = (total >= best[rows]) & (total > -np.inf)
            best[rows[better]], used[rows[better]] = total[better], pieces_before[up[better]] + 1
            if next_parents is None or not len(rows):
                break
            up, letter = next_parents[up], next_letters[up]
        return parents, letters, best, used

    def _count_alone(self, word: str) -> int:
        """The count of one word, letter by letter."""
        best, used = [0.0], [0]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            top = (-math.inf, 0, 0) if word[end - 1] in self.pieces else (best[end - 1] + size * self.unknown, 1, used[end - 1] + size)
            for start in range(max(0, end - self.longest), end):
                score = self.pieces.get(word[start:end])
                if score is not None:
                    top = max(top, (best[start] + score, end - start, used[start] + 1))
            best.append(top[0])
            used.append(top[2])
        return used[-1]


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens and n_pretokens; a null or empty text has none."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = UnigramCounts(pieces)
        for batch in batches:
            tokens, words = [], []

            def count(texts: list[list[str]]) -> None:
                counts.learn(set().union(*texts))
                known = counts.known
                tokens.extend(sum([known[w] for w in text]) for text in texts)
                words.extend(map(len, texts))

            waiting, held = [], 0
            for text in batch.column(1):
                value = text.as_py()
                waiting.append(PRE_TOKEN.findall(" " + value) if value else [])
                held += len(value or "")
                if held > TEXTS_AT_ONCE:
                    count(waiting)
                    waiting, held = [], 0
            count(waiting)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(tokens, pa.int64()), pa.array(words, pa.int64())], ["doc_id", "n_tokens", "n_pretokens"])

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, n_tokens long, n_pretokens long")
