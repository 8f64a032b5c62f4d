"""Streaming Viterbi segmentation of characters into the highest-scoring sequence of vocabulary pieces."""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping

from tramline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# One step of a path: (length in characters, score, text, token ids in reverse order).
Step = tuple[int, float, str, tuple[int, ...]]

# SentencePiece's penalty for an out-of-vocabulary character, relative to the lowest piece score.
_UNKNOWN_PENALTY = 10.0


class StreamingViterbi:
    """Incremental Viterbi decoder over a vocabulary of scored pieces.

    ``pieces`` maps each piece to its id and score; ``fallback`` returns the ids for an out-of-vocabulary character.

    ``allowed_transitions`` optionally maps each (previous, next) pair of pieces to whether that transition is
    allowed. The previous piece is empty at the start of input. The constraints must leave exactly one path to
    every boundary.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        fallback: Callable[[str], tuple[int, ...]],
        allowed_transitions: Mapping[tuple[str, str], bool] | None = None,
    ):
        self._fallback = fallback
        self._may_follow = allowed_transitions
        self._window = max(map(len, pieces))
        self._unknown_score = (
            min(score for _, score in pieces.values()) - _UNKNOWN_PENALTY
        )
        self._characters = {piece for piece in pieces if len(piece) == 1}
        steps = {
            piece: (len(piece), score, piece, (token_id,))
            for piece, (token_id, score) in pieces.items()
        }
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        # Map each piece prefix to the pieces that are suffixes of it, longest first.
        self._endings = {
            prefix: tuple(
                steps[prefix[start:]]
                for start in range(len(prefix))
                if prefix[start:] in steps
            )
            for prefix in prefixes
        }

    def segment(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield the token ids of the highest-scoring segmentation. Ties go to the longer last piece.

        Scores are kept in a sliding window sized to the longest piece. Whenever the backpointers outgrow that
        window, the ids up to the boundary where all surviving paths converge are emitted and their backpointers
        discarded. Convergence checks back off while paths diverge, as in a long run of one character.
        """
        suffix_matches = self._endings
        known_chars = self._characters
        allowed_transitions = self._may_follow
        neg_inf = -math.inf
        # The score and last piece of the best path to each boundary in the window.
        window = deque([(0.0, "")], maxlen=self._window)
        backpointers: list[Step] = []
        prefix, check_at = "", self._window
        for character in characters:
            prefix += character
            while prefix not in suffix_matches:
                prefix = prefix[1:]
            candidates = suffix_matches[prefix]
            if character not in known_chars:
                candidates += (
                    (
                        1,
                        self._unknown_score,
                        character,
                        self._fallback(character)[::-1],
                    ),
                )
            best_score = neg_inf
            for candidate in candidates:
                score, prev_piece = window[-candidate[0]]
                score += candidate[1]
                if score > best_score and (
                    allowed_transitions is None
                    or allowed_transitions[prev_piece, candidate[2]]
                ):
                    best_score, best_step = score, candidate
            window.append((best_score, best_step[2]))
            backpointers.append(best_step)

            if len(backpointers) > check_at:
                boundary = _find_convergence_point(backpointers, len(prefix))
                yield from _backtrack(backpointers, boundary)
                del backpointers[:boundary]
                check_at = max(self._window, 2 * len(backpointers))
        yield from _backtrack(backpointers, len(backpointers))


def _find_convergence_point(backpointers: list[Step], prefix_length: int) -> int:
    """Return the last boundary shared by all surviving paths, i.e. those ending where an incomplete piece may start."""
    boundary = len(backpointers)
    surviving = set(range(max(boundary - prefix_length, 0), boundary + 1))
    while len(surviving) > 1:
        if boundary in surviving:
            surviving.remove(boundary)
            surviving.add(boundary - backpointers[boundary - 1][0])
        boundary -= 1
    return surviving.pop()


def _backtrack(backpointers: list[Step], boundary: int) -> list[int]:
    ids: list[int] = []
    while boundary:
        length, _, _, step_ids = backpointers[boundary - 1]
        ids += step_ids
        boundary -= length
    return ids[::-1]
