"""Compile a byte-level BPE tokenizer into a deterministic finite-state transducer that counts tokens.

The transducer composes three stages: special token matching, pre-tokenization into words, and BPE
merging. Each stage buffers only the input that later characters could still affect, so the number of
states is finite. A transition consumes one character and outputs the number of tokens it finalizes.

There are too many states to enumerate up front, so transitions are compiled lazily on first use.
"""

import json
import math
from functools import reduce
from itertools import accumulate, pairwise
from operator import and_
from typing import NamedTuple

from tokenizers.pre_tokenizers import ByteLevel

from auditsift.llm.segments import splits_like_gpt2

# English contraction suffixes that the byte-level regex splits into separate words.
_CONTRACTION_SUFFIXES = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_IDLE, _LETTER, _NUMBER, _OTHER, _SPACE, _QUOTE = range(6)
_END, _CUT = "", None
# The low bits hold the code point in a table key and the token count in an entry. The state id sits above them.
_LOW_BITS = 21
_LOW_MASK = (1 << _LOW_BITS) - 1


class State(NamedTuple):
    """Input buffered by each stage: a special token prefix, a space or contraction, and a word's trailing bytes."""

    special: str = ""
    mode: int = _IDLE
    held: str = ""
    pending: str = ""


def check_compilable(tokenizer_json: str) -> None:
    """Raise ``ValueError`` unless this is a plain byte-level BPE tokenizer."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported))
        and {*ByteLevel.alphabet()} <= {*model["vocab"]}
    )
    special_tokens = sorted(token["content"] for token in config["added_tokens"])
    if (
        not is_plain_bpe
        or not splits_like_gpt2(config)
        or any(b.startswith(a) for a, b in pairwise(special_tokens))
    ):
        raise ValueError("Only a plain byte-level BPE tokenizer can be compiled.")


class Transducer:
    """A lazily compiled tokenizer. Its transition cache is cleared and rebuilt on reaching ``max_transitions``."""

    def __init__(self, tokenizer_json: str, max_transitions: int = 500_000) -> None:
        config = json.loads(tokenizer_json)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self._token_starts = {
            token[:end]
            for token in config["model"]["vocab"]
            for end in range(len(token))
        }
        self._specials = {token["content"] for token in config["added_tokens"]}
        self._special_starts = {
            token[:end] for token in self._specials for end in range(1, len(token))
        }
        self._max_transitions = max_transitions
        self._forget()

    def run(self, state: State, text: str) -> tuple[State, int]:
        """Consume ``text`` and return the resulting state and the number of tokens emitted."""
        table = self._table
        state_id = self._number(state)
        emitted = 0
        for code_point in map(ord, text):
            entry = table.get(state_id | code_point)
            if entry is None:
                entry = self._compile(state_id, code_point)
                table = self._table
            state_id = entry & ~_LOW_MASK
            emitted = emitted + (entry & _LOW_MASK)
        return self._states[state_id >> _LOW_BITS], emitted

    def flush(self, state: State) -> int:
        """Return the number of tokens left to emit if the text ends in ``state``."""
        state_id = self._number(state)
        entry = self._table.get(state_id | _LOW_MASK)
        return (
            self._compile(state_id, _LOW_MASK) if entry is None else entry
        ) & _LOW_MASK

    def count(self, text: str) -> int:
        """Count the tokens in a complete text."""
        state, emitted = self.run(self._states[0], text)
        return emitted + self.flush(state)

    def _forget(self) -> None:
        self._table, self._states, self._numbers = {}, [State()], {State(): 0}
        self._token_ends, self._characters = {}, {_END: (_IDLE, "")}

    def _number(self, state: State) -> int:
        state_id = self._numbers.get(state)
        if state_id is None:
            state_id = self._numbers[state] = len(self._states) << _LOW_BITS
            self._states.append(state)
        return state_id

    def _compile(self, state_id: int, code_point: int) -> int:
        state = self._states[state_id >> _LOW_BITS]
        if len(self._table) >= self._max_transitions:
            self._forget()
        next_state, emitted = self._step(
            state, _END if code_point == _LOW_MASK else chr(code_point)
        )
        entry = self._table[self._number(state) | code_point] = (
            self._number(next_state) | emitted
        )
        return entry

    def _step(self, state: State, char: str) -> tuple[State, int]:
        """Pass one character, or the end-of-text marker, through the three stages."""
        unread, mode, buffered, pending = state.special + char, *state[1:]
        emitted, pieces = 0, []
        while unread and (char == _END or unread not in self._special_starts):
            special = next(
                (token for token in self._specials if unread.startswith(token)), None
            )
            mode, buffered = self._split(
                mode, buffered, _END if special else unread[0], pieces
            )
            unread, emitted = unread[len(special or unread[0]) :], emitted + bool(
                special
            )
        if char == _END:
            mode, buffered = self._split(mode, buffered, _END, pieces)
        for piece in pieces:
            if piece is _CUT:
                pending, emitted = "", emitted + self._ends(pending).bit_count() - 1
            else:
                pending += "".join(self._describe(c)[1] for c in piece)
        # For any continuation, a token starts at one of these offsets. Tokens common to all of them are final.
        candidate_starts = (
            i for i in range(len(pending) + 1) if pending[i:] in self._token_starts
        )
        final_mask = reduce(and_, (self._ends(pending[:i]) for i in candidate_starts))
        return (
            State(unread, mode, buffered, pending[final_mask.bit_length() - 1 :]),
            emitted + final_mask.bit_count() - 1,
        )

    def _split(
        self, mode: int, buffered: str, char: str, pieces: list[str | None]
    ) -> tuple[int, str]:
        """Advance the pre-tokenizer by one character, appending text and word boundaries to ``pieces``."""
        char_class = self._describe(char)[0]
        if mode == _QUOTE:
            if buffered + char in _CONTRACTION_SUFFIXES:
                pieces += [buffered + char, _CUT]
                return _IDLE, ""
            if char != _END and any(
                suffix.startswith(buffered + char) for suffix in _CONTRACTION_SUFFIXES
            ):
                return _QUOTE, buffered + char
            pieces += ["'", _CUT, buffered[1:]] if buffered[1:] else ["'"]
            mode = _LETTER if buffered[1:] else _OTHER
        elif mode == _SPACE:
            # Split off the last whitespace character before a word. A plain space becomes that word's prefix.
            pieces += [buffered] if char_class in (_SPACE, _IDLE) else [_CUT, buffered]
            mode = char_class if buffered == " " and char_class != _IDLE else _SPACE
        if char_class != mode:
            pieces.append(_CUT)
            if char == "'":
                return _QUOTE, char
        if char_class == _SPACE:
            return _SPACE, char
        pieces.append(char)
        return char_class, ""

    def _describe(self, char: str) -> tuple[int, str]:
        """Return a character's class and its encoding in the byte-level alphabet.

        The class comes from the library's own pre-tokenizer, whose Unicode version may differ from Python's.
        """
        if char not in self._characters:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!", _SPACE: "\n"}
            char_class = next(
                candidate
                for candidate, sample in samples.items()
                if len(pre_tokenize(sample + char)) == 1
            )
            self._characters[char] = char_class, pre_tokenize(char)[0][0]
        return self._characters[char]

    def _ends(self, word: str) -> int:
        """Return a bitmask of the token boundaries in ``word``: offset 0 and each token's end offset."""
        if word not in self._token_ends:
            tokens = list(word)
            while ranks := [
                self._ranks.get(pair, math.inf) for pair in pairwise(tokens)
            ]:
                if (min_rank := min(ranks)) == math.inf:
                    break
                i = ranks.index(min_rank)
                tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
            self._token_ends[word] = sum(
                1 << end for end in accumulate(map(len, tokens), initial=0)
            )
        return self._token_ends[word]
