"""Finite-state transducers for byte-level BPE: encoding bytes to tokens and decoding UTF-8."""

import math
from array import array
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corpus_stats.llm.batches import (
    to_binary_array,
    byte_lengths,
    flatten_bytes,
    slice_by_size,
)

MAX_STATES = 250_000

# Each byte adds at most one state, so this also bounds how far the tables can exceed max_states.
_BLOCK_BYTES = 1 << 17

# Below this many active pieces, a scalar loop is faster than a vectorized step.
_MIN_LANES = 24

# Well-formed UTF-8 (The Unicode Standard, table 3-7). Each entry holds the first and last lead
# byte of a range, the number of continuation bytes, and the bounds of the first continuation byte.
UTF8_SEQUENCES = (
    (0xC2, 0xDF, 1, 0x80, 0xBF),
    (0xE0, 0xE0, 2, 0xA0, 0xBF),
    (0xE1, 0xEC, 2, 0x80, 0xBF),
    (0xED, 0xED, 2, 0x80, 0x9F),
    (0xEE, 0xEF, 2, 0x80, 0xBF),
    (0xF0, 0xF0, 3, 0x90, 0xBF),
    (0xF1, 0xF3, 3, 0x80, 0xBF),
    (0xF4, 0xF4, 3, 0x80, 0x8F),
)

Tokens = tuple[int, ...]


def _as_int32_array(buffer: array) -> np.ndarray:
    return np.frombuffer(buffer, np.int32)


class _ArcTable:
    """A transducer's arcs, indexed by id in growable flat arrays that NumPy reads without copying.

    Arc id 0 is the sentinel for a missing arc. The table is sparse, so each state's slots are
    allocated on demand in blocks of 16 consecutive byte values.
    """

    def __init__(self) -> None:
        self._empty_block = array("i", [0] * 16)
        self._blocks, self._slots = array("i"), array("i", self._empty_block)
        self._outputs = array("i")
        self._output_offsets = array("i", [0, 0])
        self.targets = array("i", [0])
        self.exits = array("i")

    def _number(self, output: Tokens, target: int) -> int:
        self._outputs.extend(output)
        self._output_offsets.append(len(self._outputs))
        self.targets.append(target)
        return len(self.targets) - 1

    def add_state(self, final_output: Tokens) -> None:
        """Allocate the next state and record its end-of-input arc in ``exits``."""
        self._blocks += self._empty_block
        self.exits.append(self._number(final_output, 0))

    def add(self, state: int, byte: int, output: Tokens, target: int) -> int:
        """Store an arc and return its id."""
        block = state << 4 | byte >> 4
        if not self._blocks[block]:
            self._blocks[block] = len(self._slots)
            self._slots += self._empty_block
        arc = self._slots[self._blocks[block] + (byte & 15)] = self._number(
            output, target
        )
        return arc

    def find(self, state: int, byte: int) -> int:
        """Return the id of the arc leaving ``state`` on ``byte``, or 0 if it is missing."""
        return self._slots[self._blocks[state << 4 | byte >> 4] + (byte & 15)]

    def find_all(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Vectorized ``find`` over (state, byte) pairs."""
        blocks = _as_int32_array(self._blocks).take(states << 4 | data >> 4)
        return _as_int32_array(self._slots).take(blocks + (data & 15))

    def outputs(self, arcs: np.ndarray | list[int]) -> pa.ListArray:
        """Return the tokens emitted by each of the given arcs."""
        by_arc = pa.ListArray.from_arrays(
            _as_int32_array(self._output_offsets), _as_int32_array(self._outputs)
        )
        return by_arc.take(pa.array(arcs, pa.int32()))


class BpeTransducer:
    """A BPE encoder implemented as a deterministic transducer with lazily built states.

    At any token boundary, the tokens on each side equal those from encoding that side on its own
    (Berglund and van der Merwe, 2023). A nondeterministic automaton therefore only has to track
    where the current token may have started, which is at most one token length back. It is
    determinized with delayed output (Mohri, 1997): a state represents all remaining candidates,
    and a token is emitted as soon as they all agree on it. The delay depends only on the
    vocabulary, not on the input length.

    The tables are reset at ``max_states``, which bounds memory without affecting results.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_states: int = MAX_STATES
    ) -> None:
        self._ranks = ranks
        self._max_states = max_states
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._unfinished = {token[:n] for token in ranks for n in range(1, len(token))}
        self._whole_tokens = pa.array(ranks.keys(), pa.large_binary())
        ids = np.fromiter(ranks.values(), "<u4")
        self._whole_ids = to_binary_array(ids, np.arange(len(ids) + 1))
        self._forget()

    def transduce(self, data: bytes, state: int = 0) -> tuple[list[int], int]:
        """Consume ``data`` and return the emitted tokens and a state valid only for the next call."""
        tokens = []
        for start in range(0, len(data), _BLOCK_BYTES):
            path, state = self._walk(
                data[start : start + _BLOCK_BYTES], self._make_room(state)
            )
            tokens += self._arcs.outputs(path).values.to_numpy().tolist()
        return tokens, state

    def finish(self, state: int) -> Tokens:
        """Return the tokens still pending when the input ends in ``state``."""
        return self._tokens_of(self._held[state])

    def encode(self, piece: bytes) -> list[int]:
        """Encode one piece. A piece that is already in the vocabulary is never split."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        tokens, state = self.transduce(piece)
        return [*tokens, *self.finish(state)]

    def encode_all(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode a batch of pieces, packing each piece's ids as little-endian 32-bit integers."""
        blocks = [pa.array([], pa.large_binary())]
        for rows in slice_by_size(byte_lengths(pieces), _BLOCK_BYTES):
            if rows.stop - rows.start == 1:
                ids = np.array(self.encode(pieces[rows.start].as_py()), "<u4")
                blocks.append(pa.array([ids.tobytes()], pa.large_binary()))
            else:
                blocks.append(self._encode_together(pieces[rows]))
        exact_match_ids = self._whole_ids.take(pc.index_in(pieces, self._whole_tokens))
        return pc.coalesce(exact_match_ids, pa.concat_arrays(blocks))

    def _encode_together(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Advance all pieces in lockstep, one byte per step, then gather the arcs' outputs."""
        data, offsets = flatten_bytes(pieces)
        states = np.full(len(pieces), self._make_room(0), np.int32)
        path = np.empty(len(data), np.int32)
        lengths = np.diff(offsets)
        active_lanes, step = np.flatnonzero(lengths), 0
        while len(active_lanes) >= _MIN_LANES:
            positions = offsets[active_lanes] + step
            path[positions] = arcs = self._step(states[active_lanes], data[positions])
            states[active_lanes] = _as_int32_array(self._arcs.targets).take(arcs)
            step += 1
            active_lanes = active_lanes[lengths[active_lanes] > step]
        for lane in active_lanes:
            tail = slice(offsets[lane] + step, offsets[lane + 1])
            path[tail], states[lane] = self._walk(
                data[tail].tobytes(), int(states[lane])
            )
        emitted = self._arcs.outputs(
            np.insert(path, offsets[1:], _as_int32_array(self._arcs.exits)[states])
        )
        token_offsets = emitted.offsets.to_numpy()[offsets + np.arange(len(offsets))]
        return to_binary_array(
            emitted.values.to_numpy().astype("<u4"), token_offsets.astype(np.int64)
        )

    def _step(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return the arc for each (state, byte) pair, building any that are missing."""
        arcs = self._arcs.find_all(states, data)
        missing = np.flatnonzero(arcs == 0)
        unique_pairs, inverse = np.unique(
            states[missing] << 8 | data[missing], return_inverse=True
        )
        new_arcs = [self._add_arc(*divmod(pair, 256)) for pair in unique_pairs.tolist()]
        arcs[missing] = np.array(new_arcs, np.int32)[inverse]
        return arcs

    def _walk(self, data: bytes, state: int) -> tuple[list[int], int]:
        """Consume ``data`` from ``state`` and return the arcs traversed and the resulting state."""
        arcs, path = self._arcs, []
        for byte in data:
            path.append(arcs.find(state, byte) or self._add_arc(state, byte))
            state = arcs.targets[path[-1]]
        return path, state

    def _make_room(self, state: int) -> int:
        """Reset the tables if they are full, and return the possibly new id of ``state``."""
        pending = self._held[state]
        if len(self._held) >= self._max_states:
            self._forget()
        return self._state_of(pending)

    def _forget(self) -> None:
        self._held: list[bytes] = []
        self._states: dict[bytes, int] = {}
        self._merged: dict[bytes, Tokens] = {}
        self._arcs = _ArcTable()
        self._state_of(b"")

    def _state_of(self, pending: bytes) -> int:
        """Get or create the state keyed by the pending bytes, which determine its candidates."""
        if pending not in self._states:
            self._states[pending] = len(self._held)
            self._held.append(pending)
            self._arcs.add_state(self._tokens_of(pending))
        return self._states[pending]

    def _merge(self, data: bytes) -> Tokens:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""
        get_rank = self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [get_rank(a + b, math.inf) for a, b in pairwise(parts)]
        while pair_ranks and (min_rank := min(pair_ranks)) < math.inf:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i > 0:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return tuple(map(get_rank, parts))

    def _tokens_of(self, data: bytes) -> Tokens:
        if data not in self._merged:
            self._merged[data] = self._merge(data)
        return self._merged[data]

    def _add_arc(self, source: int, byte: int) -> int:
        pending = self._held[source] + bytes([byte])
        common_prefix = tokens = self._merged.get(pending) or self._merge(pending)
        for start in range(len(pending)):
            if common_prefix and pending[start:] in self._unfinished:
                candidate = self._tokens_of(pending[:start])
                while common_prefix != candidate[: len(common_prefix)]:
                    common_prefix = common_prefix[:-1]
        pending = pending[sum(map(self._lengths.get, common_prefix)) :]
        self._merged[pending] = tokens[len(common_prefix) :]
        return self._arcs.add(source, byte, common_prefix, self._state_of(pending))


class Utf8StreamDecoder:
    """An incremental UTF-8 decoder that buffers an incomplete trailing character.

    Malformed bytes become U+FFFD, exactly as if the whole input had been decoded at once.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return the characters it completes."""
        data = self._held + data
        complete_length = len(data) - self._unfinished(data[-3:])
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD if the input ended mid-character."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")

    @staticmethod
    def _unfinished(tail: bytes) -> int:
        """Return the length of the incomplete UTF-8 sequence at the end of ``tail``, or 0.

        Scanning only the last bytes is enough because any lead byte resets the automaton.
        """
        consumed = remaining = low = high = 0
        for byte in tail:
            if remaining and low <= byte <= high:
                consumed = consumed + 1
                remaining = remaining - 1
                low = 0x80
                high = 0xBF
            else:
                matches = (
                    rule
                    for first, last, *rule in UTF8_SEQUENCES
                    if first <= byte <= last
                )
                consumed, (remaining, low, high) = 1, next(matches, (0, 0, 0))
        return consumed if remaining else 0
