"""A minimal acyclic finite-state transducer from words to id sequences, stored as a flat array.

Each arc emits the remaining output prefix common to all words that traverse it. Emitting outputs
this early makes states with identical arcs equivalent, so deduplicating them gives the minimal
automaton, in which words share their suffixes (Mihov and Maurel, "Direct construction of minimal
acyclic subsequential transducers").
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from quayside.llm.byte_level import flatten_bytes

# An arc's label is its byte value plus one; label 0 marks the end of a word.
_END, _LABELS = 0, 257
_CELL_DTYPE = "<i8"


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a lexicon into the binary format that ``Transducer`` memory-maps."""
    words = sorted(lexicon)
    outputs = [tuple(lexicon[word]) for word in words]
    states: dict[tuple, int] = {(): 0}

    def build_state(start: int, stop: int, depth: int, n_emitted: int) -> int:
        """Build the state for a range of words sharing ``depth`` bytes and ``n_emitted`` ids."""
        arcs = []
        if start < stop and len(words[start]) == depth:
            arcs.append((_END, states[()], outputs[start][n_emitted:]))
            start += 1
        while start < stop:
            byte = words[start][depth]
            end = bisect_right(words, byte, start + 1, stop, key=itemgetter(depth))
            prefix = (
                commonprefix(outputs[start:end]) if end > start + 1 else outputs[start]
            )
            arcs.append(
                (
                    byte + 1,
                    build_state(start, end, depth + 1, len(prefix)),
                    prefix[n_emitted:],
                )
            )
            start = end
        return states.setdefault(tuple(arcs), len(states))

    root = build_state(0, len(words), 0, 0)
    keys, targets, offsets, ids = [], [], [0], []
    for arcs, state in states.items():
        for label, target, output in arcs:
            keys.append(state * _LABELS + label)
            targets.append(target)
            ids += output
            offsets.append(len(ids))
    sentinel_key = [len(states) * _LABELS]
    sections = (
        [root, len(states), len(targets)],
        keys,
        sentinel_key,
        targets,
        offsets,
        ids,
    )
    return b"".join(np.array(section, _CELL_DTYPE).tobytes() for section in sections)


class Transducer:
    """A compiled lexicon, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str) -> None:
        cells = np.asarray(np.memmap(path, _CELL_DTYPE, "r"))
        self._root, self.n_states, n_arcs = cells[:3].tolist()
        section_ends = np.cumsum([n_arcs + 1, n_arcs, n_arcs + 1])
        self._keys, self._targets, self._offsets, ids = np.split(
            cells[3:], section_ends
        )
        self._outputs = pa.LargeListArray.from_arrays(self._offsets, ids)

    def look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return each word's ids, or null if it is not in the lexicon. Vectorized across words."""
        data, word_offsets = flatten_bytes(words)
        labels = np.insert(data.astype(np.int16) + 1, word_offsets[1:], _END)
        active = np.arange(len(words))
        pos = word_offsets[:-1] + active
        states = np.full(len(words), self._root)
        accepted = np.zeros(len(words), bool)
        output_words = [active[:0]]
        output_arcs = [active[:0]]
        while active.size:
            at_end = labels[pos] == _END
            keys = states * _LABELS + labels[pos]
            arcs = np.searchsorted(self._keys, keys)
            has_arc = self._keys[arcs] == keys
            has_output = has_arc & (self._offsets[arcs] < self._offsets[arcs + has_arc])
            output_words.append(active[has_output])
            output_arcs.append(arcs[has_output])
            accepted[active[has_arc & at_end]] = True
            has_next = has_arc & ~at_end
            active = active[has_next]
            pos = pos[has_next] + 1
            states = self._targets[arcs[has_next]]

        word_indices = np.concatenate(output_words)
        arcs = np.concatenate(output_arcs)
        word_indices, arcs = (
            word_indices[accepted[word_indices]],
            arcs[accepted[word_indices]],
        )
        order = np.argsort(word_indices, kind="stable")
        outputs = self._outputs.take(arcs[order]).cast(pa.list_(pa.int32()))
        first_arcs = np.searchsorted(word_indices[order], np.arange(len(words) + 1))
        offsets = outputs.offsets.to_numpy()[first_arcs]
        return pa.ListArray.from_arrays(
            offsets, outputs.values, mask=pa.array(~accepted)
        )
