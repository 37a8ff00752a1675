"""Byte-pair encoding as a deterministic automaton (Berglund, Martens and van der Merwe, 2024).

The automaton reads tokens and accepts exactly the sequences that applying the merges in order would
produce. It starts as one state that accepts any bytes. Each merge of ``u`` and ``v`` adds an arc
``uv`` parallel to every path ``u, v``, and redirects ``u`` to a copy of its old target state
without the arc ``v``. A word has exactly one accepted tokenization, so encoding finds that path
and decoding emits the arc labels.

A state differs little from the one it was copied from, so both transition tables are split into
pages that are shared between states.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

_ARCS_PER_PAGE = 1024
_BYTES_PER_PAGE = 16
# Encoding is vectorized for words up to this length; longer words are cheaper to encode one by one.
_LOCKSTEP_BYTES = 256
_START_STATE = 0


@dataclass(frozen=True)
class TokenAutomaton:
    """A BPE token automaton with a byte matcher that finds the tokens ending at each byte."""

    arc_of: np.ndarray  # token -> column in the arc table
    target_of: np.ndarray  # token -> target state of all its arcs
    length_of: np.ndarray  # token -> length in bytes
    arc_pages: np.ndarray  # state, page number -> row of missing_arcs
    missing_arcs: np.ndarray  # bitmap pages; a set bit means the state has no such arc
    byte_pages: np.ndarray  # matcher node, page number -> row of next_nodes
    next_nodes: np.ndarray  # pages of the matcher's transitions
    longest_at: np.ndarray  # matcher node -> the longest token that ends there
    next_shorter: np.ndarray  # token -> its longest proper suffix that is a token

    @classmethod
    def compile(
        cls, token_ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> TokenAutomaton:
        """Build the tables. Each merge must join bytes or earlier results into a new token."""
        arc_tables, reachable_tokens = _build_arc_tables(token_ids, merges)
        return cls(**arc_tables, **_build_matcher(token_ids, reachable_tokens))

    def has_arc(self, state, token):
        """Return whether ``state`` has an arc for ``token``. Accepts scalars or arrays."""
        page, column = divmod(self.arc_of[token], _ARCS_PER_PAGE)
        return (
            self.missing_arcs[self.arc_pages[state, page], column >> 3] >> (column & 7)
            & 1
            == 0
        )

    def encode(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated non-empty words, returning token ids and per-word token offsets.

        Every prefix of a word also has exactly one accepted tokenization. Its last token is the
        unique token that ends at the current byte and has an arc from the state preceding it.
        """
        last_token = np.zeros(len(content), np.int32)
        is_token_end = np.zeros(len(content), bool)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_short = lengths <= _LOCKSTEP_BYTES
        self._walk_together(
            content, starts[is_short], lengths[is_short], last_token, is_token_end
        )
        for start, end in zip(starts[~is_short], offsets[1:][~is_short]):
            self._walk_alone(
                content[start:end], last_token[start:end], is_token_end[start:end]
            )
        token_ends = np.flatnonzero(is_token_end)
        return last_token[token_ends], np.searchsorted(token_ends, offsets)

    def _advance(self, node, byte):
        page, column = divmod(byte, _BYTES_PER_PAGE)
        return self.next_nodes[self.byte_pages[node, page], column]

    def _walk_together(
        self, content, starts, lengths, last_token, is_token_end
    ) -> None:
        length_order = np.argsort(lengths)
        starts = starts[length_order]
        lengths = lengths[length_order]
        nodes = np.full(len(starts), _START_STATE)
        for bytes_read in range(1, lengths.max(initial=0) + 1):
            positions = starts[np.searchsorted(lengths, bytes_read) :] + (
                bytes_read - 1
            )
            nodes = self._advance(nodes[-len(positions) :], content[positions])
            tokens = self.longest_at[nodes]
            while len(positions):
                last_token[positions] = tokens
                token_sizes = self.length_of[tokens]
                states = np.where(
                    token_sizes < bytes_read,
                    self.target_of[last_token[positions - token_sizes]],
                    _START_STATE,
                )
                rejected = ~self.has_arc(states, tokens)
                positions = positions[rejected]
                tokens = self.next_shorter[tokens[rejected]]

        positions = starts + lengths - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self.length_of[last_token[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )

    def _walk_alone(self, word, last_token, is_token_end) -> None:
        node, states = _START_STATE, [_START_STATE]
        for position, byte in enumerate(word.tolist()):
            node = self._advance(node, byte)
            token = self.longest_at[node]
            while not self.has_arc(states[-self.length_of[token]], token):
                token = self.next_shorter[token]
            last_token[position] = token
            states.append(self.target_of[token])

        position = len(word) - 1
        while position >= 0:
            is_token_end[position] = True
            position -= self.length_of[last_token[position]]


def _index_by_token_id(
    token_ids: Mapping[bytes, int], values: Mapping[bytes, int]
) -> np.ndarray:
    table = np.zeros(max(token_ids.values()) + 1, np.int32)
    table[[token_ids[token] for token in values]] = list(values.values())
    return table


def _lay_out_arcs(
    merges: Sequence[tuple[bytes, bytes]],
) -> tuple[dict[bytes, int], list[range]]:
    """Return each token's column and the column range removed from each merge's new state.

    A state with no arc ``v`` never gains arcs for tokens that later merges form by appending to
    ``v``. Their columns directly follow that of ``v``, so each merge removes one contiguous range.
    """
    subtree_size = {bytes([byte]): 1 for byte in range(256)}
    for left, right in merges:
        if (
            left not in subtree_size
            or right not in subtree_size
            or left + right in subtree_size
        ):
            raise ValueError(
                f"the merge of {left!r} and {right!r} is repeated or comes too early"
            )
        subtree_size[left + right] = 1
    for left, right in reversed(merges):
        subtree_size[left] += subtree_size[left + right]

    column_of = {}
    unassigned_end = {}
    removed_ranges = []
    next_column = 0
    for token in (bytes([byte]) for byte in range(256)):
        column_of[token] = next_column
        unassigned_end[token] = next_column = next_column + subtree_size[token]
    for left, right in merges:
        removed_ranges.append(range(column_of[right], unassigned_end[right]))
        unassigned_end[left + right] = unassigned_end[left]
        column_of[left + right] = unassigned_end[left] = (
            unassigned_end[left] - subtree_size[left + right]
        )
    return column_of, removed_ranges


def _build_arc_tables(
    token_ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> tuple[dict[str, np.ndarray], list[bytes]]:
    """Return the arc tables and the tokens that are reachable from some input text."""
    column_of, removed_ranges = _lay_out_arcs(merges)
    pages, page_ids = [0], {0: 0}
    states = [[0] * (len(column_of) // _ARCS_PER_PAGE + 1)]
    target_of = {bytes([byte]): _START_STATE for byte in range(256)}

    for (left, right), columns in zip(merges, removed_ranges):
        if left not in target_of or right not in target_of:
            continue
        new_state = states[target_of[left]].copy()
        first_page, bit = divmod(columns.start, _ARCS_PER_PAGE)
        if pages[new_state[first_page]] >> bit & 1:
            continue
        for page in range(first_page, columns[-1] // _ARCS_PER_PAGE + 1):
            low = max(columns.start - page * _ARCS_PER_PAGE, 0)
            high = min(columns.stop - page * _ARCS_PER_PAGE, _ARCS_PER_PAGE)
            missing_mask = pages[new_state[page]] | (1 << high) - (1 << low)
            new_state[page] = page_ids.setdefault(missing_mask, len(pages))
            if new_state[page] == len(pages):
                pages.append(missing_mask)
        target_of[left + right] = target_of[right]
        target_of[left] = len(states)
        states.append(new_state)

    live_ids = {
        state: index
        for index, state in enumerate(sorted({_START_STATE, *target_of.values()}))
    }
    packed_pages = b"".join(
        page.to_bytes(_ARCS_PER_PAGE // 8, "little") for page in pages
    )
    tables = {
        "arc_of": _index_by_token_id(token_ids, column_of),
        "target_of": _index_by_token_id(
            token_ids, {token: live_ids[state] for token, state in target_of.items()}
        ),
        "length_of": _index_by_token_id(
            token_ids, {token: len(token) for token in column_of}
        ),
        "arc_pages": np.array([states[state] for state in live_ids], np.int32),
        "missing_arcs": np.frombuffer(packed_pages, np.uint8).reshape(len(pages), -1),
    }
    return tables, list(target_of)


def _build_matcher(
    token_ids: Mapping[bytes, int], tokens: Sequence[bytes]
) -> dict[str, np.ndarray]:
    """Build an Aho-Corasick token matcher with failure links resolved in the transition table."""
    children: list[dict[int, int]] = [{}]
    token_at = {}
    for token in tokens:
        node = _START_STATE
        for byte in token:
            node = children[node].setdefault(byte, len(children))
            if node == len(children):
                children.append({})
        token_at[node] = token

    pages = [[_START_STATE] * _BYTES_PER_PAGE]
    rows = [[0] * (256 // _BYTES_PER_PAGE)] * len(children)
    longest_match = [0] * len(children)
    output_links = {}
    queue = deque([(_START_STATE, _START_STATE)])
    while queue:
        node, suffix_link = queue.popleft()
        longest_match[node] = longest_match[suffix_link]
        if node in token_at:
            longest_match[node], output_links[token_at[node]] = (
                token_ids[token_at[node]],
                longest_match[suffix_link],
            )
        suffix_row = rows[suffix_link]
        rows[node] = row = suffix_row.copy()
        for byte, child in children[node].items():
            page, column = divmod(byte, _BYTES_PER_PAGE)
            queue.append((child, pages[suffix_row[page]][column]))
            if row[page] == suffix_row[page]:
                pages.append(pages[row[page]].copy())
                row[page] = len(pages) - 1
            pages[row[page]][column] = child
    return {
        "byte_pages": np.array(rows, np.int32),
        "next_nodes": np.array(pages, np.int32),
        "longest_at": np.array(longest_match, np.int32),
        "next_shorter": _index_by_token_id(token_ids, output_links),
    }
