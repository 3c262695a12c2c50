"""Locate tokenizer files, and find all occurrences of a vocabulary's pieces in texts."""

import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd

from wavetally.errors import SetupError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SUBWORD_SCORES_FILE = "piece_bpe_32k.model"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).

    The file is only read on the driver.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise SetupError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return Path(tokenizer_dir, filename)


class PieceTrie:
    """A trie of distinct byte strings, with vectorized traversal from every text position."""

    def __init__(self, pieces: Sequence[bytes]):
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._piece_at = np.full(len(edges) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def occurrences(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece id of every match contained in a single text."""
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = [(ends[:0],) * 3]
        while len(ends):
            nodes = self._edges.get_indexer(nodes << 8 | data[ends]) + 1
            ends = ends[nodes > 0] + 1
            nodes = nodes[nodes > 0]
            piece_ids = self._piece_at[nodes]
            match_ends = ends[piece_ids >= 0]
            matches.append(
                (match_ends - len(matches), match_ends, piece_ids[piece_ids >= 0])
            )
            in_bounds = ends < text_ends[ends - 1]
            ends, nodes = ends[in_bounds], nodes[in_bounds]
        return tuple(map(np.concatenate, zip(*matches)))
