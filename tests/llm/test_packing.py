"""Packing of very short documents, without Spark."""

import numpy as np
import pytest

from marketlens.llm.packing import Limits, Packer, Piece


@pytest.mark.parametrize("size, segments, tokens", [(2, 512, 1024), (10, 410, 4096)])
def test_short_documents_fill_sequences(size, segments, tokens):
    packer = Packer(Limits(), 0)
    for i in range(5000):
        packer.add(Piece(i, np.arange(size), 0, 0))
        packer.relieve()
    packer.finish()
    held = {}
    for _, _, length, _, _, sequence, _, _ in packer.rows:
        held.setdefault(sequence, []).append(length)
    assert sum(map(sum, held.values())) == 5000 * size and packer.waiting == 0
    assert max(map(len, held.values())) >= segments and max(map(sum, held.values())) == tokens
