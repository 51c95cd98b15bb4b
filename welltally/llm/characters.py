"""Convert texts to arrays of code points for character-level models."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from welltally.llm.arrays import RaggedArray

SPACE_CODE_POINT = ord(" ")


def normalize_letters(texts: pa.Array) -> RaggedArray:
    """Lowercase each text, pad it with spaces and collapse each run of non-letters to one space."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    case_folded = RaggedArray.of_lengths(
        _build_case_fold_table().take(code_points),
        np.fromiter(map(len, padded), np.int64),
    )
    keep_mask = case_folded.values != SPACE_CODE_POINT
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[case_folded.offsets[:-1]] = True
    return case_folded.filter(keep_mask)


@cache
def _build_case_fold_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SPACE_CODE_POINT, np.uint32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table
