"""Pre-filter text lines by an upper bound on their TF-IDF cosine similarity to license templates."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from welltally.llm.arrays import RaggedArray, run_start_mask
from welltally.llm.shingles import GOLDEN_GAMMA, mix64, word_hashes

# Cosine similarities are rounded before comparison, so the bound allows this much tolerance.
COSINE_TOLERANCE = 1e-8


class TemplateVocabulary(NamedTuple):
    """The hashed ``terms`` of all templates, with each template stored as indices into them.

    ``rarity`` holds each term's IDF weight, plus a final entry for out-of-vocabulary terms.
    """

    terms: np.ndarray
    rarity: np.ndarray
    templates: list[np.ndarray]

    @classmethod
    def of(cls, templates: pa.Array) -> TemplateVocabulary:
        """Build the vocabulary from templates whose words are separated only by whitespace."""
        template_ids, term_hashes, _ = _count_terms(templates)
        terms, term_ids, doc_freqs = np.unique(
            term_hashes, return_inverse=True, return_counts=True
        )
        idf = 1 + np.log((1 + len(templates)) / (1 + np.append(doc_freqs, 0)))
        return cls(
            terms, idf, [term_ids[template_ids == i] for i in range(len(templates))]
        )

    def lines_within_reach(self, texts: pa.Array, min_cosine: float) -> RaggedArray:
        """Return, per text, the indices of lines that could reach ``min_cosine`` with a template.

        By the Cauchy-Schwarz inequality, the cosine similarity is at most the norm of the line's
        unit vector restricted to the template's terms.
        """
        lines_by_text = pc.split_pattern(texts, "\n")
        lines = lines_by_text.flatten()
        line_ids, term_hashes, term_counts = _count_terms(lines)
        term_ids = (
            pc.index_in(term_hashes, pa.array(self.terms))
            .fill_null(len(self.terms))
            .to_numpy()
        )
        sq_weights = ((1 + np.log(term_counts)) * self.rarity[term_ids]) ** 2
        min_sq_norms = max(min_cosine - COSINE_TOLERANCE, 0) ** 2 * np.bincount(
            line_ids, sq_weights, len(lines)
        )

        term_mask = term_ids < len(self.terms)
        term_mask &= (
            np.bincount(line_ids, sq_weights * term_mask, len(lines)) > min_sq_norms
        )[line_ids]
        line_ids = line_ids[term_mask]
        term_ids = term_ids[term_mask]
        sq_weights = sq_weights[term_mask]
        is_candidate = np.zeros(len(lines), bool)
        for template in self.templates:
            is_candidate |= (
                np.bincount(
                    line_ids, sq_weights * np.isin(term_ids, template), len(lines)
                )
                > min_sq_norms
            )

        all_lines = RaggedArray.of_lengths(
            np.arange(len(lines)), lines_by_text.value_lengths().to_numpy()
        )
        line_numbers = (all_lines.values - all_lines.offsets[all_lines.owners]).astype(
            np.int32
        )
        return RaggedArray(line_numbers, all_lines.offsets).filter(is_candidate)


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each distinct unigram and bigram in each text."""
    words = word_hashes(texts)
    text_ids = words.owners
    unigrams = mix64(words.values)
    same_text = text_ids[1:] == text_ids[:-1]
    terms = np.concatenate(
        [unigrams, mix64(unigrams[:-1] * GOLDEN_GAMMA + unigrams[1:])[same_text]]
    )
    text_ids = np.concatenate([text_ids, text_ids[1:][same_text]])
    keys = terms + text_ids.view(np.uint64)
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return (
        text_ids[order[run_starts]],
        terms[order[run_starts]],
        np.diff(run_starts, append=len(order)),
    )
