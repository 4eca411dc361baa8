"""Extract candidate licence notices from text.

The candidate passages are each *segment* (a line or sentence), the header up to the first blank line, and each run
of segments that overlap the templates. A passage's cosine similarity to a template is bounded by the norm of the
template's unit vector restricted to their shared terms. This upper bound prunes whole texts early. In the remaining
texts, each passage is scored locally so that only those meeting the threshold are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, dropwhile, pairwise, takewhile

import numpy as np

from tickstrata.llm.license_templates import Template

# A bare name counts as a licence reference when it appears with one of these stems, as in "Licence: MIT".
_LEGAL_STEMS = ("licen", "copyright", "rights", "permi", "warrant", "distribut")
_LEGAL_NAMES = ("public domain", "creative commons", "cc by")
# Maximum number of consecutive segments with no template overlap allowed within a notice.
_MAX_GAP = 3
_PHRASE_WORDS = 3
_ROUNDING_TOLERANCE = 1e-8


class NoticeFinder:
    """Find candidate licence notices by TF-IDF cosine similarity.

    All text, including that of the ``templates``, must be lowercase words separated by single spaces.
    ``postings`` maps each term to its IDF, the indices of the templates containing it, and its weights in
    their unit vectors.
    """

    def __init__(
        self,
        templates: Sequence[Template],
        postings: Mapping[str, tuple[float, Sequence[int], Sequence[float]]],
        unknown_idf: float,
        min_similarity: float,
    ) -> None:
        self._threshold = min_similarity - _ROUNDING_TOLERANCE
        self._phrases = _extract_key_phrases(templates)
        self._words = {term for term in postings if " " not in term}
        self._pairs = {tuple(term.split()) for term in postings if " " in term}
        self._idf = {term: idf for term, (idf, _, _) in postings.items()}
        self._unknown_idf = unknown_idf
        self._numbers = {
            term: np.array(template_indices)
            for term, (_, template_indices, _) in postings.items()
        }
        self._weights = {
            term: np.array(weights) for term, (_, _, weights) in postings.items()
        }

    def notices(self, segments: Sequence[str | None]) -> list[str]:
        """Return the distinct passages that mention a licence and meet the threshold. ``None`` marks a blank line."""
        non_empty = list(filter(None, segments))
        if not self._can_match(" ".join(non_empty)):
            return []
        header = takewhile(
            lambda segment: segment is not None,
            dropwhile(lambda segment: not segment, segments),
        )
        passages = dict.fromkeys(
            [*non_empty, " ".join(filter(None, header)), *self._runs(non_empty)]
        )
        return [
            passage
            for passage in passages
            if self._speaks_of_licence(passage) and self._matches(passage)
        ]

    def _can_match(self, text: str) -> bool:
        """Check the similarity upper bound. False means neither the text nor any part of it can match a template."""
        words = text.split()
        shared_terms = [
            *self._words.intersection(words),
            *map(" ".join, self._pairs.intersection(pairwise(words))),
        ]
        return (
            self._greatest_sum(
                {term: self._weights[term] ** 2 for term in shared_terms}
            )
            ** 0.5
            >= self._threshold
        )

    def _matches(self, passage: str) -> bool:
        words = passage.split()
        counts = Counter([*words, *map(" ".join, pairwise(words))])
        tfidf = {
            term: (1 + math.log(count)) * self._idf.get(term, self._unknown_idf)
            for term, count in counts.items()
        }
        dot_product = self._greatest_sum(
            {
                term: tfidf[term] * self._weights[term]
                for term in tfidf
                if term in self._weights
            }
        )
        return dot_product >= self._threshold * math.hypot(*tfidf.values())

    def _greatest_sum(self, term_scores: Mapping[str, np.ndarray]) -> float:
        """Sum the scores per template and return the maximum. Each term has one score per template containing it."""
        if not term_scores:
            return 0.0
        template_indices = np.concatenate([self._numbers[term] for term in term_scores])
        return np.bincount(
            template_indices, np.concatenate(list(term_scores.values()))
        ).max()

    def _speaks_of_licence(self, passage: str) -> bool:
        """Check whether the passage contains a legal term or a key phrase from the templates.

        This avoids false positives where a name or number alone pushes a short line over the threshold,
        such as German "mit" or "Version 1.1".
        """
        words = passage.split()
        return any(
            keyword in passage for keyword in _LEGAL_STEMS + _LEGAL_NAMES
        ) or not all(
            self._phrases.isdisjoint(_phrases(words, length))
            for length in range(1, _PHRASE_WORDS + 1)
        )

    def _runs(self, segments: Sequence[str]) -> Iterator[str]:
        """Yield runs of segments with any words covered by template bigrams, then runs with at least 50% coverage.

        The loose pass keeps a reworded notice together, and the strict pass separates a notice from surrounding prose.
        """
        is_template_bigram = [
            False,
            *map(self._pairs.__contains__, pairwise(" ".join(segments).split())),
            False,
        ]
        cumulative_matches = [0, *accumulate(map(any, pairwise(is_template_bigram)))]
        offsets = [0, *accumulate(segment.count(" ") + 1 for segment in segments)]
        coverage = np.diff(
            [cumulative_matches[offset] for offset in offsets]
        ) / np.diff(offsets)
        for matched_indices in map(np.flatnonzero, (coverage > 0, coverage >= 0.5)):
            for run in np.split(
                matched_indices,
                np.flatnonzero(np.diff(matched_indices) > _MAX_GAP + 1) + 1,
            ):
                if len(run) > 1:
                    yield " ".join(segments[run[0] : run[-1] + 1])


def _phrases(words: Sequence[str], length: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[start:] for start in range(length)))


def _extract_key_phrases(templates: Sequence[Template]) -> set[tuple[str, ...]]:
    """Extract all trigrams, bigrams used by most licences ("released under"), and alphanumeric names ("gplv2")."""
    tokenized = [(template.license, template.text.split()) for template in templates]
    license_counts = Counter(
        bigram
        for _, bigram in {
            (name, bigram) for name, words in tokenized for bigram in pairwise(words)
        }
    )
    n_licenses = len({name for name, _ in tokenized})
    return {
        *(
            phrase
            for _, words in tokenized
            for phrase in _phrases(words, min(_PHRASE_WORDS, len(words)))
        ),
        *(bigram for bigram, count in license_counts.items() if 2 * count > n_licenses),
        *(
            (word,)
            for _, words in tokenized
            for word in words
            if word[0].isalpha() and not word.isalpha()
        ),
    }
