"""Cheap, noisy labeling functions (voters) for toxicity, based on lexicons and regex patterns.

A *term* is either a lowercase word or a stem: a prefix of three to eight letters plus a marker.
``*`` matches zero or more further letters. ``+`` requires at least one, which distinguishes insults
from the harmless words they derive from. Match *strength* is the match count divided by the square
root of the text's word count, so that an isolated mention in a long text carries little weight.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playcast.llm.arrays import parent_indices, reduce_lists
from playcast.llm.words import NOT_ALPHABETIC, split_words

STEM_LENGTHS = range(3, 9)
ANY_ENDING, SOME_ENDING = "*", "+"

# Equivalent to one match in a text of about a thousand words.
_ANY_MENTION_STRENGTH = 0.03


class TermCounter:
    """Counts term matches in a batch of texts, checking each distinct word once."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words = split_words(pc.ascii_lower(texts), NOT_ALPHABETIC)
        self.codes, vocabulary = self.words.coded()
        self.vocabulary = pc.utf8_trim(pc.utf8_lower(vocabulary), "¡¿«»„“”‘’…–— ")
        self.unit = 1 / np.sqrt(np.maximum(self.words.sizes, 1))

    def strength(
        self, terms: Sequence[str], weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the total strength of ``terms`` in each text, optionally weighted per term."""
        word_weights = np.zeros(len(self.vocabulary))
        for word_idx, term_idx in self._matches(terms):
            word_weights[word_idx] += 1 if weights is None else weights[term_idx]
        return (
            reduce_lists(word_weights[self.codes], self.words.bounds, dtype=float)
            * self.unit
        )

    def strengths(
        self, terms: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, term index and strength of each matching pair, ordered by text."""
        rows = parent_indices(self.words.bounds)
        flat_indices = [np.zeros(0, np.int64)]
        for word_idx, term_idx in self._matches(terms):
            word_to_term = np.full(len(self.vocabulary), -1)
            word_to_term[word_idx] = term_idx
            columns = word_to_term[self.codes]
            flat_indices.append(rows[columns >= 0] * len(terms) + columns[columns >= 0])
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        text_idx, columns = np.divmod(flat_indices, max(len(terms), 1))
        return text_idx, columns, counts * self.unit[text_idx]

    def _matches(self, terms: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching vocabulary indices and term indices, grouped by stem length and marker."""
        term_groups: dict[tuple[int | None, bool], list[int]] = {}
        for i, term in enumerate(terms):
            term_groups.setdefault(
                (stem_length(term), term.endswith(SOME_ENDING)), []
            ).append(i)
        for (length, requires_suffix), term_idx in term_groups.items():
            search_terms = pa.array(
                [strip_term_marker(terms[i]) for i in term_idx], pa.large_string()
            )
            prefixes = (
                pc.utf8_slice_codeunits(self.vocabulary, 0, length)
                if length
                else self.vocabulary
            )
            match_idx = pc.index_in(prefixes, search_terms).fill_null(-1).to_numpy()
            is_match = match_idx >= 0
            if requires_suffix:
                is_match &= np.asarray(pc.not_equal(prefixes, self.vocabulary))
            yield np.flatnonzero(is_match), np.array(term_idx)[match_idx[is_match]]


def strip_term_marker(term: str) -> str:
    """Return ``term`` without its trailing wildcard marker."""
    return term.rstrip(ANY_ENDING + SOME_ENDING)


def stem_length(term: str) -> int | None:
    """Return the number of letters in a stem, or ``None`` for a whole word."""
    return len(term) - 1 if term.endswith((ANY_ENDING, SOME_ENDING)) else None


class Lexicon(NamedTuple):
    """Flags a text as toxic when the total strength of ``terms`` is at least ``min_strength``."""

    name: str
    terms: Sequence[str]
    min_strength: float = _ANY_MENTION_STRENGTH

    def votes(self, counter: TermCounter) -> np.ndarray:
        """Return a boolean vote for each text in ``counter``."""
        return counter.strength(self.terms) >= self.min_strength


class Pattern(NamedTuple):
    """Flags a text as toxic when an RE2 regex's match strength is at least ``min_strength``."""

    name: str
    expression: str
    min_strength: float = _ANY_MENTION_STRENGTH

    def votes(self, counter: TermCounter) -> np.ndarray:
        """Return a boolean vote for each text in ``counter``."""
        match_counts = pc.count_substring_regex(
            counter.texts, self.expression
        ).to_numpy()
        return match_counts * counter.unit >= self.min_strength


Voter = Lexicon | Pattern

# Common abusive words and phrases. Corpus-specific terms are learned from the labels.
STOCK_VOTERS: tuple[Voter, ...] = (
    Lexicon(
        "insults",
        "cretin* dimwit* dumbass idiot* imbecil* jerk loser moron* stupid".split(),
    ),
    Lexicon(
        "contempt", "despicable loathsome pathetic repulsive vile worthless".split()
    ),
    Lexicon(
        "profanity",
        "asshole* bastard* bitch* bullshit cunt dickhead fuck* shit*".split(),
    ),
    Lexicon(
        "dehumanising",
        "degenerates filth parasites savages scum subhuman* vermin".split(),
    ),
    Lexicon(
        "french",
        "abruti* connard* connasse crétin* merde ordure salaud* salope*".split(),
    ),
    Lexicon(
        "german", "abschaum arschl* dummkopf hurensohn scheiß* trottel wichser".split()
    ),
    Lexicon(
        "spanish", "cabrón escoria estúpid* gilipoll* imbécil* mierda pendej*".split()
    ),
    Pattern(
        "name_calling",
        r"(?i)\byou('re| are)? (such )?(an? )?(fool|liar|pig|idiot|loser)\b",
    ),
    Pattern(
        "dismissal", r"(?i)\b(shut up|go to hell|get lost|screw you|nobody likes you)\b"
    ),
    Pattern(
        "threat",
        r"(?i)\b((kill|hurt|beat) you(rself)?|(hope you|deserve to|should) die)\b",
    ),
    Pattern("masked_word", r"(?i)\b[abcfs][a-z]?[*#@$%]{2,}[a-z]{1,4}\b"),
    Pattern("shouting", r"\b([A-Z]{3,} ){2,}[A-Z]{3,}!|[!?]{3,}"),
)


def compute_vote_masks(texts: pa.Array, voters: Sequence[Voter]) -> pa.Array:
    """Return one bitmask per text, where bit ``i`` is the vote of ``voters[i]``."""
    counter = TermCounter(texts)
    masks = np.zeros(len(texts), np.int64)
    for i, voter in enumerate(voters):
        masks |= voter.votes(counter).astype(np.int64) << i
    return pa.array(masks)
