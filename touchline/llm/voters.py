"""Cheap, noisy labelling functions (voters) for toxicity, based on lexicons and regular expressions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import mix64, segment_ids
from touchline.llm.words import TokenizedTexts

CLEAN, TOXIC = 0, 1
# A text's terms are its words plus their stems: prefixes of these lengths, taken from words longer than the prefix.
STEM_LENGTHS = (4, 5, 7)
# A lexicon needs more than one hit per this many words to match, so an isolated hit in a long text is ignored.
WORDS_PER_HIT = 250

# English seed lexicons. Lexicons for other languages are mined from labelled documents.
INSULTS = """
    bastard buffoon clown coward creep cretin dumb dumbass fool freak idiot idiotic idiots imbecile jerk loser losers
    moron moronic morons stupid
"""
CONTEMPT = """
    despicable disgusting filth filthy garbage parasite parasites pathetic repulsive scum scumbag subhuman trash
    vermin vile worthless
"""
PROFANITY = "arsehole asshole bitch bullshit crap dickhead fuck fucked fucker fucking piss prick shit shitty wanker"
COURTESY = "apologies appreciate appreciated grateful kindly please regards sincerely thank thanks welcome"

# Regular expressions for abusive language, in RE2 syntax.
PATTERNS = {
    "attack": r"(?i)\b(you(['’]re| are) (such an?|nothing but|a waste|a disgrace)|shut up|nobody likes you)\b",
    "threat": r"(?i)\b((kill|hang) yourself|i(['’]ll| will) (kill|hurt|destroy) you|go to hell|deserves? to die)\b",
    "masked_word": r"(?i)\b(f[*#@$]{1,3}c?k|sh[*#@$!1]t|b[*#@$!1]tch|a[*#@$]{2}hole)",
    "shouting": r"([A-Z]{3,}[!?]* +){3}[A-Z]{3,}!",
}


class TermBatch:
    """The terms in a batch of texts. ``different`` holds the distinct term hashes, and ``term`` indexes into it.

    ``text`` holds the text index of each occurrence, and ``is_stem`` flags the distinct terms that are stems.
    """

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts)
        hashes = [words.hashes]
        text_indices = [segment_ids(words.bounds)]
        for length in STEM_LENGTHS:
            long_words = np.flatnonzero(words.ends - words.starts > length)
            hashes.append(
                mix64(
                    ~words.spelling.of(
                        words.starts[long_words], words.starts[long_words] + length
                    )
                )
            )
            text_indices.append(text_indices[0][long_words])
        self.texts = texts
        self.words = np.diff(words.bounds)
        self.text = np.concatenate(text_indices)
        self.term, unique_hashes = pd.factorize(np.concatenate(hashes).view(np.int64))
        self.different = pd.Index(unique_hashes)
        self.is_stem = np.arange(len(unique_hashes)) > self.term[: len(words)].max(
            initial=-1
        )

    def among(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and vocabulary index of every occurrence of a term in ``vocabulary``."""
        vocab_indices = pd.Index(vocabulary).get_indexer(self.different)
        matches = np.flatnonzero((vocab_indices >= 0)[self.term])
        return self.text[matches], vocab_indices[self.term[matches]]


@dataclass(frozen=True)
class LexiconVoter:
    """Votes for ``label`` when the hit rate of its terms exceeds ``1 / WORDS_PER_HIT``. ``by_absence`` inverts this."""

    name: str
    terms: np.ndarray
    label: int = TOXIC
    by_absence: bool = False

    def fires(self, terms: TermBatch) -> np.ndarray:
        hits = np.bincount(terms.among(self.terms)[0], minlength=len(terms.words))
        return (hits * WORDS_PER_HIT > terms.words) != self.by_absence


@dataclass(frozen=True)
class RegexVoter:
    """Votes for ``label`` when a regular expression matches."""

    name: str
    pattern: str
    label: int = TOXIC

    def fires(self, terms: TermBatch) -> np.ndarray:
        return pc.match_substring_regex(terms.texts, self.pattern).to_numpy(
            zero_copy_only=False
        )


Voter = LexiconVoter | RegexVoter


def build_lexicon_voter(name: str, words: str, label: int = TOXIC) -> LexiconVoter:
    """Build a voter from a whitespace-separated word list."""
    return LexiconVoter(
        name, np.unique(TokenizedTexts(pa.array([words])).hashes.view(np.int64)), label
    )


def build_seed_voters() -> list[Voter]:
    """Build the default voters, which need no labelled data."""
    return [
        build_lexicon_voter("insults", INSULTS),
        build_lexicon_voter("contempt", CONTEMPT),
        build_lexicon_voter("profanity", PROFANITY),
        build_lexicon_voter("courtesy", COURTESY, CLEAN),
        *(RegexVoter(name, pattern) for name, pattern in PATTERNS.items()),
    ]


def get_toxic_terms(voters: Iterable[Voter]) -> np.ndarray:
    """Return the distinct term hashes of all lexicons that vote ``TOXIC``."""
    lexicons = [
        voter.terms
        for voter in voters
        if isinstance(voter, LexiconVoter) and voter.label == TOXIC
    ]
    return np.unique(np.concatenate([np.empty(0, np.int64), *lexicons]))


def compute_vote_bitmasks(voters: Sequence[Voter], terms: TermBatch) -> np.ndarray:
    """Return one bitmask per text, with bit ``i`` set if voter ``i`` fires."""
    return sum(
        voter.fires(terms).astype(np.int64) << bit for bit, voter in enumerate(voters)
    )
