"""Dense feature extraction for the toxicity classifier."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cladewise.llm.text import (
    CAPITAL,
    KINDS,
    LETTER,
    PUNCTUATION,
    SYMBOL,
    to_code_points,
    classify_code_points,
)

# Common English insults, profanity and violent terms. Other terms are learned from the labels.
INSULTS = frozenset(
    """ass asshole bastard bitch cretin disgusting dumb fool idiot idiots imbecile jerk loser losers
    moron morons pathetic scum stupid trash ugly worthless""".split()
)
SWEAR_WORDS = frozenset(
    "bullshit crap damn fuck fucked fucking piss shit shitty wtf".split()
)
THREATS = frozenset(
    "burn choke destroy die hate hurt kill murder punch shoot stab".split()
)
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    """you your yours yourself u ur du dich dir dein deine euch tu toi ton tes vous votre tú tus
    usted ustedes vosotros""".split()
)
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")

STEM_LENGTHS = (3, 5)
PROXIMITY_WORDS = 4

_WORD = re.compile(r"[\w@$*]+")
_REPEATED_CHARS = re.compile(r"(.)\1\1+")


@dataclass(frozen=True)
class Lexicon:
    """Learned words and stems (word prefixes) that indicate toxic text."""

    words: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()


class Features(NamedTuple):
    """Feature vector for one text. A hit is a word that matches any lexicon, even if obfuscated."""

    # Fractions of the word count.
    insults: float
    swear_words: float
    threats: float
    learned: float
    disguised: float
    hits: float
    hits_and_stems: float
    mixed_words: float
    aimed_hits: float
    # Inverse of the minimum distance, in words, between a hit and a second-person word.
    nearness: float
    distinct_hits: int
    distinct_hits_and_stems: int
    # Capitals are a fraction of the letters; the next four are fractions of all characters.
    capitals: float
    punctuation: float
    exclamations: float
    symbols: float
    stretched: float
    log_words: float


def _words(text: str) -> list[str]:
    """Split text into lowercase words, keeping ``@``, ``$`` and ``*`` only inside a word."""
    words = _WORD.findall(text.lower())
    if any(symbol in text for symbol in "@$*"):
        return [stripped for word in words if (stripped := word.strip("@$*"))]
    return words


def term_counts(content: bytes) -> list[tuple[str, bool, int, int]]:
    """Return ``(term, is_stem, count, n_words)`` for each distinct word and stem in a text."""
    words = _words(content.decode(errors="replace"))
    stems = [
        word[:length] for length in STEM_LENGTHS for word in words if len(word) > length
    ]
    return [
        (term, terms is stems, count, len(words))
        for terms in (words, stems)
        for term, count in Counter(terms).items()
    ]


def compute_features(content: bytes, lexicon: Lexicon) -> Features:
    """Compute lexicon density, second-person proximity, character class and obfuscation rates."""
    text = content.decode(errors="replace")
    words = _words(text)
    code_points = to_code_points(text)
    counts = Counter(words)
    char_classes = classify_code_points(code_points)
    n_words = max(len(words), 1)
    n_chars = max(len(text), 1)
    class_counts = np.bincount(char_classes, minlength=len(KINDS))
    is_repeat = code_points[1:] == code_points[:-1]
    n_elongated = np.count_nonzero(
        is_repeat[1:] & is_repeat[:-1] & (char_classes[2:] <= LETTER)
    )

    mixed_words = [word for word in counts if not word.isalpha() and not word.isdigit()]
    normalized = {word: word.translate(LEETSPEAK_TABLE) for word in mixed_words}
    if n_elongated:
        normalized |= {
            word: _REPEATED_CHARS.sub(r"\1", word)
            for word in filter(_REPEATED_CHARS.search, counts)
        }
    word_lists = (INSULTS, SWEAR_WORDS, THREATS, lexicon.words)
    hit_sets = [word_list.intersection(counts) for word_list in word_lists]
    hit_sets.append(
        {
            word
            for word in normalized
            if any(normalized[word] in word_list for word_list in word_lists)
        }
    )
    hits = set().union(*hit_sets)
    stem_hits = {
        word for n in STEM_LENGTHS for word in counts if word[:n] in lexicon.stems
    }
    n_targeted, min_distance = _second_person_proximity(words, hits)

    return Features(
        *(
            sum(map(counts.get, terms)) / n_words
            for terms in (*hit_sets, hits, hits | stem_hits, mixed_words)
        ),
        aimed_hits=n_targeted / n_words,
        nearness=1 / max(min_distance, 1),
        distinct_hits=len(hits),
        distinct_hits_and_stems=len(hits | stem_hits),
        capitals=class_counts[CAPITAL]
        / max(class_counts[CAPITAL] + class_counts[LETTER], 1),
        punctuation=class_counts[PUNCTUATION] / n_chars,
        exclamations=(text.count("!") + text.count("?")) / n_chars,
        symbols=class_counts[SYMBOL] / n_chars,
        stretched=n_elongated / n_chars,
        log_words=math.log(n_words),
    )


def _second_person_proximity(words: list[str], hits: set[str]) -> tuple[int, float]:
    """Return the hit count within PROXIMITY_WORDS of a second-person word, and the min distance."""
    if not hits or SECOND_PERSON.isdisjoint(words):
        return 0, math.inf
    hit_positions = np.flatnonzero(list(map(hits.__contains__, words)))
    pronoun_positions = np.flatnonzero(list(map(SECOND_PERSON.__contains__, words)))
    next_index = np.searchsorted(pronoun_positions, hit_positions)
    distances = np.abs(
        pronoun_positions.take([next_index - 1, next_index], mode="clip")
        - hit_positions
    ).min(axis=0)
    return np.count_nonzero(distances <= PROXIMITY_WORDS), distances.min()
