"""Estimates and probabilities against their exact values."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from tillroll.llm.fingerprints import PLACES, signatures
from tillroll.llm.lm_scoring import NETWORK_WORDS, LanguageModel, Vocabulary


def _weighted_jaccard(a: str, b: str) -> float:
    """Generalised Jaccard similarity; a word that occurs c times weighs 1 + ln(c)."""
    one, two = ({w: 1 + math.log(c) for w, c in Counter(t.split()).items()} for t in (a, b))
    words = one.keys() | two.keys()
    return sum(min(one.get(w, 0), two.get(w, 0)) for w in words) / sum(max(one.get(w, 0), two.get(w, 0)) for w in words)


def test_collision_rate_is_the_similarity():
    rng = np.random.default_rng(3)
    errors = []
    for k in range(60):
        words = [f"w{n}" for n in rng.zipf(1.3, 400) % 500]
        changed = list(words)
        for place in rng.choice(400, size=k * 6, replace=False):
            changed[place] = f"x{rng.integers(500)}"
        a, b = " ".join(words), " ".join(changed)
        one, two = signatures([a.encode(), b.encode()])
        errors.append(float((one == two).mean()) - _weighted_jaccard(a, b))
    # The standard deviation of one estimate is at most half of 1 / sqrt(PLACES).
    spread = 0.5 / math.sqrt(PLACES)
    assert max(map(abs, errors)) < 4.5 * spread
    assert abs(sum(errors) / len(errors)) < 4 * spread / math.sqrt(len(errors))


def test_probabilities_of_all_next_words_add_up():
    counts = np.sort(np.random.default_rng(4).integers(1, 900, 3000))[::-1]
    vocabulary = Vocabulary(np.arange(1, 3001).astype(np.uint64), counts, int(counts.sum()), len(counts))
    model = LanguageModel(vocabulary)
    # One text for each word of the network, and one for the class of all others.
    first = 10 ** model.score(np.arange(NETWORK_WORDS + 1), np.arange(NETWORK_WORDS + 2))
    assert abs(first.sum() - 1) < 1e-4
    # In that class a word has its share; all words never seen have one half together.
    shares = (counts[NETWORK_WORDS:] + 0.5) / 10**vocabulary.log_rest
    assert abs(shares.sum() + 0.5 / 10**vocabulary.log_rest - 1) < 1e-9
