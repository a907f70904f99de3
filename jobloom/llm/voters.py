"""Cheap labeling functions (voters) that flag a text as toxic or abstain. They can be noisy; the label model weights them."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobloom.llm.terms import NO_TERMS, TermBatch, word_terms

# Common abusive words in English, German, French and Spanish, by category.
WORD_LISTS = {
    "insults": """
        idiot idiots moron morons imbecile cretin loser losers clown jerk fool dumb stupid halfwit scum scumbag
        dummkopf trottel depp vollidiot abschaum crétin abruti imbécile connard idiota imbécil estúpido tonto
    """,
    "contempt": """
        pathetic worthless disgusting trash garbage filth vile repulsive despicable vermin
        erbärmlich widerlich wertlos minable dégoûtant ordure patético asqueroso basura
    """,
    "profanity": """
        fuck fucking shit bullshit asshole bastard bitch crap scheiße arschloch merde putain mierda joder cabrón
    """,
}

# RE2 patterns for abusive phrases.
PATTERNS = {
    "name-calling": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|fool|joke|disgrace|stupid)",
    "dismissal": r"(?i)\b(?:shut up|get lost|drop dead|go to hell|nobody (?:likes|wants) you)",
    "threat": r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|destroy) you|kill yourself|you deserve to die)",
    "masked profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "shouting": r"(?:[A-Z]{2,}[!,.]* ){3}[A-Z]{2,}!!",
}


class LexiconVoter(NamedTuple):
    """Flags a text if occurrences of the sorted ``terms`` reach ``min_uses`` in total and ``min_density`` per word."""

    name: str
    terms: np.ndarray
    min_uses: int = 1
    min_density: float = 0.0


class PatternVoter(NamedTuple):
    """Flags a text if the RE2 ``expression`` matches anywhere in it."""

    name: str
    expression: str


Voter = LexiconVoter | PatternVoter


def build_rule_based_voters() -> list[Voter]:
    """Build the word-list and pattern voters, which need no labeled data."""
    lexicon_voters = [
        LexiconVoter(name, word_terms(words)) for name, words in WORD_LISTS.items()
    ]
    repeated_abuse_voter = LexiconVoter(
        "repeated abuse",
        word_terms(" ".join(WORD_LISTS.values())),
        min_uses=2,
        min_density=0.005,
    )
    return [
        *lexicon_voters,
        repeated_abuse_voter,
        *(PatternVoter(*entry) for entry in PATTERNS.items()),
    ]


def build_mined_voters(mined_terms: pa.Table) -> list[Voter]:
    """Build strict and lenient lexicon voters for the words and for the stems from ``select_discriminative_terms``."""
    terms = mined_terms["term"].to_numpy().view(np.uint64)
    lift = mined_terms["lift"].to_numpy()
    is_stem = mined_terms["is_stem"].to_numpy().astype(bool)
    voters = []
    for kind, mask in (("words", ~is_stem), ("stems", is_stem)):
        voters += [
            LexiconVoter(f"sure {kind}", np.sort(terms[mask & (lift >= 0.9)])),
            LexiconVoter(
                f"repeated {kind}", np.sort(terms[mask]), min_uses=2, min_density=0.005
            ),
            LexiconVoter(
                f"dense {kind}", np.sort(terms[mask]), min_uses=3, min_density=0.015
            ),
        ]
    return voters


def build_vocabulary(voters: Sequence[Voter]) -> np.ndarray:
    """Return the sorted, distinct terms of all lexicon voters."""
    lexicons = [voter.terms for voter in voters if isinstance(voter, LexiconVoter)]
    return np.unique(np.concatenate([NO_TERMS, *lexicons]))


def vote(voters: Sequence[Voter], texts: list[bytes]) -> pa.Array:
    """Return a vote bitmask for each text, with bit ``i`` set if voter ``i`` flags it."""
    term_batch = TermBatch(texts)
    vocabulary = build_vocabulary(voters)
    text_idx, term_idx, term_freq = term_batch.uses(vocabulary)
    raw_texts = pa.array([text.decode(errors="replace") for text in texts], pa.string())
    vote_masks = np.zeros(len(texts), np.int64)
    for bit, voter in enumerate(voters):
        if isinstance(voter, PatternVoter):
            votes = pc.match_substring_regex(raw_texts, voter.expression).to_numpy(
                zero_copy_only=False
            )
        else:
            match_counts = np.bincount(
                text_idx,
                term_freq * np.isin(vocabulary, voter.terms)[term_idx],
                len(texts),
            )
            votes = match_counts >= np.maximum(
                voter.min_uses, voter.min_density * term_batch.word_counts
            )
        vote_masks |= votes << bit
    return pa.array(vote_masks)
