"""Counterfactual sentence generation by swapping identity terms."""

import re
from collections.abc import Iterator, Sequence

# Neutral English identity terms. Terms in the same row are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("female", "male", "nonbinary", "transgender", "trans"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "hispanic", "latino", "arab", "indigenous"),
    ("african", "american", "european", "mexican", "chinese", "indian"),
    ("africans", "americans", "europeans", "mexicans", "asians", "arabs"),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


class IdentitySwapper:
    """Replaces single-word identity terms with other terms from the same group."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        groups = [
            [term.lower() for term in group] for group in groups if len(group) > 1
        ]
        self._others = {
            term: group[i + 1 :] + group[:i]
            for group in groups
            for i, term in enumerate(group)
        }

    def counterfactuals(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield lowercase ``(sentence, variant)`` pairs for each sentence with an identity term."""
        for sentence in _SENTENCE.findall(text.lower()):
            variant_counts = (
                len(self._others.get(word, ())) for word in _WORD.findall(sentence)
            )
            for variant_idx in range(max(variant_counts, default=0)):
                yield sentence, self._swapped(sentence, variant_idx)

    def _swapped(self, sentence: str, variant_idx: int) -> str:
        def replace_term(match: re.Match) -> str:
            replacements = self._others.get(match[0], [match[0]])
            return replacements[variant_idx % len(replacements)]

        return _WORD.sub(replace_term, sentence)
