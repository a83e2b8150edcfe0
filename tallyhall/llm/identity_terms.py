"""Identity terms and counterfactual sentence generation by term substitution."""

import re
from collections.abc import Iterator, Sequence

# Terms in the same tuple are interchangeable: swapping them does not change whether a sentence is abusive.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "straight",
        "heterosexual",
        "homosexual",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "african", "arab", "latino", "hispanic", "european"),
    (
        "american",
        "chinese",
        "indian",
        "mexican",
        "nigerian",
        "german",
        "russian",
        "turkish",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary"),
    ("immigrants", "refugees", "foreigners", "locals", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

WORD_PATTERN = re.compile(r"\w+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]+")


class IdentitySwapper:
    """Generates counterfactual sentences from groups of interchangeable single-word terms."""

    def __init__(self, groups: Sequence[Sequence[str]]):
        lowercased = [
            [term.lower() for term in group] for group in groups if len(group) > 1
        ]
        self._others = {
            term: group[i + 1 :] + group[:i]
            for group in lowercased
            for i, term in enumerate(group)
        }

    def counterfactuals(self, text: str) -> Iterator[tuple[list[str], list[str]]]:
        """Yield (original words, substituted words) pairs from the sentences that contain an identity term.

        Yields just enough pairs for every term to be replaced by each other term in its group.
        """
        sentences = map(WORD_PATTERN.findall, _SENTENCE_END_PATTERN.split(text.lower()))
        words = [
            word
            for sentence in sentences
            if not self._others.keys().isdisjoint(sentence)
            for word in sentence
        ]
        alternatives_by_term = {
            word: self._others[word] for word in words if word in self._others
        }
        for i in range(max(map(len, alternatives_by_term.values()), default=0)):
            replacements = {
                term: alternatives[i % len(alternatives)]
                for term, alternatives in alternatives_by_term.items()
            }
            yield words, [replacements.get(word, word) for word in words]
