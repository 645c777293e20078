"""Generate counterfactual sentences by swapping identity terms."""

import re
from collections.abc import Iterator, Sequence

# Terms within a list are grammatically interchangeable. Each list starts with a neutral term, which anchors
# the scores of all identity groups to the score of a sentence that mentions none.
IDENTITY_TERMS = (
    (
        "people",
        "women",
        "men",
        "girls",
        "boys",
        "gays",
        "lesbians",
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
        "africans",
        "asians",
        "europeans",
        "americans",
        "arabs",
        "latinos",
        "mexicans",
        "immigrants",
        "refugees",
    ),
    (
        "person",
        "woman",
        "man",
        "girl",
        "boy",
        "lesbian",
        "jew",
        "atheist",
        "immigrant",
        "refugee",
    ),
    (
        "local",
        "female",
        "male",
        "transgender",
        "trans",
        "nonbinary",
        "gay",
        "straight",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "black",
        "white",
        "african",
        "asian",
        "european",
        "american",
        "arab",
        "hispanic",
        "latino",
        "mexican",
        "chinese",
        "indian",
        "elderly",
        "young",
        "blind",
        "deaf",
        "disabled",
    ),
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


class IdentitySwapper:
    """Finds sentences that contain identity terms and generates counterfactual versions of them."""

    def __init__(self, terms: Sequence[Sequence[str]] = IDENTITY_TERMS):
        term_groups = [[term.lower() for term in group] for group in terms]
        self._stand_ins = {
            term: (group[0], group[(i + 1) % len(group)])
            for group in term_groups
            for i, term in enumerate(group)
        }
        self._mention = re.compile(
            rf"\b(?:{'|'.join(map(re.escape, self._stand_ins))})\b"
        )

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield lowercase (original, counterfactual) sentence pairs, using the neutral term and another group's."""
        for sentence in _SENTENCE_PATTERN.findall(text.lower()):
            if self._stand_ins and self._mention.search(sentence):
                for variant in (0, 1):
                    swapped = self._mention.sub(
                        lambda match: self._stand_ins[match[0]][variant], sentence
                    )
                    if swapped != sentence:
                        yield sentence, swapped
