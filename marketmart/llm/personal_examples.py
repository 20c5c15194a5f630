"""Generate training examples for the PII tagger when no labelled data is available.

Corpus texts, labelled by the regex patterns, provide examples of ordinary capitalized words and numbers. Synthetic
texts provide the rest: names and numbers that appear both with and without a cue, alongside hard negatives that never
have one. Synthetic names are built from random syllables, so the tagger can only learn from their context.
"""

import random
import re
from collections.abc import Sequence

from marketmart.llm.personal_patterns import Span, pattern_spans
from marketmart.llm.personal_tagger import Example

# Cue phrases that precede a person's name or a phone number in English, French, German and Spanish.
NAME_CUES = (
    *(
        "Mr.",
        "Mr",
        "Mrs.",
        "Mrs",
        "Ms.",
        "Dr.",
        "Prof.",
        "Dear",
        "my name is",
        "signed by",
        "written by",
        "Regards,",
    ),
    *("Monsieur", "Madame", "Mme", "je m'appelle"),
    *("Herr", "Herrn", "Frau", "ich heiße"),
    *("Señor", "Señora", "Sr.", "Sra.", "me llamo"),
)
# Cues that indicate a name even if it is not capitalized. The others also occur in phrases like "written by hand".
STRONG_NAME_CUES = (
    *("Mr.", "Mr", "Mrs.", "Mrs", "Ms.", "Dr.", "Prof.", "my name is"),
    *("Mme", "je m'appelle", "ich heiße", "Sr.", "Sra.", "me llamo"),
)
PHONE_CUES = (
    "phone",
    "Phone:",
    "Tel.",
    "Tel:",
    "call",
    "call me at",
    "mobile",
    "téléphone",
    "Telefon",
    "teléfono",
)

# Each # is a placeholder for a random digit.
LOCAL_PHONE_TEMPLATES = (
    "###-####",
    "###-###-####",
    "###.###.####",
    "0#########",
    "0###/######",
)
PII_TEMPLATES = {
    "email": ("user##@example.org",),
    "ip": ("1#.1##.#.1##",),
    "card": ("4" + "#" * 15, "5###-####-####-####"),
    "phone": ("+1 (###) 555-####", "+44 ###-####-####"),
}
NON_PII_NUMBER_TEMPLATES = (
    "####",
    "#.#",
    "##",
    "####-##-##",
    "9##.###.#.###",
    "#" * 16,
    *LOCAL_PHONE_TEMPLATES,
)

FILLER_WORDS = "the of and to in is was for on with at by from that it a we met then later. today, said. here.".split()
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]
CUE_PATTERN = re.compile(
    rf"(?<!\S)(?:{'|'.join(map(re.escape, NAME_CUES + PHONE_CUES))})(?!\S)",
    re.IGNORECASE,
)

Mention = tuple[str, str, str | None]


def bootstrap_examples(
    texts: Sequence[str], made_up: int, seed: int = 0
) -> list[Example]:
    """Return ``texts`` labelled by the regex patterns, plus ``made_up`` synthetic examples.

    Texts that contain a cue are dropped because their labels would be incomplete.
    """
    uncued_texts = [text for text in texts if not CUE_PATTERN.search(text)]
    corpus_words = [
        word
        for text in uncued_texts
        for word in text.split()
        if word.islower() and word.rstrip(".,").isalpha()
    ]
    rng = random.Random(seed)
    synthetic_examples = [
        _generate_synthetic_example(
            rng, rng.choice([FILLER_WORDS, corpus_words or FILLER_WORDS])
        )
        for _ in range(made_up)
    ]
    return [(text, pattern_spans(text)) for text in uncued_texts] + synthetic_examples


def _generate_synthetic_example(
    rng: random.Random, filler_words: Sequence[str]
) -> Example:
    def generate_name() -> str:
        return "".join(rng.choices(SYLLABLES, k=3)).capitalize()

    def generate_value(templates: Sequence[str]) -> str:
        return re.sub("#", lambda _: rng.choice("0123456789"), rng.choice(templates))

    def generate_mentions(
        parts: list[str], cue: str = "", kind: str | None = None
    ) -> list[Mention]:
        repeats = rng.choices([" ".join(parts), *parts], k=rng.choice([0, 0, 1, 2, 5]))
        return [(cue, " ".join(parts), kind), *(("", value, kind) for value in repeats)]

    def generate_adjacent_pii() -> list[tuple[str, str]]:
        """Generate consecutive fixed-format PII values. Their digits run together, so the regexes may miss them."""
        values = [
            (kind, generate_value(PII_TEMPLATES[kind]))
            for kind in rng.choices(list(PII_TEMPLATES), [1, 1, 20, 2], k=12)
        ]
        return [(kind, value) for kind, value in values if pattern_spans(value)][:2]

    mentions = [
        *generate_mentions(
            [generate_name() for _ in range(rng.randint(1, 2))],
            rng.choice(NAME_CUES),
            "name",
        ),
        *generate_mentions([generate_name() for _ in range(rng.randint(1, 3))]),
        *generate_mentions(
            [generate_value(LOCAL_PHONE_TEMPLATES)], rng.choice(PHONE_CUES), "phone"
        ),
        *generate_mentions([generate_value(NON_PII_NUMBER_TEMPLATES)]),
    ]
    text, spans = "", []
    for cue, value, kind in rng.sample(mentions, len(mentions)):
        text += "".join(
            f"{word} "
            for word in [
                *rng.choices(filler_words, k=rng.randint(bool(text), 4)),
                *cue.split(),
            ]
        )
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice(
            [" ", " ", ", ", f". {generate_name()} ", f"\n{generate_name()} "]
        )
    text += f"{rng.choice(filler_words)} "
    for kind, value in generate_adjacent_pii():
        spans.append(Span(kind, len(text), len(text) + len(value)))
        text += f"{value} "
    return text, pattern_spans(text) + spans
