"""Synthetic annotated texts for bootstrapping a PII tagger until annotations from the target corpus are available.

Texts are generated from context templates in English, German, French and Spanish. All names and numbers are random, so
the tagger learns contexts and token shapes, and that repeated mentions share a label. Some names have no context cue
and some cues are not followed by a name, so it also learns to weigh a cue against the word class of the next token.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from datalathe.llm.word_classes import (
    FAMILY_NAME_SUFFIXES,
    FAMILY_NAMES,
    GIVEN_NAMES,
    NOUN_SUFFIXES,
    COMMON_NOUNS,
)
from datalathe.runtime import create_literal_table

# Context templates for each PII type, with {} as the placeholder for the value.
CONTEXT_TEMPLATES = {
    "name": [
        *(
            "Mr. {}",
            "Mrs. {}",
            "Ms. {}",
            "Dr. {}",
            "Prof. {}",
            "Dear {},",
            "my name is {}",
            "signed by {}",
            "Name: {}",
        ),
        *(
            "contact {}",
            "written by {}",
            "Herr {}",
            "Frau {}",
            "Monsieur {}",
            "Madame {}",
            "señor {}",
            "me llamo {}",
        ),
        *("Dear Mr. {},", "Dear Mrs. {},", "Dear Ms. {},", "Dear Dr. {},"),
    ],
    "address": [
        "lives at {}",
        "Address: {}",
        "ship to {}",
        "Adresse: {}",
        "habite au {}",
        "vive en {}",
        "{}",
    ],
    "telephone": [
        "call {}",
        "Phone: {}",
        "Tel. {}",
        "mobile {}",
        "Telefon {}",
        "téléphone {}",
        "teléfono {}",
    ],
    "identifier": [
        *("passport {}", "passport number {}", "SSN: {}", "DNI {}", "Ausweis {}"),
        *("account no. {}", "IBAN {}", "IBAN: {}"),
    ],
}
# Value formats: W is any capitalised word, @ a given name, & a family name, ~ a capitalised common noun, L an
# uppercase letter and # a digit.
VALUE_FORMATS = {
    "name": ["W", "W W", "W W", "W L. W", "W W-W", "&", "W &", "@ &"],
    "address": [
        "## W Street",
        "### W Road",
        "#### W W Avenue",
        "# W Drive",
        "W Straße ##",
        "## rue W",
        "calle W ##",
    ],
    "telephone": [
        "(###) ###-####",
        "###-###-####",
        "###-####",
        "#### ######",
        "## ## ## ## ##",
        "### ### ###",
    ],
    "identifier": [
        "###-##-####",
        "L########",
        "########L",
        "#########",
        "LL## #### #### #### #### ##",
    ],
}
# Contexts that can introduce a person, a role or an organisation, and the value formats that disambiguate them.
AMBIGUOUS_CONTEXTS = [
    "Dear {},",
    "Hi {},",
    "Hello {},",
    "From: {}",
    "To: {}",
    "contact {}",
    "signed by {}",
    "written by {}",
]
AMBIGUOUS_CONTEXTS += [
    "Name: {}",
    "regards, {}",
    "with {}",
    "by {}",
    "from {}",
    "{}",
    "{}",
    "{}",
]
UNAMBIGUOUS_FORMATS = {
    "name": ["@ &", "@ &", "@ W", "@ W", "@ L. &", "@"],
    None: ["~", "~", "~ ~", "W ~", "& ~", "@ ~"],
}
# Hard negatives: contexts and values that resemble PII but are not.
NON_PII_CONTEXTS = [
    "in {}",
    "the {}",
    "from {}",
    "near {}",
    "page {}",
    "version {}",
    "order {}",
    "under the {}",
    "{}",
]
NON_PII_FORMATS = [
    "W",
    "W",
    "W W",
    "W W W",
    "LLL",
    "LL LL-LL #.#",
    "####",
    "##",
    "#.#",
    "####-##-##",
    "###,###",
]
NON_PII_FORMATS += [
    "#" * 16,
    "###.##.#.###",
    '"#a#f##c#e##b#d##"',
    "W ##",
    "W, W #.#",
    "##%",
]
FUNCTION_WORDS = """
    the of and to a in is that it for with as was on by at from this be are my me no der die und den von zu das mit
    nicht de la le les et des en un du que pour au el los y por con para se
    """.split()
# Word separators used in noise text.
NOISE_TOKENS = [
    "!! ",
    " | ",
    "### ",
    "*** ",
    "%%% ",
    "$$$ ",
    "&&& ",
    " ",
    " ",
    " ",
    " ",
    ". ",
    ", ",
]

LabelledSegment = tuple[str, str | None]


def starter_annotations(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with ``spans`` for names, addresses, telephone numbers and identifiers."""
    generator = _ExampleGenerator(seed)
    schema = "text STRING, spans ARRAY<STRUCT<kind STRING, start LONG, end LONG>>"
    return create_literal_table(
        spark, (generator.example() for _ in range(count)), schema
    )


class _ExampleGenerator(random.Random):
    def example(self) -> tuple[str, list[tuple]]:
        mentions = [
            mention for _ in range(self.randint(0, 3)) for mention in self._mentions()
        ] + [[]]
        self.shuffle(mentions)
        segments = [
            segment for mention in mentions for segment in self._sentence(mention)
        ]
        if self.random() < 0.3:
            segments.append((self.choice([self._debris, self._refrain])(), None))
        text, spans = "", []
        for segment, label in segments:
            spans += [(label, len(text), len(text) + len(segment))] if label else []
            text += segment
        return text, spans

    def _mentions(self) -> list[list[LabelledSegment]]:
        """Generate a value in a context template, plus up to three bare mentions of it or of one of its words."""
        label = self.choice([*CONTEXT_TEMPLATES, "name", None, None, None, None])
        formats = VALUE_FORMATS.get(label, NON_PII_FORMATS)
        templates = CONTEXT_TEMPLATES.get(label, NON_PII_CONTEXTS)
        if self.random() < 0.25:
            label = self.choice(list(UNAMBIGUOUS_FORMATS))
            formats = UNAMBIGUOUS_FORMATS[label]
            templates = AMBIGUOUS_CONTEXTS
        value = "".join(map(self._fill, self.choice(formats)))
        prefix, suffix = self.choice(templates).split("{}")
        words = (
            [word for word in value.split() if word.isalpha()]
            if label in ("name", None)
            else []
        )
        repeat_mentions = [
            [(self.choice([value, *words]), label)]
            for _ in range(self.choice([0, 0, 1, 1, 2, 3]))
        ]
        return [[(prefix, None), (value, label), (suffix, None)], *repeat_mentions]

    def _sentence(self, mention: list[LabelledSegment]) -> list[LabelledSegment]:
        prefix = self._filler(self.randint(0 if mention else 1, 4))
        suffix = self._filler(self.randint(0, 4))
        separator = " " if mention and prefix else ""
        ending = (" " + suffix if suffix else "") + self.choice([". ", ". ", ".\n"])
        return [(prefix.capitalize() + separator, None), *mention, (ending, None)]

    def _filler(self, num_words: int) -> str:
        def sample_word() -> str:
            random_value = self.random()
            if random_value < 0.08:
                template = self.choice(self.choice(list(CONTEXT_TEMPLATES.values())))
                return self.choice(template.lower().split()).strip("{}.,:") or "and"
            return self.choice(FUNCTION_WORDS) if random_value < 0.45 else self._word()

        return " ".join(
            sample_word() + "," * (self.random() < 0.08 and i < num_words - 1)
            for i in range(num_words)
        )

    def _debris(self) -> str:
        convert_case = self.choice([str.upper, str.title, str.title, str.lower])
        separator = self.choice(NOISE_TOKENS)
        words = [self._filler(1) for _ in range(self.choice([1, 2, 12]))]
        return separator.join(convert_case(self.choice(words)) for _ in range(20))

    def _refrain(self) -> str:
        """Generate sentences with the same first word, so the tagger learns that repetition alone does not imply a name."""
        first_word = self._word().title()
        max_filler_words = self.choice([0, 1, 3])
        sentences = (
            f"{first_word} {self._filler(self.randint(0, max_filler_words))}".strip()
            for _ in range(16)
        )
        return "".join(
            sentence + self.choice([". ", ". ", ".\n"]) for sentence in sentences
        )

    def _word(self) -> str:
        return "".join(self.choices(string.ascii_lowercase, k=self.randint(4, 9)))

    def _fill(self, format_char: str) -> str:
        if format_char == "W":
            return self._word().title()
        if format_char == "@":
            return self.choice(GIVEN_NAMES).title()
        if format_char in "&~":
            lexicon, suffixes = (
                (FAMILY_NAMES, FAMILY_NAME_SUFFIXES)
                if format_char == "&"
                else (COMMON_NOUNS, NOUN_SUFFIXES)
            )
            return (
                self.choice(lexicon)
                if self.random() < 0.7
                else self._word() + self.choice(suffixes)
            ).title()
        return self.choice(
            {"L": string.ascii_uppercase, "#": string.digits}.get(
                format_char, format_char
            )
        )
