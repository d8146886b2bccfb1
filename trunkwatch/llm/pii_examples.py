"""Synthetic training data for the PII tagger, for corpora without annotations.

Synthetic mentions are inserted into corpus passages, so the tagger learns context cues from the templates
below and the distribution of ordinary text from the corpus itself. The mentions contain no real PII.
"""

import random
import re
import string
from collections.abc import Sequence

from trunkwatch.llm.skip_chain import Span

# Template syntax: (a|b) is a random choice, {name} a placeholder, # a random digit, and [kind:...] a labelled span.
# An optional second template after " ~ " describes repeat mentions of the same value without a context cue.
_MENTION_TEMPLATES = (
    "(Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Dr) [person:({last}|{first} {last})] ~ [person:({last}|{shouted})]",
    "(Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sra.) [person:({last}|{first} {last})] ~ [person:{last}]",
    "(my name is|My name is|her name is|his name is) [person:{first} {last}] ~ [person:({last}|{first} {last})]",
    "(mein Name ist|je m'appelle|me llamo) [person:{first} {last}] ~ [person:({first}|{last}|{first} {last})]",
    "(Name:|Full name:|Author:|Contact:|Patient:|signed by) [person:{first} {last}] ~ [person:({first}|{last})]",
    "(Dear|Sincerely,|Regards,) [person:{first} {last}](,|.|) ~ [person:({last}|{first} {last})]",
    "[person:{given} {last}] ~ [person:({last}|{given} {last})]",
    "(|||at |lives at |visit |Address: )[address:(#|##|###|####) {last} (Street|Avenue|Road|Lane|Drive|Boulevard)]",
    "(|call |phone: |Tel. |fax )[local_phone:(###-###-####|###.###.####)]",
    "(|call |phone: |Tel. ){open}[local_phone:###{close} ###-####]",
    "(|SSN |SSN: |social security number )[identifier:###-##-####]",
    "(passport number|account number|customer number|tax ID)(| is|:) [identifier:{serial}] ~ [identifier:{serial}]",
    "(IBAN|IBAN:) [identifier:(DE|FR|ES|GB)####################]",
    "(password|passwd|pwd|secret|token|api_key|apikey)(=|=|: | = )[secret:{secret}] ~ [secret:{secret}]",
    '(password|secret|token|api_key|access_token)( = "|="|": ")[secret:{secret}]" ~ [secret:{secret}]',
    "(Authorization: Bearer|my password is|the password is) [secret:{secret}]",
    "(|||||||key |id: )[secret:AKIA{key_id}]",
)
# Text that resembles PII but is not. The first two templates, non-person names, are sampled most often.
_HARD_NEGATIVE_TEMPLATES = (
    "(the|in|of|and|a|to|is|by|at) ({last}|{first} {last}) ~ ({last}|{first} {last}|{shouted})",
    "(||||- |Note: |Title: |{first}. |{first} ){last}(||,|.|:) ~ {last}",
    "(|{first} |{last} {last} ){last} {first} {last} (|{last} |{first} {last} ){first}",
    "({last} {last} {last} {last}|{shouted} {shouted} {shouted})(| {last} {last} {last})",
    "(|the |under the ){first} {last} (License|Company|University|Act|Foundation|River)",
    "(version|Version|page|Chapter|Figure|in|since) (#.#|#.##.#|##|###|19##|20##)",
    "(20##-##-##|##.##.20##|##/##/20##|##:##:##|###-###|19##-20##|#,###,###|##.##)",
    "(|order |item |ISBN )(####|######|#########|#############|################|#### #### #### ####)",
    "(|commit |checksum |sha1=|id=){secret} ~ {secret}",
    "(#|##|###|####) {first} {last}",
    "(###.###.###.###|##.###.#.##|###.##.###.#)",
    "(the|a|your|their) (password|token|secret|name|key|street|number|account|author|contact)(|.|,| is)",
    "(width|color|size|page|mode)(=|: | = )({last}|##|###px|true)",
)
# Common given names, which indicate a person without any other context cue.
_GIVEN_NAMES = (
    "Ahmed Alice Ana Anna Carlos Daniel David Elizabeth Emma Hans James Jane Jean Jennifer John José Laura Linda "
    "Maria Marie Mary Michael Mohammed Olga Paul Peter Pierre Priya Robert Sarah Sophie Susan Thomas Wei William"
).split()

_CHOICE_PATTERN = re.compile(r"\(([^()]*)\)")
_ANNOTATION_PATTERN = re.compile(r"\[(\w+):([^\]]*)\]")


def _generate_placeholder_values(rng: random.Random) -> dict[str, str]:
    def random_string(alphabet: str, lengths: Sequence[int]) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    def random_name() -> str:
        syllables = (
            rng.choice("bcdfghklmnprstvz") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 5))
        )
        return "".join(syllables).capitalize()

    last_name = random_name()
    alphabet = rng.choice([string.hexdigits[:16], string.ascii_letters + string.digits])
    return {
        "first": random_name(),
        "last": last_name,
        "shouted": last_name.upper(),
        "given": rng.choice(_GIVEN_NAMES),
        "serial": random_string(string.ascii_uppercase, [0, 1, 2])
        + random_string(string.digits, range(7, 13)),
        "secret": random_string(alphabet, [6, 10, 16, 22, 30, 38])
        + rng.choice("abcdef")
        + rng.choice(string.digits),
        "key_id": random_string(
            string.ascii_uppercase + rng.choice(["", string.digits]), [16]
        ),
        "open": "(",
        "close": ")",
    }


def _render_template(
    template: str, values: dict[str, str], rng: random.Random
) -> list[tuple[str | None, str]]:
    """Render a template as ``(kind, text)`` segments, where ``kind`` is None for unlabelled text."""
    resolved = _CHOICE_PATTERN.sub(
        lambda match: rng.choice(match[1].split("|")), template
    )
    parts = _ANNOTATION_PATTERN.split(
        re.sub("#", lambda _: rng.choice(string.digits), resolved)
    )
    segments = [(None, parts[0])]
    for kind, span_text, suffix in zip(
        parts[1::3], parts[2::3], parts[3::3], strict=True
    ):
        segments += [(kind, span_text), (None, suffix)]
    # Add random punctuation on both sides so the tagger does not overfit to adjacent characters.
    prefix, suffix = (
        "".join(rng.choices(string.punctuation, k=rng.choice([0, 0, 0, 1, 2])))
        for _ in range(2)
    )
    return [
        (None, prefix),
        *((kind, text.format_map(values)) for kind, text in segments),
        (None, suffix),
    ]


def make_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> tuple[list[str], list[list[Span]]]:
    """Generate ``count`` texts and their labelled spans.

    Each text is a passage with one PII mention and two hard negatives inserted, any of which may be repeated.
    """
    rng, passages = random.Random(seed), passages or [""]
    # Sample each template roughly in proportion to the number of variants the tagger has to learn.
    weights = [
        template.split(" ~ ")[0].count("|") + 2 + 25 * ("{given}" in template)
        for template in _MENTION_TEMPLATES
    ]
    texts, spans = [], []
    for i in range(count):
        chunks = [[(None, word)] for word in passages[i % len(passages)].split(" ")]
        for template in [
            *rng.choices(_MENTION_TEMPLATES, weights),
            rng.choice(_HARD_NEGATIVE_TEMPLATES),
            rng.choice(_HARD_NEGATIVE_TEMPLATES[:2]),
        ]:
            first_mention, *repeat_mentions = template.split(" ~ ")
            values = _generate_placeholder_values(rng)
            for mention in [
                first_mention,
                *repeat_mentions * rng.choice([0, 0, 1, 2, 4]),
            ]:
                chunks.insert(
                    rng.randint(0, len(chunks)), _render_template(mention, values, rng)
                )
        text, text_spans = "", []
        for chunk in chunks:
            for kind, segment in chunk:
                if kind is not None:
                    text_spans.append(Span(kind, len(text), len(text) + len(segment)))
                text += segment
            text += " "
        texts.append(text[:-1])
        spans.append(text_spans)
    return texts, spans
