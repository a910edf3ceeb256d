"""Build labelled examples by injecting synthetic personal data and hard negatives into real text.

In the templates below, ``#`` is a digit, ``N`` a digit from 2 to 9, ``%`` a hexadecimal digit and
``^`` an uppercase letter. Names in braces are placeholders expanded by ``_fill_template``.
"""

import re
import string
from random import Random

from tallyhouse.llm.span_features import LUHN_DOUBLED, TITLES
from tallyhouse.llm.spans import Span

# Common English, German, French and Spanish given names and surnames, plus street suffixes.
_GIVEN_NAMES = """
    Alice Ana Anna Antonio Carlos Carmen Claire Daniel David Elena Elizabeth Emily Emma Hans Isabel
    James Jane Jean Jennifer John José Juan Julia Laura Linda Lucas Maria Marie Mark Mary Michael
    Paul Peter Pierre Robert Sarah Sophie Stefan Susan Thomas William""".split()
_SURNAMES = """
    Becker Bernard Brown Davis Doe Dubois Fernández Fischer García González Johnson Jones López
    Martin Martínez Meyer Miller Moreau Müller Petit Rodríguez Schmidt Schneider Smith Taylor Weber
    Williams Wilson""".split()
_STREET_SUFFIXES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road St Street Way".split()
)

# Maps each entity kind to its templates and the cue words that often precede it.
_ENTITY_TEMPLATES = {
    "mailbox": (
        "{user}@{domain}|{user}@{domain}|{user} @ {domain}|{user} [at] {word} [dot] {top}"
        "|{user}(at){domain}|{user} at {word} dot {top}|{user} [at] {domain}",
        "email|e-mail:|mail|write to|contact",
    ),
    "host": (
        "{octet}.{octet}.{octet}.{octet}"
        "|2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%|fe80::%%%%:%%%:%%%%:%%%%",
        "from|IP|host|address",
    ),
    "account": (
        "{card}|{spaced_card}|{dashed_card}|DE## #### #### #### #### ##|GB## ^^^^ #### #### #### ##"
        "|FR#########################|DE####################|ES## #### #### #### #### ####",
        "card|card number|IBAN|account|account:",
    ),
    "telephone": (
        "+1 (###) ###-####|(N##) ###-####|N##-###-####|N##.###.####|N## ### ####|+N# ## #### ####"
        "|+N# ### #######|0N ## ## ## ##|0N# #### ####|0N## #######|1-N##-###-####|+N##########",
        "call|call me at|phone|phone:|tel.|Tel:|mobile|fax",
    ),
    "ssn": ("###-##-####", "SSN|SSN:|security number|number is"),
    "person": (
        "{given} {surname}|{given} {surname}|{given} {Word}|{given} ^. {surname}",
        "name is|Dear|contact|by|Name:|Dr.|Mr.|Ms.",
    ),
    "address": (
        "N# {Word} {street}|### {Word} {street}|N### {surname} {street}|1# {Word} {Word} {street}"
        "|N# rue {Word}|Calle {Word} N#|{Word} Straße N#",
        "at|lives at|address:|ship to",
    ),
}
_HARD_NEGATIVE_TEMPLATES = """
    version #.#|v#.#.##|#.##.#|20##-0#-1#|1#/0#/20##|1#.0#.19##|1#:##|1#:##:##|$N#.##|N,###,###|19##
    |N# percent|page ###|order ########|no. #####|ISBN 978-#-###-#####-#|N##.N#N#.###.9##|@{word}
    |###-###|19##-20##|{Word} {Word}|{Word} {Word} {Word}|The {Word} {Word}|{Word} {Word} #.#
    |# ## ### # ##|#.#####|Chapter N#|N# {word}|{wrong_card}|N# January 20##|March 1#, 20##
    |New York|United States|{Word} Public License|#.#.#.#.#.#|{word}_N#|(19##)|N# {Word} {word}|[N#]
    |{repeated}|{repeated}|{checksum}|{checksum}|{word} @ N|at {word} at|{word} dot {word}"""

ENTITY_KINDS = tuple(_ENTITY_TEMPLATES)


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number has a valid Luhn check digit."""
    undoubled, doubled = digits[::-2], digits[-2::-2]
    return (
        sum(map(int, undoubled)) + sum(LUHN_DOUBLED[int(digit)] for digit in doubled)
    ) % 10 == 0


def inject_entities(words: list[str], rng: Random) -> tuple[str, list[Span]]:
    """Insert one or two entities or hard negatives and return the text and its entity spans."""
    pieces = [(word, None) for word in words]
    vocabulary = [word.lower() for word in words if word.isalpha()] or ["example"]
    positions = rng.choices(range(len(words) + 1), k=rng.randint(1, 2))
    for pos in sorted(positions, reverse=True):
        pieces[pos:pos] = _generate_insertion(vocabulary, rng)
    text, spans = "", []
    for piece, kind in pieces:
        prefix, suffix = rng.choice(
            ["  "] * 12 + [" ,", " .", " !", " ;", "()", "<>", '""']
        )
        text += prefix.strip() if kind else ""
        if kind in ENTITY_KINDS:
            spans.append(Span(kind, len(text), len(text) + len(piece)))
        text += f"{piece}{suffix.strip() if kind else ''} "
    return text, spans


def _generate_insertion(words: list[str], rng: Random) -> list[tuple[str, str | None]]:
    def choose_option(options: str) -> str:
        return rng.choice(options.split("|")).strip()

    random_value = rng.random()
    if random_value < 0.45:
        return [
            (
                _fill_template(choose_option(_HARD_NEGATIVE_TEMPLATES), words, rng),
                "decoy",
            )
        ]
    if random_value < 0.52:
        name = _fill_template(
            choose_option("{surname}|{Word}|{Word} {Word}"), words, rng
        )
        return [(rng.choice(TITLES) + choose_option(".|"), None), (name, "person")]
    kind = rng.choice(ENTITY_KINDS)
    templates, cues = _ENTITY_TEMPLATES[kind]
    cue = [(choose_option(cues), None)] if rng.random() < 0.35 else []
    return [*cue, (_fill_template(choose_option(templates), words, rng), kind)]


def _fill_template(template: str, words: list[str], rng: Random) -> str:
    def generate_card_number(separator: str, valid: bool = True) -> str:
        body = rng.choice("345") + "".join(rng.choices(string.digits, k=14))
        number = next(
            body + digit
            for digit in string.digits
            if passes_luhn(body + digit) == valid
        )
        return separator.join(number[i : i + 4] for i in range(0, 16, 4))

    def fill_one_of(*templates: str) -> str:
        return _fill_template(rng.choice(templates), words, rng)

    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "%": lambda: rng.choice("0123456789abcdef"),
        "^": lambda: rng.choice(string.ascii_uppercase),
        "{word}": lambda: rng.choice(words),
        "{Word}": lambda: rng.choice(words).capitalize(),
        "{repeated}": lambda: " ".join(
            [fill_one_of("{Word}", "{word}", "{top}")] * rng.randint(2, 14)
        ),
        "{given}": lambda: rng.choice(_GIVEN_NAMES),
        "{surname}": lambda: rng.choice(_SURNAMES),
        "{street}": lambda: rng.choice(_STREET_SUFFIXES),
        "{user}": lambda: fill_one_of(
            "{word}", "{given}.{surname}", "{word}.##", "{given}_{word}#"
        ).lower(),
        "{top}": lambda: fill_one_of("com", "org", "net", "de", "fr", "es", "edu"),
        "{domain}": lambda: fill_one_of(
            "{word}.{top}", "{word}#.{word}.{top}", "{word}-{word}.{top}"
        ),
        "{octet}": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "{checksum}": lambda: format(rng.getrandbits(160), rng.choice("xX")),
        "{card}": lambda: generate_card_number(""),
        "{spaced_card}": lambda: generate_card_number(" "),
        "{dashed_card}": lambda: generate_card_number("-"),
        "{wrong_card}": lambda: generate_card_number("", valid=False),
    }
    return re.sub(
        r"\{\w+\}|[#%^]|(?<![A-Z])N(?![a-z])",
        lambda match: generators[match[0]](),
        template,
    )
