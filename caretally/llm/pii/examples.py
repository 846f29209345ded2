"""Synthetic training examples for users without labelled spans. All names and numbers are fictitious."""

from collections.abc import Callable
from random import Random
from string import ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from caretally.operators.frames import literal_table

ValueFactory = Callable[[Random], str]

_GIVEN_NAMES = "Alex Amara Chen Dmitri Elena Farah Ines Jonas Kofi Lucia Marie Noor Priya Sam Tomas Yuki".split()
_SURNAMES = "Adeyemi Berg Costa Dubois Fischer Garcia Haddad Ito Kowalski Li Novak Okafor Petrov Rossi Singh".split()
_NOUNS = "Annual Blue Central Data Garden Grand Harbour Maple Market North Oak Open Report Science Summer".split()
_INSTITUTIONS = "Bank City Company Group Inc Ltd Museum Park River University".split()
_MONTHS = "January Feb March April May June July Aug September Oct November Dec".split()
_FILLER = "and also about as for here in note of please see so that the then this was with".split()
_PLACEHOLDERS = {"#": digits, "@": ascii_uppercase, "%": "0123456789abcdef"}


def _make_pattern_factory(*patterns: str) -> ValueFactory:
    return lambda random: "".join(
        random.choice(_PLACEHOLDERS.get(char, char)) for char in random.choice(patterns)
    )


def _words(*word_lists: list[str]) -> ValueFactory:
    return lambda random: " ".join(map(random.choice, word_lists))


def _random_obfuscated_email(random: Random) -> str:
    at, dot = random.choice(
        [(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)")]
    )
    return f"{random.choice(_GIVEN_NAMES)}.{random.choice(_SURNAMES)}{at}example{dot}org".lower()


def _random_capitalised_words(random: Random) -> str:
    """Generate capitalised words of varying length, so the model learns to detect names by context, not shape."""
    lengths = random.choices(range(2, 17), k=random.randint(2, 3))
    return _make_pattern_factory(" ".join("@" * length for length in lengths))(
        random
    ).title()


def _random_iban(random: Random) -> str:
    country, account = random.choice(["DE", "ES", "FR"]), _make_pattern_factory(
        "#" * 18, "#" * 20, "#" * 23
    )(random)
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    iban = f"{country}{98 - number % 97:02}{account}"
    return random.choice(["", " "]).join(
        iban[start : start + 4] for start in range(0, len(iban), 4)
    )


def _random_date(random: Random) -> str:
    day = random.randint(1, 28)
    month = random.randint(1, 12)
    year = random.randint(1940, 2020)
    month_name = _MONTHS[month - 1]
    variants = [
        f"{year}-{month:02}-{day:02}",
        f"{day}.{month}.{year}",
        f"{day} {month_name} {year}",
        f"{month_name} {day}, {year}",
    ]
    return random.choice(variants)


def _address(random: Random) -> str:
    return f"{random.randint(1, 999)} {random.choice(_NOUNS)} {random.choice(['Street', 'Road', 'Ave', 'Lane'])}"


_PHONE_FACTORY = _make_pattern_factory(
    "(###) 555-####", "###-555-####", "###.555.####", "0## #### ####"
)
_NUMBER_FACTORY = _make_pattern_factory(
    "#########", "##########", "@########", "@@######A"
)
_NON_PII_TEMPLATES = (
    "order {}",
    "invoice no {}",
    "serial {}",
    "tracking code {}",
    "part {}",
    "ticket {}",
)

# Each case is (value factory, whether the value is PII, context templates in which that label applies).
_CASES: tuple[tuple[ValueFactory, bool, tuple[str, ...]], ...] = (
    (_random_obfuscated_email, True, ("{}", "write to {}", "my mail is {}")),
    (
        _PHONE_FACTORY,
        True,
        ("{}", "call me on {}", "phone: {}", "their mobile is {}", "Tel. {}"),
    ),
    (_PHONE_FACTORY, False, _NON_PII_TEMPLATES),
    (
        _make_pattern_factory("###555####"),
        True,
        ("call {}", "phone: {}", "text me at {}"),
    ),
    (
        _make_pattern_factory("9##-##-####"),
        True,
        ("{}", "SSN {}", "social security number {}"),
    ),
    (_make_pattern_factory("9##-##-####", "### ## ####"), False, _NON_PII_TEMPLATES),
    (
        _make_pattern_factory("9########", "@########", "@@######A"),
        True,
        ("SSN: {}", "passport number {}", "my insurance no {}"),
    ),
    (
        _NUMBER_FACTORY,
        False,
        (
            "{}",
            "{}",
            "{} bytes",
            "a total of {}",
            "my score is {}",
            *_NON_PII_TEMPLATES,
        ),
    ),
    (_random_iban, True, ("{}", "IBAN {}", "transfer it to {}")),
    (
        _make_pattern_factory("@@##" + "@###" * 4, "@@## #### ####", "@@##" + "#" * 18),
        False,
        ("{}", *_NON_PII_TEMPLATES),
    ),
    (
        _make_pattern_factory(
            "2001:db8::%%%%", "2001:db8:%%:%%%%::%%", "2001:db8" + ":%%%%" * 6
        ),
        True,
        ("{}", "login from {}"),
    ),
    (
        _make_pattern_factory("1#:4#:2#", "#:0#:3#", "%%" + ":%%" * 5),
        False,
        ("{}", "at {} UTC", "mac {}", "login at {}"),
    ),
    (
        _random_date,
        True,
        ("born on {}", "date of birth: {}", "DOB {}", "I was born {}"),
    ),
    (
        _random_date,
        False,
        ("{}", "published {}", "updated on {}", "due {}", "I saw it on {}"),
    ),
    (
        _address,
        True,
        ("I live at {}", "home address: {}", "they moved to {}", "ship to {}"),
    ),
    (_address, False, ("the museum at {}", "our office is at {}", "the store on {}")),
    (
        _words(_GIVEN_NAMES, _SURNAMES),
        True,
        ("Dear {},", "my name is {}", "Dr. {}", "Ms {}", "patient {}"),
    ),
    (
        _words(_NOUNS, _INSTITUTIONS),
        False,
        ("{}", "Dear {},", "the name {}", "I work at {}"),
    ),
    (_words(_NOUNS, _NOUNS), False, ("{}", "see the {}", "my {} notes")),
    (_words(_NOUNS, _NOUNS, _NOUNS), False, ("{}", "in the {}")),
    (_random_capitalised_words, False, ("{}", "{}", "I read {}", "their song {}")),
    (
        _random_capitalised_words,
        True,
        (
            "Dear {},",
            "my name is {}",
            "Dr. {}",
            "Mr {}",
            "signed by {}",
            "kind regards,\n{}",
        ),
    ),
    # The nearest cue takes precedence, and a title applies only to the name immediately after it.
    (
        _PHONE_FACTORY,
        True,
        (
            "for your order call {}",
            "ticket 58, phone {}",
            "phone me in the evening on {}",
        ),
    ),
    (_PHONE_FACTORY, False, ("call about order {}", "text us your ticket {}")),
    (
        _make_pattern_factory("9########", "@########"),
        True,
        ("ticket and passport {}", "the passport that I hold is {}"),
    ),
    (_random_date, False, ("birth record updated {}", "Born Free, released {}")),
    (
        _random_capitalised_words,
        False,
        (
            "Dr. Li has long worked on {}",
            "signed up last week for {}",
            "dear all, come to the {}",
        ),
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, per_case: int = 100, seed: int = 0
) -> DataFrame:
    """Generate short ``text`` rows labelled with PII ``spans`` (``start`` and ``end``). Some list several values."""
    random, rows = Random(seed), []
    for make_value, is_pii, templates in _CASES * per_case:
        prefix, suffix = random.choice(templates).split("{}")
        before = " ".join([*random.choices(_FILLER, k=random.randrange(4)), prefix])
        after = " ".join(
            [suffix, *random.choices(_FILLER, k=random.randrange(4))]
        ) + random.choice(["", "."])
        text, spans = before, []
        for i in range(random.choice([1, 1, 1, 2, 3])):
            text += random.choice([", ", " or ", "; "]) if i else ""
            start, text = len(text), text + make_value(random)
            spans.append({"start": start, "end": len(text)})
        rows.append((text + after, spans if is_pii else []))
    return literal_table(
        spark, rows, "text string, spans array<struct<start: int, end: int>>"
    )
