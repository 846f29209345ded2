"""Synthetic training data for users without triaged findings. All credentials are fake and randomly generated."""

from collections.abc import Set
from random import Random
from string import ascii_letters, ascii_uppercase, digits
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession

from caretally.llm.secret_scans.features import CODE_WORDS
from caretally.operators.frames import literal_table

_HEX = "0123456789abcdef"
_ALPHANUMERIC = ascii_letters + digits
_PUNCTUATION = "!#$%&*,:;=?@^ "
_LEETSPEAK_TABLE = str.maketrans("aeios", "4310$")
# (prefix, alphabet, length) of API key formats that are secrets regardless of context.
_KEY_FORMATS = (
    ("AKIA", ascii_uppercase + "234567", 16),
    ("AIza", _ALPHANUMERIC + "_-", 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + "-", 40),
)
_SECRET_NAMES = (
    "password",
    "passwd",
    "db_password",
    "secret",
    "clientSecret",
    "token",
    "auth_token",
    "api_key",
    "key",
)
_NON_SECRET_NAMES = (
    "commit",
    "checksum",
    "sha",
    "md5",
    "digest",
    "etag",
    "request_id",
    "integrity",
    "revision",
)
_ASSIGNMENT_TEMPLATES = (
    "{}=",
    '{} = "',
    "{}: ",
    '"{}": "',
    "{} = '",
    "<{}>",
    "the {} is ",
)
_PLACEHOLDERS = (
    "changeme",
    "your_api_key_here",
    "${DB_PASSWORD}",
    "<password>",
    "xxxxxxxxxxxx",
    "********",
    "example",
)
_PRODUCTION_PATHS = (
    "",
    "",
    "src/app/settings.py",
    "deploy/prod.env",
    "config/database.yml",
    "web/forum",
    "notes.txt",
)
_FIXTURE_PATHS = (
    "tests/fixtures/login.py",
    "test/mock_server.js",
    "docs/examples/setup.md",
    "spec/fixtures/auth.rb",
)


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Set[str], per_case: int = 250, seed: int = 0
) -> DataFrame:
    """Generate labelled findings with columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    The surrounding text and the non-secret long words and identifiers are partly sampled from ``dictionary``.
    """
    rng = Random(seed)
    words = sorted(dictionary)
    code_words = sorted(CODE_WORDS)

    def make_string(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    def make_api_key() -> str:
        prefix, alphabet, length = rng.choice(_KEY_FORMATS)
        return prefix + make_string(alphabet, length)

    def make_token() -> str:
        alphabet = rng.choice(
            [_HEX, _HEX, _ALPHANUMERIC, _ALPHANUMERIC + "+/", _ALPHANUMERIC + "!#%*"]
        )
        return make_string(alphabet, 10, 12, 16, 18, 20, 24, 32, 40, 64)

    def make_identifier(vocabulary: list[str]) -> str:
        parts = rng.choices(vocabulary, k=rng.randint(2, 5))
        return rng.choice(
            [
                "_".join(parts),
                "-".join(parts),
                "/".join(parts),
                "".join(map(str.title, parts)),
            ]
        )

    def make_word() -> str:
        """Return a dictionary word, or a pseudoword simulating a language the dictionary does not cover."""
        syllables = (
            make_string("bcdfghlmnrstv", 1, 1, 2) + make_string("aeiou", 1, 1, 2)
            for _ in range(rng.randint(1, 3))
        )
        return rng.choice([rng.choice(words), "".join(syllables)])

    def make_password() -> str:
        leetspeak = (
            (make_word() + make_word()).title().translate(_LEETSPEAK_TABLE)
            + make_string(_PUNCTUATION, 0, 1)
            + make_string(digits, 1, 2)
        )
        numbered = (
            rng.choice([str.lower, str.title])(make_word())
            + make_string(digits, 1, 2, 4)
            + make_string("!#*", 0, 1)
        )
        return rng.choice(
            [
                leetspeak,
                numbered,
                make_string(_ALPHANUMERIC + _PUNCTUATION, *range(5, 20)),
            ]
        ).strip()

    def make_long_word() -> str:
        apply_case = rng.choice([str.lower, str.lower, str.title, str.upper])
        return apply_case(
            "".join(make_word() for _ in range(9))[rng.randrange(3) :][
                : rng.randint(16, 40)
            ]
        )

    def make_expression() -> str:
        template = rng.choice(
            [
                "{}.{}",
                "{}.{}()",
                "{}({})",
                "{}[{}]",
                "{}.{}(",
                "{}.{}[",
                "${{{}_{}}}",
                "${}_{}",
                "{}",
            ]
        )
        return (str.upper if "$" in template else str.lower)(
            template.format(make_word(), make_word())
        )

    def make_assignment(names: tuple[str, ...]) -> str:
        return rng.choice(_ASSIGNMENT_TEMPLATES).format(rng.choice(names))

    def make_phrase() -> str:
        return " ".join(make_word() for _ in range(rng.randrange(4)))

    rows = []
    for _ in range(per_case):
        cases = (
            (make_api_key(), "", _PRODUCTION_PATHS, True),
            (
                make_api_key(),
                rng.choice(["", make_assignment(_SECRET_NAMES)]),
                _PRODUCTION_PATHS + _FIXTURE_PATHS,
                True,
            ),
            (make_password(), make_assignment(_SECRET_NAMES), _PRODUCTION_PATHS, True),
            (
                make_password(),
                f'{rng.choice(_SECRET_NAMES)} = "',
                _PRODUCTION_PATHS,
                True,
            ),
            (
                f"{make_word()} {make_phrase()}".strip().capitalize(),
                make_assignment(_SECRET_NAMES),
                _PRODUCTION_PATHS,
                False,
            ),
            (
                make_expression(),
                make_assignment(_SECRET_NAMES),
                _PRODUCTION_PATHS,
                False,
            ),
            (make_token(), make_assignment(_SECRET_NAMES), _PRODUCTION_PATHS, True),
            (
                make_token(),
                rng.choice(
                    ["Bearer ", "postgres://admin:", make_assignment(_SECRET_NAMES)]
                ),
                _PRODUCTION_PATHS,
                True,
            ),
            (make_token(), make_assignment(_SECRET_NAMES), _FIXTURE_PATHS, False),
            (
                make_string(_HEX, 32, 40, 64),
                rng.choice(["commit ", make_assignment(_NON_SECRET_NAMES)]),
                _PRODUCTION_PATHS,
                False,
            ),
            (
                rng.choice(
                    [str(UUID(make_string(_HEX, 32))), make_string(digits, 16, 19, 20)]
                ),
                "",
                _PRODUCTION_PATHS,
                False,
            ),
            (
                rng.choice([*_PLACEHOLDERS, make_identifier(code_words)]),
                make_assignment(_SECRET_NAMES),
                _PRODUCTION_PATHS,
                False,
            ),
            (
                make_identifier(rng.choice([words, code_words])),
                rng.choice(["", "name = "]),
                _PRODUCTION_PATHS,
                False,
            ),
            (
                make_word() + make_word(),
                make_assignment(tuple(code_words)),
                _PRODUCTION_PATHS,
                False,
            ),
            (make_long_word(), "", _PRODUCTION_PATHS + _FIXTURE_PATHS, False),
        )
        for value, opening, paths, is_secret in cases:
            closing = {'"': '"', "'": "'", ">": f"</{opening[1:]}"}.get(
                opening[-1:], ""
            )
            rows.append(
                (
                    value,
                    f"{make_phrase()} {opening}",
                    f"{closing} {make_phrase()}",
                    rng.choice(paths),
                    is_secret,
                )
            )
    return literal_table(
        spark,
        rows,
        "value string, before string, after string, path string, is_secret boolean",
    )
