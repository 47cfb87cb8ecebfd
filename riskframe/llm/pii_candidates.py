"""Generate format-preserving surrogate values for PII, seeded by a secret key."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    initcap,
    left,
    length,
    lit,
    lower,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    sequence,
    sha2,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from riskframe.functions.columns import typed_literal
from riskframe.llm.documents import bind
from riskframe.llm.pii_entities import (
    COUNTRY_CODE_PATTERN,
    DIGIT_KINDS,
    GIVEN_NAMES,
    iban_remainder,
    luhn_sum,
)

# Consonants and vowels used to build synthetic words, by script.
LETTERS_BY_SCRIPT = {
    "Latin": ("bdfgklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδκλμνπρστφ", "αειο"),
}
# Suffixes for synthetic given names, by script and gender.
GIVEN_NAME_SUFFIXES = {
    ("Cyrillic", "female"): ("на", "лия", "слава"),
    ("Cyrillic", "male"): ("мир", "лий", "слав"),
    ("Greek", "female"): ("νη", "λία", "ρα"),
    ("Greek", "male"): ("νος", "λης", "ρας"),
    ("Latin", "female"): ("na", "lia", "tte", "ra"),
    ("Latin", "male"): ("mund", "rik", "lio", "bert"),
}
# (script, pattern, suffixes) for family names and patronymics. Cyrillic and Greek suffixes are gendered,
# so the pattern detects the gender of the original name.
FAMILY_NAME_SUFFIXES = (
    ("Cyrillic", "[вч]на$", ("новна", "левна")),
    ("Cyrillic", "ич$", ("нович", "левич")),
    ("Cyrillic", "[ая]$", ("нова", "лева", "рина")),
    ("Cyrillic", "", ("нов", "лев", "рин")),
    ("Greek", "[ςσ]$", ("δάκης", "λίδης", "νόπουλος")),
    ("Greek", "", ("δάκη", "λίδου", "νοπούλου")),
    ("Latin", "", ("son", "berg", "ley", "ton", "ner", "rez", "mont", "ni")),
)

_DIGITS = "0123456789"
_HEX_DIGITS = "0123456789abcdef"


def generate_surrogate_candidate(
    entity: Column, gender: Column, key: str, attempt: Column, slack: Column
) -> Column:
    """Generate a candidate surrogate for an entity, using a different seed for each ``attempt``.

    A ``slack`` of 0 preserves the value's format. Higher values lengthen the surrogate, for use when a format's
    value space is exhausted. ``gender`` is only required for given names that are not in ``GIVEN_NAMES``.
    """
    kind, value = entity["kind"], entity["value"]
    padded = concat(value, repeat(lit("0"), slack))

    def generate_from_seed(seed: Column) -> Column:
        return (
            when(kind == "email", _generate_email(value, seed, slack))
            .when(kind == "card", _generate_card_number(padded, seed))
            .when(kind == "iban", _generate_iban(padded, seed))
            .when(kind == "ipv4", _generate_ipv4(value, seed, slack))
            .when(
                kind.isin("ipv6", "mac"),
                _randomise_characters(padded, seed, {"[0-9a-f]": _HEX_DIGITS}),
            )
            .when(kind == "street", _generate_street_address(value, seed, slack))
            .when(
                kind == "given_name", _generate_given_name(value, gender, seed, slack)
            )
            .when(kind == "family_name", _generate_family_name(value, seed, slack))
            .otherwise(
                overlay(
                    _randomise_characters(padded, seed, {r"\d": _DIGITS}),
                    _random_choice("2345678", seed, lit(-1)),
                    1,
                )
            )
        )

    return bind(
        sha2(concat_ws("\n", lit(key), kind, attempt, value), 256), generate_from_seed
    )


def match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate to match a mention's country code, separators and capitalisation."""
    separators = split(regexp_replace(mention, COUNTRY_CODE_PATTERN, ""), "[0-9A-Z]")
    formatted_parts = zip_with(
        separators, split(surrogate, ""), lambda sep, char: concat_ws("", sep, char)
    )
    return (
        when(
            kind.isin("iban", *DIGIT_KINDS),
            concat_ws(
                "", regexp_extract(mention, COUNTRY_CODE_PATTERN, 0), formatted_parts
            ),
        )
        .when(
            (mention == upper(mention)) & (mention != lower(mention)), upper(surrogate)
        )
        .when(
            kind.endswith("_name"),
            translate(initcap(translate(surrogate, "-", " ")), " ", "-"),
        )
        .when(kind == "street", initcap(surrogate))
        .otherwise(surrogate)
    )


def _random_index(seed: Column, position: Column, n_choices: Column) -> Column:
    hash_value = conv(
        left(sha2(concat_ws("\n", seed, position), 256), lit(12)), 16, 10
    ).cast("bigint")
    return (hash_value % n_choices).cast("int")


def _random_choice(options: Sequence[str], seed: Column, position: Column) -> Column:
    return get(
        typed_literal(list(options), "array<string>"),
        _random_index(seed, position, lit(len(options))),
    )


def _randomise_characters(
    value: Column, seed: Column, alphabets: dict[str, str]
) -> Column:
    """Replace each character that matches a pattern with a random character from that pattern's alphabet."""

    def randomise_char(char: Column, position: Column) -> Column:
        alphabet = coalesce(
            *(when(char.rlike(pattern), chars) for pattern, chars in alphabets.items()),
            char,
        )
        return bind(
            alphabet,
            lambda chars: substring(
                chars, _random_index(seed, position, length(chars)) + 1, 1
            ),
        )

    return array_join(transform(split(value, ""), randomise_char), "")


def _generate_email(address: Column, seed: Column, slack: Column) -> Column:
    """Randomise all but the top-level domain, preserving the script and the vowel/consonant pattern."""
    alphabets = {r"\p{N}": _DIGITS}
    for script, (consonants, vowels) in LETTERS_BY_SCRIPT.items():
        alphabets |= {f"[{vowels}]": vowels, rf"\p{{Is{script}}}": consonants}
    alphabets[r"\p{L}"] = LETTERS_BY_SCRIPT["Latin"][0]
    prefix = concat(repeat(lit("x"), slack), regexp_replace(address, r"[^.]+$", ""))
    return concat(
        _randomise_characters(prefix, seed, alphabets),
        substring_index(address, ".", -1),
    )


def _generate_card_number(digits: Column, seed: Column) -> Column:
    """Generate a Luhn-valid card number, preserving the first digit, which identifies the card network."""
    middle_digits = _randomise_characters(
        substring(digits, 2, length(digits) - 2), seed, {r"\d": _DIGITS}
    )
    payload = concat(left(digits, lit(1)), middle_digits)
    return bind(
        payload,
        lambda value: concat_ws(
            "", value, (10 - luhn_sum(concat(value, lit("0")))) % 10
        ),
    )


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with valid check digits, preserving the country code."""
    country = left(iban, lit(2))

    def build_iban(bban: Column) -> Column:
        return format_string(
            "%s%02d%s",
            country,
            98 - iban_remainder(concat(country, lit("00"), bban)),
            bban,
        )

    alphabets = {r"\d": _DIGITS, "[A-Z]": LETTERS_BY_SCRIPT["Latin"][0].upper()}
    return bind(
        _randomise_characters(substr(iban, lit(5)), seed, alphabets), build_iban
    )


def _generate_ipv4(address: Column, seed: Column, slack: Column) -> Column:
    """Generate an IPv4 address, preserving the number of digits in each octet.

    Any positive ``slack`` drops that constraint, and a ``slack`` above 2 also appends extra octets.
    """

    def generate_octet(original_octet: Column, position: Column) -> Column:
        width = when(slack == 0, length(original_octet)).otherwise(0)
        min_value = get(lit([0, 1, 10, 100]), width)
        n_choices = get(lit([256, 9, 90, 124]), width)
        return (min_value + _random_index(seed, position, n_choices)).cast("string")

    padded = concat(address, repeat(lit(".0"), slack - 2))
    return array_join(transform(split(padded, r"\."), generate_octet), ".")


def _generate_street_address(address: Column, seed: Column, slack: Column) -> Column:
    """Generate a street address, preserving the house number length and the street type."""
    house_number = _randomise_characters(
        substring_index(address, " ", 1), seed, {r"\d": _DIGITS[1:]}
    )
    return concat_ws(
        " ",
        house_number,
        _generate_family_name(address, seed, slack),
        substring_index(address, " ", -1),
    )


def _generate_given_name(
    name: Column, gender: Column, seed: Column, slack: Column
) -> Column:
    """Generate a given name with the same script and gender.

    A common name is replaced from ``GIVEN_NAMES``, with ``slack`` extra names joined by hyphens. Any other name
    gets a synthetic replacement.
    """

    def sample_from_pool(pool: list[str]) -> Column:
        parts = transform(
            sequence(lit(0), slack),
            lambda position: _random_choice(pool, seed, position),
        )
        return when(name.isin(pool), array_join(parts, "-"))

    script = coalesce(
        *(
            when(name.rlike(rf"^\p{{Is{script_name}}}"), script_name)
            for script_name in LETTERS_BY_SCRIPT
        ),
        lit("Latin"),
    )
    synthetic_names = (
        when(
            (script == suffix_script) & (gender == suffix_gender),
            _generate_synthetic_name(suffix_script, suffixes, seed, slack),
        )
        for (suffix_script, suffix_gender), suffixes in GIVEN_NAME_SUFFIXES.items()
    )
    return coalesce(
        *(
            sample_from_pool([known_name.lower() for known_name in names])
            for names in GIVEN_NAMES.values()
        ),
        *synthetic_names,
    )


def _generate_family_name(name: Column, seed: Column, slack: Column) -> Column:
    *suffix_rules, (default_script, _, default_suffixes) = FAMILY_NAME_SUFFIXES
    candidates = (
        when(
            name.rlike(rf"^\p{{Is{script}}}.*{pattern}"),
            _generate_synthetic_name(script, suffixes, seed, slack),
        )
        for script, pattern, suffixes in suffix_rules
    )
    return coalesce(
        *candidates,
        _generate_synthetic_name(default_script, default_suffixes, seed, slack),
    )


def _generate_synthetic_name(
    script: str, suffixes: Sequence[str], seed: Column, slack: Column
) -> Column:
    syllables = [
        consonant + vowel
        for consonant in LETTERS_BY_SCRIPT[script][0]
        for vowel in LETTERS_BY_SCRIPT[script][1]
    ]
    stem = transform(
        sequence(lit(0), slack + 1),
        lambda position: _random_choice(syllables, seed, position),
    )
    return concat_ws("", stem, _random_choice(suffixes, seed, lit(-1)))
