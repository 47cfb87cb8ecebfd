"""Detect PII in text using Spark regular expressions and checksum validation.

A *mention* is a span of text. Its *entity* is its kind plus its normalised value, so
``+1 (202) 555-0143`` and ``202-555-0143``, or ``Anna`` and ``ANNA``, are mentions of the same entity.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from riskframe.llm.documents import bind

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane
        Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria Marie Mary Olivia Patricia Priya Sarah Sophie Susan
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Alexander Andrew Antonio Bob Carlos Charles Daniel David George Hans Henry James Javier John José Joseph
        Juan Klaus Louis Lukas Matthew Michael Miguel Mohammed Oliver Paul Peter Pierre Richard Robert Thomas William
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης Χρήστος".split(),
}
# Honorifics, split into gendered and gender-neutral titles.
GENDERED_TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra госпожа κυρία".split(),
    "male": "Herr Monsieur Mr Señor господин κύριος".split(),
}
ACADEMIC_TITLES = ["Dr", "Prof"]
TITLES = GENDERED_TITLES["female"] + GENDERED_TITLES["male"] + ACADEMIC_TITLES
# English street suffixes.
STREET_TYPES = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St Terrace".split()

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX_DIGIT_PATTERN = r"\p{XDigit}"
_NAME_PATTERN = r"\p{Lu}(?:'\p{Lu})?\p{Ll}[\p{L}\p{M}]{0,40}+"

# Regex for each PII kind, in order of precedence.
PII_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
    "card": r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:\)?[ .-]?\(?\d){7,14}",
    "ipv6": rf"(?:{_HEX_DIGIT_PATTERN}{{1,4}}:){{7}}{_HEX_DIGIT_PATTERN}{{1,4}}|(?:{_HEX_DIGIT_PATTERN}{{1,4}}:){{2,6}}(?::{_HEX_DIGIT_PATTERN}{{1,4}}){{1,5}}",
    "mac": rf"{_HEX_DIGIT_PATTERN}{{2}}(?::{_HEX_DIGIT_PATTERN}{{2}}){{5}}",
    "street": rf"\d{{1,5}}(?: {_NAME_PATTERN}){{1,3}} (?:{'|'.join(STREET_TYPES)})",
}
DIGIT_KINDS = ("card", "national_id", "phone")
COUNTRY_CODE_PATTERN = r"^\+(?:[17]|\d{1,3}(?=\D)|\d\d)"

_OPENS = r"(?<![\p{L}\p{N}])"
_CLOSES = r"(?![\p{L}\p{N}])"


def extract_names(text: Column) -> Column:
    """Extract the distinct words of personal names that follow a title or start with a known given name.

    Capitalisation alone is not enough, but a word matched as part of a name is treated as a name throughout the text.
    """
    given_name_pattern = "|".join(
        name for names in GIVEN_NAMES.values() for name in names
    )
    next_name_pattern = rf"(?:[ -]{_NAME_PATTERN})"
    title_pattern = rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}+"
    # The lookahead rejects most words before the long alternations are evaluated.
    capital_lookahead = r"(?=\p{L}{2,12}+[.-]? ?\p{Lu})"
    full_name_pattern = rf"{_OPENS}{capital_lookahead}(?:{title_pattern}|(?=(?:{given_name_pattern}){next_name_pattern}))({_NAME_PATTERN}{next_name_pattern}{{0,2}})"
    full_names = array_join(regexp_extract_all(text, lit(full_name_pattern), 1), " ")
    return array_distinct(regexp_extract_all(full_names, lit(_NAME_PATTERN), 0))


def extract_titled_given_names(text: Column) -> Column:
    """Extract ``(value, gender)`` for each word between a gendered title and another name."""

    def extract_for_gender(gender: str) -> Column:
        title_pattern = rf"(?:{'|'.join(GENDERED_TITLES[gender])})\.? (?:(?:{'|'.join(ACADEMIC_TITLES)})\.? ){{0,2}}+"
        names = regexp_extract_all(
            text, lit(f"{_OPENS}{title_pattern}({_NAME_PATTERN}) {_NAME_PATTERN}"), 1
        )
        return transform(
            names,
            lambda name: struct(
                lower(name).alias("value"), lit(gender).alias("gender")
            ),
        )

    return array_distinct(concat(*map(extract_for_gender, GENDERED_TITLES)))


def build_mention_pattern(names: Column) -> Column:
    """Build a regex that matches all PII patterns and the given ``names``. Matches may still fail checksum validation."""
    name_variants = concat(names, transform(names, lambda name: upper(name)))
    alternation = concat_ws("|", lit("|".join(PII_PATTERNS.values())), name_variants)
    return concat(lit(f"{_OPENS}(?:"), alternation, lit(f"){_CLOSES}"))


def may_contain_mentions(text: Column, names: Column) -> Column:
    """Return whether the text may contain a mention. This is a cheap prefilter with no false negatives."""
    return (size(names) > 0) | text.rlike(r"[\d@:]")


def parse_entity(mention: Column) -> Column:
    """Parse a mention into ``(kind, value)``, or null for a card number or IBAN with invalid check digits."""
    known_names = [name.lower() for names in GIVEN_NAMES.values() for name in names]
    kind = coalesce(
        *(
            when(mention.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in PII_PATTERNS.items()
        ),
        when(lower(mention).isin(known_names), "given_name").otherwise("family_name"),
    )
    digits = regexp_replace(mention, rf"{COUNTRY_CODE_PATTERN}|\D", "")
    iban = replace(mention, lit(" "))

    def build_entity(kind: Column) -> Column:
        value = (
            when(kind.isin(*DIGIT_KINDS), digits)
            .when(kind == "iban", iban)
            .otherwise(lower(mention))
        )
        is_valid = when(kind == "card", luhn_sum(digits) == 0).when(
            kind == "iban", iban_remainder(iban) == 1
        )
        return when(
            is_valid.otherwise(True), struct(kind.alias("kind"), value.alias("value"))
        )

    return bind(kind, build_entity)


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (position % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the ISO 13616 mod-97 checksum, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    return aggregate(
        split(concat(substr(iban, lit(5)), left(iban, lit(4))), ""),
        lit(0),
        update_remainder,
    )
