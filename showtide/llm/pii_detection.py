"""Detect PII and secrets in text with a single regular expression.

A mention is a matched string. It resolves to an entity: a kind and a canonical value shared by all formatting
variants of the same address or number. A person is detected by a title or known given name followed by a surname;
each part of that name is then treated as an entity wherever it occurs in the same text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from showtide.llm.expressions import given, word_array_literal
from showtide.llm.person_names import GIVEN_NAMES, TITLES

# API key prefixes of widely used services.
KEY_PREFIX_PATTERN = r"(?:AKIA|ASIA|gh[pousr]_|sk-|xox[abpr]-)"

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    rf"(?:{codes})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES.items()
)
_HEXTET_PATTERN = r"(?::\p{XDigit}{1,4})"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_ALPHANUMERIC_FORMATS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}_.%+-]{0,127}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,8}",
    "iban": rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_PATTERN})",
    "ipv6_address": r"(?=\p{XDigit}{4}:)(?i:[23]...|f[cd]..|fe80)"
    rf"(?:{_HEXTET_PATTERN}{{7}}|{_HEXTET_PATTERN}{{0,5}}:{_HEXTET_PATTERN}{{1,6}})",
}
_NUMERIC_FORMATS = {
    "ip_address": rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[.-]\d{4}"
    r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\.\d)",
}
_FORMATS = _ALPHANUMERIC_FORMATS | _NUMERIC_FORMATS

# Matches an API key, a JSON Web Token, a private key body, or a value assigned to a name like `password`.
_SECRET_PATTERN = (
    rf"{KEY_PREFIX_PATTERN}(?=[a-z_-]*+[A-Z0-9])[A-Za-z0-9_-]{{16,}}+"
    r"|eyJ[\w-]{8,1024}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+"
    r"|(?<=\n)(?<=PRIVATE KEY-----\r?\n)[A-Za-z0-9+/=\r\n]{16,}(?<=\S)"
    r"""|(?<=[=:] ?["']?)(?<=(?i:[_-]key|apikey|token|secret|password|passwd)["']? ?[=:] ?["']?)"""
    r"""(?!(?<=: )\p{L}++(?!\p{N}))[^\s"',;]{6,}(?<=[\p{L}\p{N}=])"""
)
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_GIVEN_NAME_PATTERN = f"(?:{'|'.join(_ALL_GIVEN_NAMES)}) "
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?:(?:{'|'.join(TITLES)})\.? (?:{_GIVEN_NAME_PATTERN}){{0,2}}|(?:{_GIVEN_NAME_PATTERN}){{1,2}})"
    r"(?:O'|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
)
_NUMERIC_PATTERN = rf"(?=[\d+(])(?:{'|'.join(_NUMERIC_FORMATS.values())})"
_STRUCTURED_PII_PATTERN = "|".join(
    [*_ALPHANUMERIC_FORMATS.values(), _SECRET_PATTERN, _NUMERIC_PATTERN]
)
_OPEN = r"(?<![\p{L}\p{N}_])(?:"
_CLOSE = r")(?![\p{L}\p{N}_])"
_COUNTRY_CODE_PATTERN = r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)"


def may_contain_pii(text: Column) -> Column:
    """Return whether the text may contain PII. This single-pass prefilter rules out most texts."""
    return text.rlike(f"{_OPEN}{_STRUCTURED_PII_PATTERN}|{_PERSON_PATTERN}{_CLOSE}")


def extract_name_parts(text: Column) -> Column:
    """Extract given names and surnames, sorted in descending order so that each name precedes its prefixes."""
    full_names = F.regexp_extract_all(
        text, F.lit(f"{_OPEN}{_PERSON_PATTERN}{_CLOSE}"), 0
    )
    parts = F.flatten(
        F.transform(full_names, lambda full_name: F.split(full_name, r"\.? "))
    )
    return F.sort_array(F.array_except(parts, word_array_literal(TITLES)), asc=False)


def mention_pattern(names: Column) -> Column:
    """Build the regex that matches all mentions in a text, given its `names` from `extract_name_parts`."""
    return F.concat(
        F.lit(_OPEN),
        F.concat_ws("|", F.lit(_STRUCTURED_PII_PATTERN), names),
        F.lit(_CLOSE),
    )


def parse_entity(mention: Column, names: Column) -> Column:
    """Return a mention's `kind` and canonical `value`. `kind` is null for a card number that fails the Luhn check."""
    kind = F.when(
        F.array_contains(names, mention)
        & F.array_contains(word_array_literal(_ALL_GIVEN_NAMES), mention),
        "given_name",
    )
    kind = kind.when(F.array_contains(names, mention), "surname")
    for kind_name, pattern in _FORMATS.items():
        is_valid = (
            luhn_sum(strip_separators(mention)) % 10 == 0
            if kind_name == "card"
            else F.lit(True)
        )
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), F.when(is_valid, kind_name))

    def build_entity(entity_kind: Column) -> Column:
        number = strip_separators(F.regexp_replace(mention, _COUNTRY_CODE_PATTERN, ""))
        value = (
            F.when(is_case_insensitive(entity_kind), F.lower(mention))
            .when(is_numeric_kind(entity_kind), number)
            .otherwise(mention)
        )
        return F.struct(entity_kind.alias("kind"), value.alias("value"))

    return given(kind.otherwise("secret"), build_entity)


def is_numeric_kind(kind: Column) -> Column:
    """Return whether entities of this kind are compared by digits and uppercase letters only, ignoring separators."""
    return kind.isin("card", "iban", "national_id", "phone")


def is_case_insensitive(kind: Column) -> Column:
    """Return whether entities of this kind are compared case-insensitively."""
    return kind.isin("email", "ipv6_address")


def strip_separators(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9A-Z]", "")


def iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two IBAN check digits that give a remainder of 1 modulo 97, with letters mapped to 10-35."""

    def mod97_step(acc: Column, char: Column) -> Column:
        return (
            acc * F.when(char > "9", 100).otherwise(10)
            + F.conv(char, 36, 10).cast("int")
        ) % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), mod97_step
    )
    return F.lpad((98 - remainder).cast("string"), 2, "0")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum: double every second digit from the right, then add up all resulting digits."""

    def digit_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), digit_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
