"""PII patterns and the labeling functions that vote on each candidate span.

A candidate has the columns ``shape`` (its index in ``PII_PATTERNS``), ``kind`` and ``value``, and
its context in ``before`` and ``after``. Patterns use lookbehinds and possessive quantifiers so that
Java matches them in linear time and without recursion, even on long runs of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = """
    alice ana andreas anna anne antonio barbara bob camille carlos carmen charles claire daniel
    david elena elizabeth emily emma francisco françois hans isabel jacques james jane javier jean
    jennifer jessica john jose joseph josé juan julia jürgen karen klaus laura linda lucía luis
    lukas manuel maria marie mary maría michael michel miguel monika nathalie nicolas patricia paul
    pedro peter petra philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula
    william
""".split()
SURNAMES = """
    anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía
    gonzález hoffmann johnson jones laurent lefebvre leroy lópez martin martínez meyer miller moreau
    müller pérez rodríguez schmidt schneider schulz smith sánchez taylor wagner weber williams
    wilson
""".split()

# Words indicating that a capitalised phrase names a work, an organisation or a place.
NON_PERSON_WORDS = """
    act airport avenue bank church city college commons company corporation county foundation
    general gmbh hospital hotel inc institute international lake licence license ltd museum national
    park press public river road saint san school software states street united university version
""".split()

STREET_WORDS = (
    "avenue ave boulevard blvd court drive lane place road rd street st way".split()
)
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud orange outlook proton protonmail yahoo".split()
)

# Access key prefixes of some widely used services.
KEY_PREFIXES = "AIza AKIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()

# Keywords that typically precede each PII type, and keywords that precede a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|courriel|correo|write to",
    "ip": "ip|ip address|host|client",
    "card": "card|visa|mastercard|amex|carte|kreditkarte|tarjeta",
    "phone": "phone|tel|telephone|telefon|téléphone|teléfono|mobile|fax|call|call me at",
    "iban": "iban|account|konto|compte|cuenta",
    "national_id": "ssn|social security|tax id",
    "secret": "token|secret|key|apikey|password|passwd|bearer",
    "birth_date": "born|born on|dob|date of birth|birthday|geboren am|née? le|nacid[oa] el",
    "address": "address|lives? at|ship to|adresse|dirección",
    "name": "mr|mrs|ms|dr|prof|herr|frau|mme|monsieur|madame|señora?|dear|name|signed|regards",
}
NON_PII_KEYWORDS = (
    "version|build|commit|checksum|sha[0-9]*|md5|isbn|doi|order|invoice|serial|part|sku"
)

# Capitalised words that precede a name but are not part of it.
_NAME_PREFIXES = (
    "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Señora?|Dear|Contact|Call|Ask|The"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = _extract_digits(value)
    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000")


def _is_not_null(value: Column) -> Column:
    return F.isnotnull(value)


class PiiPattern(NamedTuple):
    """A regex that extracts candidates from texts passing the prefilter named by ``sign``.

    If ``certain`` is set, well-formed matches count as PII regardless of the labelers' votes.
    """

    kind: str
    pattern: str
    sign: str
    well_formed: Callable[[Column], Column] | None = None
    certain: bool = False


_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_KEY_CHARACTER = "[A-Za-z0-9_+/-]"

PII_PATTERNS = (
    PiiPattern(
        "email",
        rf"{_EMAIL_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        "at",
        _is_not_null,
        certain=True,
    ),
    PiiPattern(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "digit",
        _has_valid_octets,
        certain=True,
    ),
    PiiPattern(
        "card", "[0-9](?:[ -]?[0-9]){12,}+", "digit", _is_card_number, certain=True
    ),
    PiiPattern(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "digit", _is_phone_number, certain=True
    ),
    PiiPattern(
        "email",
        rf"{_EMAIL_LOCAL_PART} ?[\[(]at[\])] ?{_DOMAIN_LABEL}(?:(?:\.| ?[\[(]dot[\])] ?){_DOMAIN_LABEL})++",
        "spelled_at",
        _is_not_null,
    ),
    # The next two patterns also catch numbers that those above merge with an adjacent number.
    PiiPattern(
        "card",
        "[0-9](?<![0-9]{2})[0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3})(?![0-9])",
        "digit",
        _is_card_number,
    ),
    PiiPattern(
        "phone",
        r"(?<![0-9-])(?:\+[0-9]{1,3} )?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])"
        r"[0-9]{3}[.-][0-9]{4}(?![0-9])",
        "digit",
        _is_phone_number,
    ),
    PiiPattern(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        "digit",
        _is_iban,
    ),
    PiiPattern(
        "national_id",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        "digit",
        _is_valid_ssn,
    ),
    PiiPattern(
        "secret",
        f"(?<!{_KEY_CHARACTER})(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])"
        f"{_KEY_CHARACTER}{{16,}}+",
        "digit",
    ),
    PiiPattern(
        "birth_date",
        "(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        "digit",
    ),
    PiiPattern("address", r"(?<![^\s(])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}+", "digit"),
    PiiPattern(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{_NAME_PREFIXES})"
        r"(?: \p{Lu}\p{Ll}++){1,2}+",
        "any",
    ),
)
PII_TYPES = tuple(dict.fromkeys(pattern.kind for pattern in PII_PATTERNS))


def pattern_prefilters(text: Column) -> dict[str, Column]:
    """Return cheap predicates that let most texts skip most of the patterns."""
    return {
        "any": F.isnotnull(text),
        "at": text.contains("@"),
        "digit": text.rlike("[0-9]"),
        "spelled_at": text.contains("at]") | text.contains("at)"),
    }


def _case_when(column: str, cases: Mapping[object, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col(column) == key, case) for key, case in cases.items())
    )


def _preceded_by(keywords: str) -> Column:
    filler = r"(?:\W+(?:is|ist|est|es|number|no|nr))*"
    return F.lower("before").rlike(
        rf"(?<!\p{{L}})(?:{keywords}){filler}[^\p{{L}}\p{{N}}]*\z"
    )


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote on a candidate: 1 for PII, -1 for non-PII, 0 to abstain."""
    value = F.col("value")
    words = F.split(F.lower(value), r"\P{L}+")

    def contains_any(entries: list[str]) -> Column:
        return F.arrays_overlap(words, F.split(F.lit(" ".join(entries)), " "))

    def vote(label: int, condition: Column) -> Column:
        return F.when(condition, label).otherwise(0)

    format_checks = {
        i: pattern.well_formed(value)
        for i, pattern in enumerate(PII_PATTERNS)
        if pattern.well_formed
    }
    gazetteers = {
        "email": contains_any(MAIL_PROVIDERS),
        "secret": value.rlike(f"^(?:{'|'.join(KEY_PREFIXES)})"),
        "address": contains_any(STREET_WORDS),
        "name": contains_any(GIVEN_NAMES),
    }
    is_name = F.col("kind") == "name"
    return {
        "regex_format": F.coalesce(
            _case_when("shape", format_checks).cast("int") * 2 - 1, F.lit(0)
        ),
        "regex_stutter": vote(-1, is_name & value.rlike(r"(?:^| )(\S++) \1(?: |$)")),
        "gazetteer": vote(1, _case_when("kind", gazetteers)),
        "gazetteer_surname": vote(1, is_name & contains_any(SURNAMES)),
        "gazetteer_not_person": vote(-1, is_name & contains_any(NON_PERSON_WORDS)),
        "context_cue": vote(
            1,
            _case_when(
                "kind",
                {kind: _preceded_by(CONTEXT_KEYWORDS[kind]) for kind in PII_TYPES},
            ),
        ),
        "context_harmless": vote(-1, _preceded_by(NON_PII_KEYWORDS)),
    }


def candidate_features() -> dict[str, Column]:
    """Return additional candidate features for the classifier that no labeler uses."""
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    return {
        **{
            f"shape_{i}_{pattern.kind}": F.col("shape") == i
            for i, pattern in enumerate(PII_PATTERNS)
        },
        "is_long": F.length(value) >= 24,
        "has_space": value.contains(" "),
        "is_assigned": before.rlike(r"""[:=] ?["']?\z"""),
        "opens_sentence": before.rlike(r"(?:\A|[.!?] |\n)\z"),
        "is_glued": before.rlike(r"[\p{L}\p{N}]\z") | after.rlike(r"\A[\p{L}\p{N}]"),
    }
