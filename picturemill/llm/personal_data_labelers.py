"""Candidate patterns and labeling functions for personal data (PII) detection.

Labeling functions are expressions over a candidate's ``kind``, ``value``, and the context ``before`` and ``after`` it.
Each returns 1 for personal data, -1 for non-personal data, or 0 to abstain. The patterns use lookbehinds and possessive
quantifiers that do not affect the matches, but keep matching linear-time and avoid stack overflows on long texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)


@dataclass(frozen=True)
class CandidateFinder:
    """Defines candidates as the leftmost non-overlapping ``pattern`` matches in texts containing any of ``clues``."""

    kind: str
    pattern: str
    clues: tuple[str, ...] = ("",)
    is_base: bool = False


_DIGITS = tuple("0123456789")
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_NAME_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?+\p{Ll}++(?:['’-]?\p{Lu}\p{Ll}++)*+"
_TITLES = "mr mrs ms miss dr prof mme mlle herr frau sr sra"
_STREET_TYPES = "street st avenue ave road rd lane boulevard blvd drive court square"
_NAME_CUES = f"author dear name named regards signed sincerely {_TITLES}"


def _any_of(words: str) -> str:
    return f"(?iu:{'|'.join(words.split())})"


# Well-formed matches from base finders are always reported. The classifier decides on all other matches.
FINDERS = (
    CandidateFinder(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        True,
    ),
    CandidateFinder(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _DIGITS, True
    ),
    CandidateFinder("card", r"[0-9](?:[\x20-]?[0-9])++", _DIGITS, True),
    CandidateFinder("phone", r"\+[0-9][\x20().0-9-]+[0-9]", ("+",), True),
    CandidateFinder(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        ("at]", "at)"),
    ),
    CandidateFinder(
        "phone",
        r"(?<![\w+])(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{2,4}(?:[ .-]\d{2,4}){1,3}(?!\w)",
        _DIGITS,
    ),
    CandidateFinder("national_id", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", _DIGITS),
    CandidateFinder(
        "iban",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _DIGITS,
    ),
    CandidateFinder(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+",
        _DIGITS,
    ),
    CandidateFinder(
        "address",
        rf"(?<![\w.])\d{{1,5}} (?:{_NAME_PATTERN} ){{1,3}}{_any_of(_STREET_TYPES)}\b",
        _DIGITS,
    ),
    CandidateFinder(
        "name",
        rf"(?=\p{{Lu}})(?<![\p{{L}}-])(?<!\p{{L}}['’])(?!{_any_of(_NAME_CUES)} ){_NAME_PATTERN}(?: {_NAME_PATTERN})++",
    ),
    CandidateFinder(
        "name",
        rf"(?=\p{{Lu}})(?<=\b{_any_of(_TITLES)}\.? ){_NAME_PATTERN}(?! {_NAME_PATTERN})",
        tuple(_TITLES.title().split()),
    ),
)

# Gazetteers and cue words, in English, French, German and Spanish.
_GIVEN_NAMES = """
    alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel david elena elizabeth emma
    hans isabel james jane javier jean jennifer john josé juan julia klaus laura linda lucía luis lukas manuel maria
    marie mary maría michael michel nicolas patricia paul peter pierre richard robert sarah sophie susan thomas william
"""
_SURNAMES = """
    becker bernard brown davis doe dubois durand fernández fischer garcia garcía gonzález johnson jones lefebvre
    lópez martin martínez meyer miller moreau müller pérez rodríguez schmidt schneider smith sánchez taylor wagner
    weber williams wilson
"""
_NAME_STOPWORDS = f"""
    and city commons company das der die el for in inc la le les license los new of public states the this united
    university version {_STREET_TYPES}
"""
_KNOWN_VALUES = {
    "email": r"(?i)\b(?:gmail|gmx|hotmail|icloud|outlook|proton|yahoo)\b",
    "card": r"^(?:3[47]|4\d|5[1-5]|6[05])(?:[ -]?\d){13,14}$",
    "iban": "^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|LU|NL|PL|PT)",
    "secret": "^(?:AKIA|AIza|gh[opsu]_|sk[-_]|xox[abp]-)",
    "address": rf"{_any_of(_STREET_TYPES)}$",
    "name": rf"(?:^| ){_any_of(_GIVEN_NAMES)}[ -]",
}
_CUES = {
    "email": "contact correo courriel e-mail email mail write",
    "ip": "address client host ip",
    "card": "amex card carte karte kreditkarte mastercard tarjeta visa",
    "phone": "call fax mobile phone tel telefon teléfono tél téléphone",
    "national_id": "id security ssn",
    "iban": "account compte cuenta iban konto",
    "secret": "apikey bearer key passwd password secret token",
    "address": "address adresse dirección live lives",
    "name": _NAME_CUES,
}
_NON_PERSONAL_CUES = "build checksum commit doi hash invoice isbn md5 order revision serial sha sha1 sha256 sku version"
_UNITS = "bytes dollars euros items kg km percent"


def _extract_digits() -> Column:
    return regexp_replace("value", "[^0-9]", "")


def _by_kind(conditions: dict[str, Column]) -> Column:
    return coalesce(
        *(
            when(col("kind") == kind, condition)
            for kind, condition in conditions.items()
        )
    )


def _passes_luhn() -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        aggregate(
            transform(split(reverse(_extract_digits()), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _passes_mod_97() -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(replace("value", lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def is_well_formed() -> Column:
    """Return whether a value passes its kind's range, length and checksum checks, or null if the kind has none."""
    value = col("value")
    n_digits = length(_extract_digits())
    return _by_kind(
        {
            "email": lit(True),
            "ip": forall(
                split(value, r"\."),
                lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
            ),
            "card": when(n_digits.between(12, 19), _passes_luhn()).otherwise(False),
            "phone": n_digits.between(9, 15),
            "national_id": ~value.rlike("^(?:000|666|9)|-00-|0000$"),
            "iban": _passes_mod_97(),
        }
    )


def _vote(personal: Column | bool = False, harmless: Column | bool = False) -> Column:
    return when(lit(harmless), -1).when(lit(personal), 1).otherwise(0)


def _is_preceded_by(words: str) -> Column:
    """Return whether any of ``words`` precedes the candidate, with at most two short words in between."""
    return col("before").rlike(
        rf"(?<!\p{{L}}){_any_of(words)}(?:\P{{L}}++\p{{L}}{{1,6}}){{0,2}}\P{{L}}*+$"
    )


def labeling_functions() -> dict[str, Column]:
    value = col("value")
    is_name = col("kind") == "name"
    format_patterns = {
        "card": r"^\d{4}(?:[ -]\d{4}){3}$",
        "phone": r"^(?:\+|\(\d+\)|\d{3}-\d{3}-\d{4}$|0\d(?:[ .]\d\d){4}$)",
        "secret": r"^(?:\p{XDigit}{32,}+$|(?=.*\p{Upper})(?=.*\p{Lower}))",
    }
    matches_format = _by_kind(
        {kind: value.rlike(pattern) for kind, pattern in format_patterns.items()}
    )
    is_known = _by_kind(
        {kind: value.rlike(pattern) for kind, pattern in _KNOWN_VALUES.items()}
    )
    has_surname = is_name & value.rlike(rf"(?:^| ){_any_of(_SURNAMES)}(?:[ -]|$)")
    has_context_cue = _by_kind(
        {kind: _is_preceded_by(words) for kind, words in _CUES.items()}
    )
    return {
        "regex_well_formed": _vote(col("well_formed"), ~col("well_formed")),
        "regex_layout": _vote(matches_format, ~matches_format),
        "regex_placeholder": _vote(
            harmless=value.rlike(r"(?i)^\W*+(\w)(?:\W*+\1)++$|123.?456.?789|xxxx")
        ),
        "gazetteer_known": _vote(is_known, is_name & ~is_known & ~has_surname),
        "gazetteer_surname": _vote(has_surname),
        "gazetteer_common_word": _vote(
            harmless=is_name & value.rlike(rf"(?:^| ){_any_of(_NAME_STOPWORDS)}(?: |$)")
        ),
        "context_cue": _vote(has_context_cue),
        "context_title": _vote(
            is_name & col("before").rlike(rf"(?<!\p{{L}}){_any_of(_TITLES)}\.? $")
        ),
        "context_harmless": _vote(
            harmless=_is_preceded_by(_NON_PERSONAL_CUES)
            | col("after").rlike(rf"^ ?{_any_of(_UNITS)}\b")
        ),
    }


def shape_features() -> dict[str, Column]:
    """Return classifier-only features. Their weights are learned from the candidates that received votes."""
    value, before = col("value"), col("before")
    return {
        "is_long": length(value) >= 16,
        "has_separators": value.rlike(r"[ .-]"),
        "is_assigned": before.rlike(r"""[:=] ?["']?$"""),
        "opens_sentence": before.rlike(r"(?:^|[.!?] |\n)\z"),
    }
