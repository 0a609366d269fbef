"""Personal data (PII) detection rules: candidate span patterns and labelling functions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "address", "name", "secret")
LABELLERS = ("layout", "validity", "gazetteer", "context")

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = """
    Alice Ana Andreas Anna Anne Antonio Barbara Bob Carlos Carmen Charles Claire Daniel David
    Elena Elizabeth Emily Emma Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer John
    Jose Joseph José Juan Julia Jürgen Karen Klaus Laura Linda Louis Lucía Luis Manuel Maria Marie
    Mark Martin Mary María Michael Michel Monika Nathalie Nicolas Patricia Paul Peter Philippe
    Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
# Capitalised words that start sentences or name places, organisations and licences, not people.
_NAME_STOPWORDS = """
    And Apache Avenue Bank City Commons Company Das Der Die El General Institute La Las Le Les
    License Los New North Public Road South Street The This United University
"""
_TITLES = "Dame Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Sir Sr Sra"
_STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
_TOP_LEVEL_DOMAINS = (
    "at au be ca ch com de edu es eu fr gov info io it mx net nl org uk us"
)
_FILE_EXTENSIONS = "css gif jpeg jpg js png svg webp"
# Context words indicating that the following number or name is not personal data.
_NEGATIVE_CUES = """
    build chapter checksum commit digest invoice isbn md5 model order release section serial sha1
    sha256 sku tracking version
"""
# API key and token prefixes of widely used services.
_KEY_PREFIXES = (
    "AIza AKIA ASIA eyJ gh[opsu]_ github_pat_ glpat- hf_ sk- sk_live_ xox[abps]-"
)

_CARD_ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|35|6011|62|65)"
_CALLING_CODES = r"^\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        scaled = digit.cast("int") * (1 + position % 2)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(16, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


def _is_national_id(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class PatternDetector:
    """A regex that generates candidate spans of one kind, with its labelling function settings.

    For a ``base`` detector, validation overrides the votes: valid matches are always accepted and
    invalid matches are always rejected. A text is searched only if it contains the substring
    ``needs`` and matches the cheaper prefilter regex ``sign``. ``layout`` matches the kind's
    standard format, ``listed`` and ``excluded`` are the positive and negative gazetteers, and
    ``cues`` are context words that often precede a match.
    """

    kind: str
    pattern: str
    cues: str
    base: bool = False
    needs: str = ""
    sign: str | None = None
    is_valid: Callable[[Column], Column] | None = None
    layout: str | None = None
    listed: str | None = None
    excluded: str | None = None

    def may_occur_in(self, text: Column) -> Column:
        """Return a prefilter condition that is false only if the text cannot match."""
        has_substring = text.contains(self.needs)
        return has_substring & text.rlike(self.sign) if self.sign else has_substring

    def validity(self, value: Column) -> Column:
        """Return whether a match passes validation, or null if there is no validator."""
        return self.is_valid(value) if self.is_valid else F.lit(None).cast("boolean")

    def votes(self, value: Column, left_context: Column) -> Column:
        """Return the votes of the ``LABELLERS`` for a match preceded by ``left_context``."""
        valid = self.validity(value)
        return F.array(
            _vote(_matches(value, self.layout), F.lit(False)),
            _vote(valid, ~valid),
            _vote(_matches(value, self.listed), _matches(value, self.excluded)),
            _vote(
                _has_preceding_cue(left_context, self.cues),
                _has_preceding_cue(left_context, _NEGATIVE_CUES),
            ),
        )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _matches(value: Column, pattern: str | None) -> Column:
    return value.rlike(pattern) if pattern else F.lit(False)


def _has_preceding_cue(left_context: Column, cues: str) -> Column:
    return left_context.rlike(rf"(?iU)\b{_any_of(cues)}(?:\W+\w+){{0,2}}\W*$")


_EMAIL_OPTIONS = {
    "cues": "contact correo courriel email kontakt mail mailto write",
    "listed": rf"(?i)\b{_any_of(_TOP_LEVEL_DOMAINS)}$",
    "excluded": rf"(?i)\.{_any_of(_FILE_EXTENSIONS)}$",
}
_CARD_OPTIONS = {
    "cues": "amex card carte credit debit karte mastercard tarjeta visa",
    "layout": r"^(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{4}([ -]?)\d{6}\2\d{5})$",
    "listed": rf"{_CARD_ISSUERS}[\d -]{{12}}",
}
_PHONE_CUES = "call fax mobile phone tel telefon telephone teléfono téléphone"
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_DIGIT_ADJACENT_TO_LETTER = r"\d(?:[A-Za-z]|(?<=[A-Za-z]\d))"
_NAME_WORD = r"\p{Lu}\p{Ll}{1,20}+"

# Lookbehinds and possessive quantifiers don't change what the base patterns match, but they keep
# matching linear-time and avoid recursion on very long character runs.
DETECTORS = (
    PatternDetector(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
        needs="@",
        layout=r"\.[A-Za-z]{2,}$",
        **_EMAIL_OPTIONS,
    ),
    PatternDetector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "address client host ip login server",
        base=True,
        is_valid=_is_ip,
        layout=r"^(?:(?:0|[1-9]\d{0,2})(?:\.|$)){4}$",
        excluded=r"^(?:0|127|255)\.",
    ),
    PatternDetector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        base=True,
        is_valid=_is_card,
        **_CARD_OPTIONS,
    ),
    PatternDetector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _PHONE_CUES,
        base=True,
        needs="+",
        is_valid=_is_phone,
        layout=r"^\+\d{1,3}[ .-]?(?:\(\d{1,4}\))?(?:[ .-]?\d{1,4}){2,5}$",
        listed=_CALLING_CODES,
    ),
    PatternDetector(
        "email",
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++ ?\[at\] ?[\w-]++(?:(?: ?\[dot\] ?|\.)[\w-]++)++",
        needs="[at]",
        layout=r"\[dot\]",
        **_EMAIL_OPTIONS,
    ),
    PatternDetector(
        "card",
        r"\d(?<!\w\d)\d{3}(?:([ -]?)\d{4}\1\d{4}\1\d{4}|([ -]?)\d{6}\2\d{5})(?!\w)",
        is_valid=_passes_luhn,
        **_CARD_OPTIONS,
    ),
    PatternDetector(
        "phone",
        r"[(\d](?<![\w+].|\d[ .-].)(?:\d{3}\) ?|\d{2}[.-])\d{3}[.-]\d{4}(?![.-]?\d)",
        _PHONE_CUES,
        layout=r"^\(?[2-9]\d\d\D+[2-9]",
        excluded=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PatternDetector(
        "national_id",
        r"\d(?<![\w-]\d)\d{2}-\d{2}-\d{4}(?!-?\d)",
        "security ssn taxpayer",
        needs="-",
        is_valid=_is_national_id,
    ),
    PatternDetector(
        "address",
        rf"\d(?<![\w.-]\d)\d{{0,4}}+(?: {_NAME_WORD}){{2,3}}",
        "address deliver live lives living resides ship",
        listed=rf" {_any_of(_STREET_WORDS)}$",
    ),
    PatternDetector(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_any_of(_TITLES)}\.|{_NAME_WORD})(?: {_NAME_WORD}){{1,2}}",
        "called dear name named nom nombre patient regards signed sincerely",
        layout=rf"\b{_any_of(_TITLES)}\.? ",
        listed=rf"(?:^| ){_any_of(_GIVEN_NAMES)} ",
        excluded=rf"(?:^| ){_any_of(_NAME_STOPWORDS)}(?: |$)",
    ),
    PatternDetector(
        "secret",
        rf"(?<![\w+/.-])(?=[\w+/-]*?{_DIGIT_ADJACENT_TO_LETTER})\w[\w+/-]{{19,}}+={{0,2}}",
        r"\w*key \w*password \w*secret \w*token authorization bearer credential passwd",
        sign=_DIGIT_ADJACENT_TO_LETTER,
        layout=r"^(?:\d*+\D++\d){4}",
        listed=f"^{_any_of(_KEY_PREFIXES)}",
        excluded=r"(?:[_/-][a-z]{3,}+){3}",
    ),
)
