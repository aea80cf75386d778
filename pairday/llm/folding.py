"""Normalize homoglyphs and leetspeak used to evade word filters."""

import re
import unicodedata

# Map Cyrillic and Greek letters to visually similar Latin letters.
_HOMOGLYPHS = {
    **dict(
        zip("АВЕКМНОРСТУХЅІЈавекмнорстухѕіјԁԛԝ", "abekmhopctyxsijabekmhopctyxsijdqw")
    ),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχ", "abezhikmnoptyxaeikvoptux")),
}
# Leetspeak substitutions. The digit 1 can mean i or l; see ``spelling_variants``.
_LEET_TRANSLATION = str.maketrans("034578@$!", "oeastbasi")
_LEET_SYMBOLS = "@$!"
_LEET_PATTERN = re.compile(f"[0-9{_LEET_SYMBOLS}]+")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each replacement on first lookup."""

    def __init__(self, replace) -> None:
        self._replace = replace

    def __missing__(self, code_point: int) -> str:
        self[code_point] = replacement = self._replace(chr(code_point))
        return replacement


def _fold_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    if category[0] in "LMN" or character in _LEET_SYMBOLS:
        folded = _HOMOGLYPHS.get(character) or character.casefold()
        return _HOMOGLYPHS.get(folded, folded)
    return " "


def _strip_accent(character: str) -> str:
    base = unicodedata.normalize("NFD", character)[0]
    return base if base.isascii() else character


_PLAIN = _LazyTranslationTable(_fold_character)
_UNACCENTED = _LazyTranslationTable(_strip_accent)


def _decode_leet(match: re.Match) -> str:
    """Strip word-final symbols and word-initial ``!``, then decode leetspeak next to a letter."""
    matched_text, text = match.group(), match.string
    after_letter = text[match.start() - 1 : match.start()].isalpha()
    before_letter = text[match.end() : match.end() + 1].isalpha()
    trimmed = matched_text if before_letter else matched_text.rstrip(_LEET_SYMBOLS)
    trimmed = trimmed if after_letter else trimmed.lstrip("!")
    return (
        trimmed.translate(_LEET_TRANSLATION)
        if after_letter or before_letter
        else trimmed
    )


def fold(text: str) -> str:
    """Normalize ``text`` to lowercase words separated by single spaces.

    Compatibility forms and homoglyphs are mapped to Latin letters, invisible characters are
    removed, and leetspeak within words is decoded. Standalone numbers are preserved.
    """
    normalized = unicodedata.normalize("NFKC", text).translate(_PLAIN)
    return " ".join(_LEET_PATTERN.sub(_decode_leet, normalized).split())


def spelling_variants(folded: str) -> set[str]:
    """Return equal-length variants of a folded text: with or without accents, and 1 as i or l.

    Accented forms are retained because accents distinguish words in most languages.
    """
    spellings = (
        {folded} if folded.isascii() else {folded, folded.translate(_UNACCENTED)}
    )
    return spellings | {
        spelling.replace("1", letter) for spelling in spellings for letter in "il"
    }
