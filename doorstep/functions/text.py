"""Cleaning and normalisation of manually entered text."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat_ws,
    initcap,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    split,
    substr,
    transform,
    translate,
    trim,
    upper,
    when,
)

# All Unicode whitespace; U+3000 is the highest such code point. Spark's ``trim`` only removes U+0020.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
# Title-cased Latin-1 words separated by ASCII spaces, digits or punctuation need no cleaning.
_TITLE_CASE_PATTERN = r"\A(?:[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]*+(?:[ -@]++|\z))++(?<! )\z"
# Space-separated Latin-1 words, which ``initcap`` handles without preprocessing.
_PLAIN_WORDS = r"\A[a-z A-Zà-öø-þÀ-ÖØ-Þ]*+\z"
# Latin-1 words separated by single spaces only need accent folding.
_NORMALIZED_LATIN_1 = r"\A[!-~¡-ÿ]++(?: [!-~¡-ÿ]++)*+\z"
_HANGUL = r"[\uAC00-\uD7A3]"
_LAST_DECOMPOSABLE = "\U0002fa1d"


def strip_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Whitespace-only text becomes an empty string, not null."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return coalesce(strip_text(text) == "", lit(True))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def title_text(text: Column) -> Column:
    """Strip whitespace and title-case each sequence of letters: ``d'VELA-2b`` becomes ``D'Vela-2B``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted before each sequence.
    """
    spaced = regexp_replace(strip_text(text), f"{_LETTER}+", " $0")
    title_cased = regexp_replace(initcap(spaced), f" (?={_LETTER})", "")
    fast_path = when(text.rlike(_TITLE_CASE_PATTERN), text).when(
        text.rlike(_PLAIN_WORDS), initcap(trim(text))
    )
    return _propagate_null(text, fast_path.otherwise(title_cased))


def fold_accents(text: Column) -> Column:
    """Decompose characters, drop combining marks, and trim and collapse whitespace, preserving case."""
    unaccented = regexp_replace(
        translate(_decompose_hangul(text), *_base_characters()), r"\p{M}+", ""
    )
    folded = trim(regexp_replace(unaccented, r"(?U)[\s\x1c-\x1f]+", " "))
    is_ascii = octet_length(text) == length(text)
    fast_path = when(is_ascii, text).otherwise(
        translate(text, *_base_characters(last="ÿ"))
    )
    return _propagate_null(
        text, when(text.rlike(_NORMALIZED_LATIN_1), fast_path).otherwise(folded)
    )


def match_key(text: Column) -> Column:
    """Build a key for matching names and addresses by normalising case, accents and whitespace."""
    return lower(fold_accents(text))


def plate_key(vehicle: Column) -> Column:
    """Normalise a licence plate for use as a join key between trips and returns."""
    return upper(strip_text(vehicle))


def _propagate_null(source: Column, cleaned: Column) -> Column:
    """Make ``cleaned`` null exactly where ``source`` is, so null filters can skip the cleaning expression."""
    return when(source.isNotNull(), coalesce(cleaned, lit("")))


def _decompose_hangul(text: Column) -> Column:
    """Decompose Hangul syllables arithmetically into two or three jamo (Unicode standard, section 3.12)."""

    def get_jamo(base: int, count: int, index: Column) -> Column:
        return substr(
            lit("".join(map(chr, range(base, base + count)))),
            index.cast("int") % count + 1,
            lit(1),
        )

    def decompose(character: Column) -> Column:
        index = F.ascii(character) - 0xAC00
        trailing_jamo = when(index % 28 > 0, get_jamo(0x11A7, 28, index))
        jamo = concat_ws(
            "",
            get_jamo(0x1100, 19, index / 588),
            get_jamo(0x1161, 21, index / 28),
            trailing_jamo,
        )
        return when(character.rlike(_HANGUL), jamo).otherwise(character)

    return when(
        text.rlike(_HANGUL), array_join(transform(split(text, ""), decompose), "")
    ).otherwise(text)


@cache
def _base_characters(last: str = _LAST_DECOMPOSABLE) -> tuple[str, str]:
    """Build ``translate`` arguments for characters up to ``last`` that decompose into one base plus any marks."""
    base_by_char = {}
    for character in filter(unicodedata.decomposition, map(chr, range(ord(last) + 1))):
        decomposed = unicodedata.normalize("NFD", character)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != character:
            base_by_char[character] = base
    return "".join(base_by_char), "".join(base_by_char.values())
