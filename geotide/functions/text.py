"""Short-message text functions as native Column expressions.

The tokenizer reads a text from left to right and takes the first class of token that fits: links, mail
addresses, mentions, hashtags, HTML entities, times, amounts, abbreviations, words, emoticons, arrows, emoji,
and last a run of one other character.  White space only separates.  The classes form one Java regular
expression, so tokenizing stays in the JVM.
"""

from __future__ import annotations

import html
import html.entities
import re
import sys

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The entity decoder runs in Python workers; ship this module's code with the task so workers need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


#: Unicode white space, and the separators that Python counts as such.
WHITESPACE = r"[\s\x{1c}-\x{1f}\x{180e}]+"

#: Endings of sites that are told from words without a scheme in front.
SITE_ENDINGS = "com|org|net|edu|gov|info|io"
_WORD = r"[\p{L}\p{M}\p{N}_]"
_TAIL = r"[^\s<>\"]*[^\s<>\".,;:!?')\]]"

#: Classes of tokens in the order they are tried.  Repeats of groups are bounded, as Java's matcher recurses in them.
TOKEN_CLASSES = {
    "link": r"(?i:https?://|www\.)" + _TAIL,
    "mail": r"[A-Za-z0-9][A-Za-z0-9._+-]{0,63}@[A-Za-z0-9-]+\.[A-Za-z0-9.-]*[A-Za-z](?!" + _WORD + ")",
    "site": r"(?i:[a-z0-9][a-z0-9-]*\.(?:[a-z0-9-]+\.){0,4}(?:" + SITE_ENDINGS + r"))(?!" + _WORD + r")(?:/" + _TAIL + r")?",
    "tag": r"[@\x{ff20}#\x{ff03}]" + _WORD + "+",
    "entity": r"&#?[A-Za-z0-9]{1,31};",
    "time": r"\d{1,2}:\d\d(?::\d\d)?(?!\d)",
    "amount": r"\p{Sc}?\d++(?:[.,]\d++)*+%?(?!" + _WORD + ")",
    "abbreviation": r"(?:\p{L}\.){2,9}(?!" + _WORD + ")",
    "face": r"(?:[oO^>T-][._][oO^<T-](?!" + _WORD + r")|[:;=][-'^o]?(?:[()\[\]{}|/\\*]+|[DPp3oO](?!" + _WORD + r"))|<3+)",
    "word": _WORD + r"+(?:['\x{2019}-]" + _WORD + "+){0,9}",
    "arrow": r"<?[-=]+>|<[-=]+",
    "emoji": r"\p{So}[\x{fe0f}\x{1f3fb}-\x{1f3ff}]?(?:\x{200d}\p{So}\x{fe0f}?){0,7}",
    "other": r"([^\s\x{1c}-\x{1f}\x{180e}])\2*",
}
TOKEN = "(?U)(" + "|".join(TOKEN_CLASSES.values()) + ")"

#: A word and the short form of "not", "is", "have" and the like at its end.
CONTRACTION = r"(?i)^(\p{L}+?)(n['\x{2019}]t|['\x{2019}](?:s|m|d|re|ve|ll))$"


def squeeze_whitespace(text: Column) -> Column:
    """Collapse every run of Unicode white space to one space and trim."""
    return F.trim(F.regexp_replace(text, "(?U)" + WHITESPACE, " "))


def split_edge_punct(text: Column) -> Column:
    """Put a space between a word and the quotes, brackets or stops that stand directly before or after it."""
    opened = F.regexp_replace(text, r"(?U)(?<!\S)([\p{Ps}\p{Pi}'\"]+)(?=" + _WORD + ")", "$1 ")
    return F.regexp_replace(opened, r"(?U)(?<=" + _WORD + r")([\p{Pe}\p{Pf}'\".,;:!?]+)(?!\S)", " $1")


def tokenize(text: Column, split_contractions: bool = False) -> Column:
    """Tokens of a message text (array<string>); null text gives an empty array."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), 1)
    if not split_contractions:
        return tokens
    parts = F.transform(tokens, lambda t: F.when(
        t.rlike(CONTRACTION),
        F.array(F.regexp_extract(t, CONTRACTION, 1), F.regexp_extract(t, CONTRACTION, 2))).otherwise(F.array(t)))
    return F.flatten(parts)


# --- Entities counted by the entity report.
HASHTAG_ENTITY = "#[A-Za-z0-9_]+"
MENTION_ENTITY = "[@＠][A-Za-z0-9_]+"
#: Characters Python's str.isspace treats as white space, listed and as a character-class body.
SPACE_LIST = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")
SPACE_CHARS = re.escape(SPACE_LIST)
LINK_ENTITY = "https?://[^" + SPACE_LIST + "<>\"]+"


def tokenize_raw(text: Column, split_contractions: bool = False) -> Column:
    """Tokens of a text as collected, whose HTML references are decoded first."""
    return tokenize(normalize_text(text), split_contractions)


def extract_all(text: Column, pattern: str) -> Column:
    """Every non-overlapping match of ``pattern``, left to right."""
    return F.regexp_extract_all(text, F.lit("(" + pattern + ")"), 1)


# --- HTML entity decoding: named references of HTML5 (Python's standard table) and numeric ones.
_REF = re.compile(r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);")
_SPACE_RUN = re.compile("[" + SPACE_CHARS + "]+")


def _decode_ref(match: re.Match) -> str:
    body = match.group(1)
    if body.startswith("#"):
        return html.unescape(match.group(0))
    return html.entities.html5.get(body + ";", match.group(0))


def normalize_text_value(text: str | None) -> str | None:
    """Decode '&amp;' first, then HTML5 named and numeric references, then squeeze white space."""
    if text is None:
        return None
    step = text.replace("&amp;", "&")
    step = _REF.sub(_decode_ref, step)
    return _SPACE_RUN.sub(" ", step).strip(SPACE_LIST)


@pandas_udf(StringType())
def normalize_text(texts: pd.Series) -> pd.Series:
    """Arrow-batched form of :func:`normalize_text_value` (entity tables need Python's table)."""
    return texts.map(normalize_text_value)
