"""Token and label expressions.

Tokens are maximal runs of characters other than space, tab, line feed and
carriage return; case and Unicode form are kept, so no-break and other spaces do
not separate tokens. All expressions run inside the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from sentiflow.settings import CLASS_NAMES, MAX_TOKENS, TOKEN_PATTERN, WHITESPACE_CLASS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_tokens(text) -> Column:
    """Every token of the text in order; null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(TOKEN_PATTERN), 0)


def token_count(text) -> Column:
    """Number of tokens in the whole text (0 for null)."""
    return F.size(all_tokens(text))


def head_tokens(text, max_tokens: int = MAX_TOKENS) -> Column:
    """The first ``max_tokens`` tokens, the part of the text the model reads."""
    return F.slice(all_tokens(text), 1, max_tokens)


def is_blank(text) -> Column:
    """True for empty text or text of only space, tab, line feed and carriage return."""
    return F.regexp_like(_col(text), F.lit(rf"^{WHITESPACE_CLASS}*\z"))


def trim_whitespace(c) -> Column:
    """Trim space, tab, line feed and carriage return at both ends."""
    return F.regexp_replace(_col(c), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z", "")


def normalized_label(label) -> Column:
    """Label with surrounding white space trimmed and letters lower-cased."""
    return F.lower(trim_whitespace(label))


def class_name(label_id) -> Column:
    """Canonical label name of a class id, null outside the known classes."""
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])
    return F.when(valid_class(label_id), F.element_at(names, _col(label_id) + 1))


def valid_class(label_id) -> Column:
    """True when the id is one of the known classes."""
    return _col(label_id).isNotNull() & _col(label_id).between(0, len(CLASS_NAMES) - 1)


@pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC composition (vectorised over an Arrow batch)."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def normalized_text(text) -> Column:
    """NFC composition, lower case, runs of white space collapsed to one space, trimmed."""
    collapsed = F.regexp_replace(F.lower(nfc(_col(text))), f"{WHITESPACE_CLASS}+", " ")
    return F.regexp_replace(collapsed, r"^ +| +\z", "")
