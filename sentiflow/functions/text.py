"""Native (JVM-side) text expressions used by every word statistic and model.

All functions take and return `Column`s, so they stay inside whole-stage code
generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token: a run of ASCII word characters, optionally one hyphen and a second
# run.  Java's `\w` is ASCII-only, so `café` gives `caf`.
TOKEN_PATTERN = r"\w+(-\w+)?"

# Words counted by the word statistics must have at least this many characters.
MIN_WORD_LENGTH = 3

# Spark MLlib's default English stop list (StopWordsRemover, "english"), in its
# own order: 181 words.  The forms with apostrophes can never equal a token.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she",
    "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of",
    "at", "by", "for", "with", "about", "against", "between", "into", "through",
    "during", "before", "after", "above", "below", "to", "from", "up", "down",
    "in", "out", "on", "off", "over", "under", "again", "further", "then",
    "once", "here", "there", "when", "where", "why", "how", "all", "any",
    "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor",
    "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can",
    "will", "just", "don", "should", "now", "i'll", "you'll", "he'll",
    "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd",
    "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're",
    "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't",
    "couldn't", "cannot", "could", "here's", "how's", "let's", "ought",
    "that's", "there's", "what's", "when's", "where's", "who's", "why's",
    "would",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Lower-cased tokens of `text` in order, repeats kept; null text gives []."""
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(pattern), 0)


def keep_min_length(words: Column | str, min_length: int = MIN_WORD_LENGTH) -> Column:
    """Tokens with at least `min_length` characters, order and repeats kept."""
    return F.filter(_col(words), lambda w: F.length(w) >= min_length)


def drop_stop_words(words: Column | str, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Tokens that are not stop words (case-insensitive), order and repeats kept."""
    stop = sorted({w.lower() for w in stop_words})
    return F.filter(_col(words), lambda w: ~F.lower(w).isin(stop))


def bigrams(words: Column | str) -> Column:
    """Neighbouring tokens joined by one space; fewer than two tokens give [].

    The two shifted slices are zipped, so the token list is an ordinary
    argument (computed once per row), never captured inside the lambda.
    """
    w = _col(words)
    n = F.greatest(F.size(w) - 1, F.lit(0))
    return F.zip_with(F.slice(w, 1, n), F.slice(w, 2, n),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def counted_words(text: Column | str, min_length: int = MIN_WORD_LENGTH,
                  stop_words=ENGLISH_STOP_WORDS, pattern: str = TOKEN_PATTERN) -> Column:
    """Distinct counted words of a message: long enough and not stop words."""
    return F.array_distinct(
        drop_stop_words(keep_min_length(tokens(text, pattern), min_length), stop_words))


def stop_list_sql(stop_words=ENGLISH_STOP_WORDS) -> str:
    """The stop list as a SQL list literal, for SQL written against the same rules."""
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in stop_words) + "]"
