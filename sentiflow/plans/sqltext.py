"""SQL fragments shared by the SQL statements of the jobs' results (DuckDB dialect)."""

from ..functions.text import ENGLISH_STOP_WORDS, MIN_WORD_LENGTH, TOKEN_PATTERN, stop_list_sql

STOP_LIST = stop_list_sql(ENGLISH_STOP_WORDS)


def tokens_sql(text: str) -> str:
    return f"regexp_extract_all(lower(coalesce({text}, '')), '{TOKEN_PATTERN}', 0)"


def counted_words_sql(text: str) -> str:
    return (f"list_distinct(list_filter({tokens_sql(text)}, lambda w: length(w) >= {MIN_WORD_LENGTH}"
            f" AND NOT list_contains({STOP_LIST}, w)))")


def decimal_sql(value: str) -> str:
    pat = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
    return (f"(CASE WHEN regexp_matches({value}, '{pat}') "
            f"THEN CAST(regexp_extract({value}, '{pat}', 1) AS DOUBLE) END)")


def plain_int_sql(value: str) -> str:
    return (f"(CASE WHEN regexp_matches({value}, '^ *[0-9]+ *$') "
            f"THEN TRY_CAST(trim({value}) AS BIGINT) END)")
