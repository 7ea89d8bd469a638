"""Text cleaning."""

from pyspark.sql import DataFrame

# The code points with the Unicode White_Space property, as inclusive ranges.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)

# Two ranges with no white space, covering the Latin, Greek and Cyrillic letters.
_NON_WHITE_SPACE_RANGES = ((0x0021, 0x0084), (0x00A1, 0x167F))


def _escape_code_point(code_point: int) -> str:
    """Return a Unicode escape that is valid in both SQL literals and regular expressions."""
    return rf"\u{code_point:04X}"


WHITE_SPACE = "".join(
    _escape_code_point(code_point)
    for first, last in _WHITE_SPACE_RANGES
    for code_point in range(first, last + 1)
)


def trim_white_space(text: str) -> str:
    """Trim Unicode white space from both ends of ``text``; built-in ``trim`` removes only spaces.

    Matching against the full character set costs more than reading the value, so a fast path
    skips it for text that clearly has no leading or trailing white space.
    """
    starts_with_non_space = " OR ".join(
        f"{text} >= '{_escape_code_point(first)}' AND {text} < '{_escape_code_point(last + 1)}'"
        for first, last in _NON_WHITE_SPACE_RANGES
    )
    last_byte = f"substr(binary({text}), -1)"
    is_trimmed = (
        f"({starts_with_non_space}) AND {last_byte} > X'20' AND {last_byte} < X'80'"
    )
    return f"IF({is_trimmed}, {text}, btrim({text}, '{WHITE_SPACE}'))"


def words(text: str) -> str:
    """Split ``text`` on white space into an array of non-empty tokens."""
    return f"regexp_extract_all({text}, r'[^{WHITE_SPACE}]+', 0)"


def normalise_card_number(card_number: str) -> str:
    """Remove spaces from a card number to match the bank's format."""
    return f"replace({card_number}, ' ', '')"


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim every string column."""
    return df.selectExpr(
        *(
            f"{trim_white_space(name)} AS {name}" if dtype == "string" else name
            for name, dtype in df.dtypes
        )
    )
