"""Parser for card payment files: TSV without a header or quoting."""

from pyspark.sql import DataFrame

from fareloom.functions.text import WHITE_SPACE, trim_white_space
from fareloom.functions.times import TIME_PATTERN
from fareloom.operators.layout import with_pushdown_barrier

# Each field's name, data type and validation regex, in column order.
PAYMENT_LINE_SCHEMA = (
    ("transaction_dt", "TIMESTAMP_NTZ", TIME_PATTERN),
    ("card_num", "STRING", r"(?s)^."),
    ("transaction_amt", "DECIMAL(12, 2)", r"^-?[0-9]{1,10}([.][0-9]{1,2})?\z"),
)


def parse_payments(files: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Parse payment files into one row per non-blank line, keeping the file metadata columns.

    ``line_num`` is 1-based and counts blank lines too, which is why files are split here rather
    than by the CSV reader. ``reason`` is null for a valid line; otherwise it names the first failed
    check and ``raw_line`` holds the original text. ``load_date`` is the day the file landed. With
    ``keep_empty_files``, an empty or all-blank file produces one row with a null ``line_num``.
    """
    passthrough_cols = [
        name for name in files.columns if name not in ("body", "listing")
    ]
    explode_expr = r"posexplode(split(body, '\n'))"
    if keep_empty_files:
        explode_expr = rf"posexplode_outer(IF({trim_white_space('body')} = '', NULL, split(body, '\n')))"
    lines = (
        files.selectExpr(*passthrough_cols, f"{explode_expr} AS (place, line)")
        .filter(f"line IS NULL OR line RLIKE r'[^{WHITE_SPACE}]'")
        .selectExpr("*", r"split(line, '\t') AS fields")
    )
    trim_exprs = (
        f"{trim_white_space(f'get(fields, {index})')} AS {name}_text"
        for index, (name, _, _) in enumerate(PAYMENT_LINE_SCHEMA)
    )
    field_exprs = {
        name: f"IF({name}_text RLIKE r'{pattern}', try_cast({name}_text AS {data_type}), NULL)"
        for name, data_type, pattern in PAYMENT_LINE_SCHEMA
    }
    lines = lines.selectExpr("*", *trim_exprs)
    validated = with_pushdown_barrier(
        lines, field_cnt="size(fields)", **field_exprs
    ).selectExpr(
        "*",
        f"""CASE WHEN line IS NULL THEN 'empty_file'
                 WHEN field_cnt != {len(field_exprs)} THEN 'field_count'
                 WHEN transaction_dt IS NULL THEN 'bad_time'
                 WHEN card_num IS NULL THEN 'no_card'
                 WHEN transaction_amt IS NULL THEN 'bad_amount'
            END AS reason""",
    )
    return validated.selectExpr(
        *passthrough_cols,
        "place + 1L AS line_num",
        *field_exprs,
        "to_date(modified_at) AS load_date",
        "reason",
        r"IF(reason IS NULL, NULL, regexp_replace(line, r'\r\z', '')) AS raw_line",
    )
