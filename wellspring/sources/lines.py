"""Parse delivered CSV files kept as line tables.

A line table holds one row per physical line of a delivered file:
``line_id, file_name, line_no, received_at, line``.  A file is the set of rows
sharing ``file_name`` in ``line_no`` order.  Each line is classified on its
own (the only per-file facts needed are "is this line 1"), so parsing is a
narrow, shuffle-free projection that scales with the number of lines.

Rules shared by both kinds of file:

* one trailing carriage return is dropped from any line; access files also
  drop one leading byte-order mark from line 1;
* lines that are then empty are *blank* and skipped;
* line 1 of a supply file is its *header* and skipped whatever its text;
* fields are split as standard CSV (comma separator, optional double quotes,
  a doubled quote inside quotes stands for one);
* a *good* line has the exact number of fields; code and country are kept
  exactly as text; year is a decimal integer; measures are ``-`` (missing)
  or an optionally signed decimal integer without spaces; the access rate of
  change is ``-`` or a decimal number;
* every other non-empty line is *bad* and goes to quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions import text as tx
from wellspring.schemas import ACCESS_COLUMNS, SUPPLY_COLUMNS, SUPPLY_MEASURES

GOOD, BAD, BLANK, HEADER = "good", "bad", "blank", "header"

_LINE_COLUMNS = ["line_id", "file_name", "line_no", "received_at", "line"]


def _fields(text: Column, keep_quotes: bool = False) -> Column:
    """Raw fields of a line, or NULL when its quoting is broken.

    With ``keep_quotes`` every comma separates fields and quote characters are
    ordinary text, as a plain comma split reads a line.
    """
    if keep_quotes:
        return F.split(text, ",", -1)
    plain = F.instr(text, '"') == 0
    return (
        F.when(plain, F.split(text, ",", -1))
        .when(text.rlike(tx.WELL_FORMED_LINE), tx.split_fields(text))
    )


def _boundary(df: DataFrame) -> DataFrame:
    """Emit every row unchanged through a generator.

    A filter on columns computed above this point cannot be rewritten in
    terms of the expressions below it, so later filters such as
    ``status = 'good'`` test a plain column instead of repeating the whole
    parse (which would evaluate it twice and overflow generated methods).
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _classify(
    lines: DataFrame,
    kind: str,
    decoders: list[tuple[str, str]],
    keep_quotes: bool = False,
) -> DataFrame:
    """Shared classification; ``decoders`` lists (column, decoder kind).

    The work is laid out as successive narrow projections (clean text,
    split fields, unquote tokens, decode values, classify) so that every
    expression is evaluated once and each generated method stays small.
    """
    is_supply = kind == "supply"
    text = tx.clean_line(F.col("line"), F.col("line_no"), strip_bom=not is_supply)
    staged = lines.select(*_LINE_COLUMNS, text.alias("_text"))
    staged = staged.select(*_LINE_COLUMNS, "_text", _fields(F.col("_text"), keep_quotes).alias("_fields"))
    n_expected = len(decoders)
    unquote = (lambda field: field) if keep_quotes else tx.unquote
    tokens = [unquote(F.get(F.col("_fields"), i)).alias(f"_t{i}") for i in range(n_expected)]
    staged = _boundary(
        staged.select(
            *_LINE_COLUMNS,
            (F.col("_text") == "").alias("_blank"),
            F.col("_fields").isNull().alias("_broken"),
            F.size(F.col("_fields")).alias("_n"),
            *tokens,
        )
    )

    values: list[Column] = []
    checks: list[Column] = []
    for position, (name, decoder) in enumerate(decoders):
        token = F.col(f"_t{position}")
        if decoder == "text":
            values.append(token.alias(name))
            continue
        if decoder == "year":
            value, ok = tx.required_integer(token)
        elif decoder == "int":
            value, ok = tx.integer_or_missing(token)
        else:
            value, ok = tx.decimal_or_missing(token)
        values.append(value.alias(name))
        checks.append(F.when(~ok, F.lit(f"{name} is not {_expected(decoder)}")).alias(f"_p{position}"))
    names = [n for n, _ in decoders]
    staged = _boundary(staged.select(*_LINE_COLUMNS, "_blank", "_broken", "_n", *values, *checks))

    problem_cols = [c for c in staged.columns if c.startswith("_p")]
    problem = F.coalesce(*[F.col(c) for c in problem_cols])
    reason = (
        F.when(F.col("_broken"), F.lit("broken quoting"))
        .when(F.col("_n") != n_expected, F.format_string(f"expected {n_expected} fields, found %d", F.col("_n")))
        .otherwise(problem)
    )
    header = F.lit(is_supply) & (F.col("line_no") == 1)
    status = (
        F.when(header, F.lit(HEADER))
        .when(F.col("_blank"), F.lit(BLANK))
        .when(reason.isNotNull(), F.lit(BAD))
        .otherwise(F.lit(GOOD))
    )
    typed = staged.select(*_LINE_COLUMNS, *names, reason.alias("_reason"), status.alias("status"))
    return typed.select(
        *_LINE_COLUMNS,
        *names,
        "status",
        F.when(F.col("status") == BAD, F.col("_reason")).alias("reason"),
    )


def _expected(decoder: str) -> str:
    return {
        "year": "an integer",
        "int": "an integer or -",
        "double": "a decimal number or -",
    }[decoder]


_ACCESS_DECODERS = [
    ("code", "text"),
    ("country", "text"),
    ("year", "year"),
    ("basic", "int"),
    ("limited", "int"),
    ("unimproved", "int"),
    ("surface", "int"),
    ("basic_rate_change", "double"),
]

_SUPPLY_DECODERS = [("code", "text"), ("country", "text"), ("year", "year")] + [
    (m, "int") for m in SUPPLY_MEASURES
]


def classify_access_lines(lines: DataFrame, keep_quotes: bool = False) -> DataFrame:
    """Every access line with ``status`` (good/bad/blank), ``reason`` and typed fields."""
    return _classify(lines, "access", _ACCESS_DECODERS, keep_quotes)


def classify_supply_lines(lines: DataFrame, keep_quotes: bool = False) -> DataFrame:
    """Every supply line with ``status`` (good/bad/blank/header), ``reason`` and typed fields."""
    return _classify(lines, "supply", _SUPPLY_DECODERS, keep_quotes)


def classify_lines(lines: DataFrame, source: str, keep_quotes: bool = False) -> DataFrame:
    """Classify lines of ``source`` ('access' or 'supply').

    ``keep_quotes`` reads fields with a plain comma split (quote characters
    stay in the text, and a quoted comma splits the field).
    """
    if source == "access":
        return classify_access_lines(lines, keep_quotes)
    return classify_supply_lines(lines, keep_quotes)


def typed_columns(source: str) -> list[str]:
    return ACCESS_COLUMNS if source == "access" else SUPPLY_COLUMNS


def good_rows(classified: DataFrame, source: str, *extra: str) -> DataFrame:
    """The typed rows of good lines, with ``line_id`` first and any ``extra`` columns."""
    return classified.where(F.col("status") == GOOD).select(
        "line_id", *typed_columns(source), *extra
    )


def bad_lines(classified: DataFrame, source: str) -> DataFrame:
    """The quarantine: one row per bad line with its file, position and reason."""
    return classified.where(F.col("status") == BAD).select(
        F.lit(source).alias("source"), "line_id", "file_name", "line_no", "line", "reason"
    )


def access_rows(lines: DataFrame) -> DataFrame:
    """Typed access rows (``line_id`` + eight columns) of the good access lines."""
    return good_rows(classify_access_lines(lines), "access")


def supply_rows(lines: DataFrame) -> DataFrame:
    """Typed supply rows (``line_id`` + nine columns) of the good supply data lines."""
    return good_rows(classify_supply_lines(lines), "supply")
