"""Raw line tables: validation, parsing into vectors and quarantine of bad lines.

The inputs are headerless delimited text kept one line per row, with the
columns ``line_id, file_name, line_no, line, loaded_at`` (or a probe stream with
``probe_id, device, sent_at, received_at, line``).  A :class:`LineFormat` states
how one line is split and which fields are numbers.  Validation is a single
anchored regular expression over the whole line, so every check stays a
built-in JVM expression inside whole-stage code generation; the reason of an
invalid line is only computed on the quarantine path.

Java regular expressions are used with ``\\z`` as the end anchor, because ``$``
would also match before a final line terminator.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line", "loaded_at")
PROBE_COLUMNS = ("probe_id", "device", "sent_at", "received_at", "line")

_INT_FIELD = r"[+-]?[0-9]+"
_DEC_FIELD = r"[+-]?[0-9]+(?:\.[0-9]+)?"


@dataclass(frozen=True)
class LineFormat:
    """How one raw line splits into fields and which fields are numbers.

    ``strip`` is removed from the end of the line before splitting (``tail``
    is the same allowance as part of a whole-line pattern), ``sep`` is the
    separator regex and ``field`` the regex one field must match in full
    (including any spaces it may carry).  ``width`` counts all fields; when
    ``labelled`` the last one is the class code, truncated toward zero when
    ``truncate_label`` (decimal codes such as ``7.0``).
    """

    name: str
    width: int
    sep: str
    strip: str
    tail: str
    field: str
    labelled: bool
    trim_fields: bool = False
    truncate_label: bool = False
    leading_space_invalid: bool = False

    @property
    def n_features(self) -> int:
        return self.width - 1 if self.labelled else self.width

    @property
    def line_regex(self) -> str:
        """Whole-line pattern of a valid line after the end is stripped."""
        return "^" + self.field + "(?:" + self.sep + self.field + "){" + str(self.width - 1) + r"}\z"

    @property
    def raw_regex(self) -> str:
        """The same test on the raw line: the strippable end is matched by the
        pattern itself, so validation costs one regex match per line."""
        return "^" + self.field + "(?:" + self.sep + self.field + "){" + str(self.width - 1) + "}" + self.tail + r"\z"


def whitespace_labeled(n_features: int = 9) -> LineFormat:
    """Whitespace-tolerant labelled lines: trailing spaces, tabs and CR dropped,
    fields split on runs of spaces or tabs, integer features and class."""
    return LineFormat("whitespace_labeled", n_features + 1, r"[ \t]+", r"[ \t\r]+\z", r"[ \t\r]*", _INT_FIELD,
                      labelled=True, leading_space_invalid=True)


def strict_labeled(n_features: int = 9) -> LineFormat:
    """Strict labelled lines: one trailing CR dropped, split on single spaces,
    decimal fields accepted and the class truncated toward zero."""
    return LineFormat("strict_labeled", n_features + 1, " ", r"\r\z", r"\r?", _DEC_FIELD,
                      labelled=True, truncate_label=True, leading_space_invalid=True)


def point_decimal(width: int = 13) -> LineFormat:
    """Tab-separated point lines: one trailing CR dropped, spaces around a
    field allowed, decimal values accepted."""
    return LineFormat("point_decimal", width, r"\t", r"\r\z", r"\r?", " *" + _DEC_FIELD + " *",
                      labelled=False, trim_fields=True)


def point_integer(width: int = 13) -> LineFormat:
    """Tab-separated point lines whose fields must be whole numbers."""
    return LineFormat("point_integer", width, r"\t", r"\r\z", r"\r?", " *" + _INT_FIELD + " *",
                      labelled=False, trim_fields=True)


def whitespace_unlabeled(n_features: int = 9) -> LineFormat:
    """Probe lines: the whitespace-tolerant rule with features only."""
    return LineFormat("whitespace_unlabeled", n_features, r"[ \t]+", r"[ \t\r]+\z", r"[ \t\r]*", _INT_FIELD,
                      labelled=False, leading_space_invalid=True)


def require_columns(df: DataFrame, columns) -> None:
    """Fail early when an input lacks a column the job needs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input is missing required columns: {missing}; has {df.columns}")


def read_line_table(spark: SparkSession, path: str, columns=LINE_COLUMNS) -> DataFrame:
    """Read a raw line table (Parquet) and check its schema."""
    df = spark.read.parquet(path)
    require_columns(df, columns)
    return df


def drop_repeated(df: DataFrame, key: str = "line_id") -> DataFrame:
    """Keep one row per ``key``; rows sharing a key are complete copies.

    Because copies are whole-row equal, ``distinct`` over the selected columns
    keeps exactly one row per key.  It plans as a hash aggregate with a
    map-side partial step; ``dropDuplicates`` on a string column would sort
    every row instead.
    """
    if key not in df.columns:
        raise ValueError(f"no column {key!r}")
    return df.distinct()


def _stripped(fmt: LineFormat, line: Column) -> Column:
    return F.regexp_replace(line, fmt.strip, "")


def _fields(fmt: LineFormat, line: Column) -> Column:
    return F.split(_stripped(fmt, line), fmt.sep, -1)


def _number(fmt: LineFormat, token: Column, to: str) -> Column:
    if fmt.trim_fields:
        token = F.trim(token)
    return token.try_cast(to)


def valid_condition(fmt: LineFormat, line_col: str = "line") -> Column:
    """True when the line is a valid row of ``fmt`` (null lines are invalid)."""
    line = F.col(line_col)
    ok = line.isNotNull() & line.rlike(fmt.raw_regex)
    if fmt.labelled:
        ok = ok & _label(fmt, _fields(fmt, line)).isNotNull()
    return F.coalesce(ok, F.lit(False))


def _label(fmt: LineFormat, fields: Column) -> Column:
    token = fields.getItem(fmt.width - 1)
    if fmt.truncate_label:
        return token.try_cast("double").try_cast("int")
    return token.try_cast("int")


def parse_columns(fmt: LineFormat, line_col: str = "line") -> list[Column]:
    """Columns ``features`` (ARRAY<DOUBLE>) and, when labelled, ``label`` (INT).

    The feature array is built element by element with a fixed width, so the
    parse needs no lambda functions and is compiled with the rest of the stage.
    """
    fields = _fields(fmt, F.col(line_col))
    feats = F.array(*[_number(fmt, fields.getItem(i), "double") for i in range(fmt.n_features)])
    cols = [feats.alias("features")]
    if fmt.labelled:
        cols.append(_label(fmt, fields).alias("label"))
    return cols


def invalid_reason(fmt: LineFormat, line_col: str = "line") -> Column:
    """The first reason that makes a line invalid, or null for a valid line.

    Reasons, in order: ``blank`` (nothing but spaces, tabs and CR),
    ``leading_space`` (labelled and probe formats: starts with a space or tab),
    ``comment`` (starts with ``#``), ``width`` (wrong field count) and
    ``field`` (a field is not a number of the expected kind).
    """
    line = F.col(line_col)
    reason = F.when(line.isNull(), F.lit("blank")).when(line.rlike(r"^[ \t\r]*\z"), F.lit("blank"))
    if fmt.leading_space_invalid:
        reason = reason.when(line.rlike(r"^[ \t]"), F.lit("leading_space"))
    reason = (reason.when(line.startswith("#"), F.lit("comment"))
              .when(F.size(_fields(fmt, line)) != fmt.width, F.lit("width"))
              .when(~valid_condition(fmt, line_col), F.lit("field")))
    return reason


def parse_valid(lines: DataFrame, fmt: LineFormat, keep=None, line_col: str = "line") -> DataFrame:
    """Valid rows of ``lines`` with ``features`` (and ``label``) parsed.

    ``keep`` lists the passthrough columns (default: all but the raw line).
    """
    if keep is None:
        keep = [c for c in lines.columns if c != line_col]
    return lines.where(valid_condition(fmt, line_col)).select(*keep, *parse_columns(fmt, line_col))


def quarantine(lines: DataFrame, fmt: LineFormat, keep=None, line_col: str = "line") -> DataFrame:
    """Invalid rows of ``lines`` with the raw line and a ``reason`` column."""
    if keep is None:
        keep = list(lines.columns)
    return (lines.where(~valid_condition(fmt, line_col))
            .select(*keep, invalid_reason(fmt, line_col).alias("reason")))


def labeled_vectors(lines: DataFrame, fmt: LineFormat | None = None) -> DataFrame:
    """Labelled rows as ``id, features, label``, one row per ``line_id``."""
    fmt = fmt or whitespace_labeled()
    require_columns(lines, ["line_id", "line"])
    valid = drop_repeated(lines.select("line_id", "line").where(valid_condition(fmt)))
    return valid.select(F.col("line_id").alias("id"), *parse_columns(fmt))


def point_vectors(lines: DataFrame, fmt: LineFormat | None = None) -> DataFrame:
    """Point rows as ``id, features``, one row per ``line_id``."""
    fmt = fmt or point_decimal()
    require_columns(lines, ["line_id", "line"])
    valid = drop_repeated(lines.select("line_id", "line").where(valid_condition(fmt)))
    return valid.select(F.col("line_id").alias("id"), *parse_columns(fmt))
