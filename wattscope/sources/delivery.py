"""Parsing delivered reading files: ``;``-separated text with an ``ID;horodate;valeur`` header.

Columns are bound by header name (any order and case, surrounding spaces and a
byte-order mark ignored), never by position. Every line either becomes a typed
UTC reading or goes to quarantine with a reason; empty lines are skipped. All of
it is column expressions (regular expressions, and one ``try_to_timestamp`` of a
normalised ISO form that carries the line's own UTC offset), in staged
projections so that whole-stage code generation keeps each method small. The only
exchange is the per-file header lookup, keyed by file name; whole files need none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscope.operators.joins import lookup_join

HEADER_FIELDS = ("id", "horodate", "valeur")

# Values that mean "no reading" in the valeur column.
MISSING_VALUES = ("", "NaN", "nan", "NA", "N/A", "n/a", "null", "NULL")

_TS = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2}(?:\.\d{1,9})?))?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?$"
)
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSS]]XXX"

TYPED_COLUMNS = ("file_name", "line_no", "meter_id", "ts", "power_kw")
QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def _utc_instant(text: Column) -> Column:
    """ISO-8601 date-time (T or space; offset, Z or none = UTC) to a timestamp, NULL if invalid.

    The text is brought to one form, ``yyyy-MM-ddTHH:mm[:ss[.f]]+HH:MM``, and parsed
    once; the explicit offset makes the instant independent of the session zone.
    """
    iso = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}) ", "$1T")
    iso = F.regexp_replace(iso, r"Z$", "+00:00")
    iso = F.regexp_replace(iso, r"(:[\d.]+)([+-]\d{2})$", "$1$2:00")
    iso = F.regexp_replace(iso, r"(:[\d.]+[+-]\d{2})(\d{2})$", "$1:$2")
    iso = F.regexp_replace(iso, r"(\.\d{6})\d+", "$1")  # a timestamp has microseconds
    iso = F.when(iso.rlike(r"[+-]\d{2}:\d{2}$"), iso).otherwise(F.concat(iso, F.lit("+00:00")))
    return F.when(text.rlike(_TS), F.try_to_timestamp(iso, F.lit(_ISO_FORMAT)))


def _positions(header: Column) -> list[Column]:
    """The 1-based positions of ID, horodate and valeur in a header line, NULL when it is bad."""
    fields = F.transform(
        F.split(F.regexp_replace(_strip_cr(header), "^\ufeff", ""), ";", -1), lambda f: F.lower(F.trim(f))
    )
    ok = (F.size(fields) == 3) & (F.array_sort(fields) == F.array(*[F.lit(f) for f in sorted(HEADER_FIELDS)]))
    return [F.when(ok, F.array_position(fields, f).cast("int")).alias(f"_pos_{f}") for f in HEADER_FIELDS]


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed readings, quarantined lines) from (file_name, line_no, line) rows."""
    parsed = parse_all(lines)
    typed = parsed.where(F.col("status") == "readings").select(*TYPED_COLUMNS)
    quarantine = parsed.where(F.col("status") == "quarantine").select(*QUARANTINE_COLUMNS)
    return typed, quarantine


def parse_all(lines: DataFrame) -> DataFrame:
    """Every non-empty line with status 'readings' (typed columns set) or 'quarantine' (reason set)."""
    headers = lines.where(F.col("line_no") == 1).select("file_name", *_positions(F.col("line")))
    # One header row per file (line 1 of a file is one row).
    return _parse(lookup_join(lines, headers, "file_name", "left", check_unique=False))


def parse_files(files: DataFrame) -> DataFrame:
    """``parse_all`` for (path, content) rows of whole files: each brings its own header, so nothing is joined."""
    with_header = files.select("*", *_positions(F.substring_index("content", "\n", 1)))
    return _parse(files_to_lines(with_header, *[f"_pos_{f}" for f in HEADER_FIELDS]))


def _parse(lines: DataFrame) -> DataFrame:
    """Lines with their file's field positions to typed readings and quarantined lines."""
    joined = lines.withColumn("_text", _strip_cr(F.col("line")))
    # Staged projections keep each generated method small: fields, then typed
    # values, then the reason.
    fields = F.split(F.col("_text"), ";", -1)
    raw = joined.where((F.col("line_no") > 1) | F.col("_pos_id").isNull()).where(
        F.col("_text") != ""
    ).select(
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
        "line",
        F.col("_pos_id").isNotNull().alias("_header_ok"),
        (F.size(fields) == 3).alias("_three"),
        *[F.try_element_at(fields, F.col(f"_pos_{f}")).alias(f"_{f}") for f in HEADER_FIELDS],
    )
    raw_id, raw_ts, raw_val = F.col("_id"), F.col("_horodate"), F.col("_valeur")
    typed = raw.select(
        "file_name",
        "line_no",
        "line",
        "_header_ok",
        "_three",
        F.when(raw_id.rlike(r"^\d+$"), raw_id.try_cast("long")).alias("meter_id"),
        _utc_instant(raw_ts).alias("ts"),
        raw_val.isin(*MISSING_VALUES).alias("_missing"),
        F.when(raw_val.rlike(_NUMBER), raw_val.try_cast("double")).alias("_power"),
    )
    reason = (
        F.when(~F.col("_header_ok"), F.lit("bad header"))
        .when(~F.col("_three"), F.lit("field count"))
        .when(F.col("meter_id").isNull(), F.lit("bad id"))
        .when(F.col("ts").isNull(), F.lit("bad time"))
        .when(~F.col("_missing") & F.col("_power").isNull(), F.lit("bad value"))
    )
    return typed.select(
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        "meter_id",
        "ts",
        F.when(~F.col("_missing"), F.col("_power")).alias("power_kw"),
    ).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("readings")).otherwise(F.lit("quarantine"))
    )


def files_to_lines(files: DataFrame, *keep: str) -> DataFrame:
    """(path, content) of whole files to (file_name, line_no, line) and ``keep``, lines split on line feeds."""
    return files.select(
        F.regexp_extract(F.col("path"), r"([^/]+)$", 1).alias("file_name"),
        F.posexplode(F.split(F.col("content"), "\n", -1)).alias("_pos", "line"),
        *keep,
    ).select("file_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "line", *keep)


def source_path() -> Column:
    """Path of the file a row was read from, with its characters as they are on disk."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered files under ``path`` as (file_name, line_no, line); each file is read whole."""
    files = spark.read.text(path, wholetext=True).select(
        source_path().alias("path"), F.col("value").alias("content")
    )
    return files_to_lines(files)
